"""Jobs that load the star schema into the session catalog.

Each dimension load replaces its table atomically (see
:class:`starloom.sources.warehouse.Warehouse`) and returns the stored rows,
so the surrogate keys a caller sees are the keys that were written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.feeds import accident_features_sql
from starloom.jobs.matching import WEATHER_MATCH_LATEST_SQL
from starloom.jobs.weather import observations, observations_once
from starloom.operators.keys import require_checkpoint_dir
from starloom.operators.merge import replace_groups
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.reports import DIMENSION_KEYS
from starloom.plans.star import fact_in_words, star_reports, with_delivery, without_duplicates
from starloom.plans.weather import parse_weather_log
from starloom.sources.feeds import (
    ACCIDENT_TYPES, REQUIRED_ACCIDENT_COLUMNS, read_feed_files, read_geo_feeds, read_weather_log,
)
from starloom.sources.tables import Tables
from starloom.sources.warehouse import STAR_TABLES, Warehouse

# Tables whose keys belong together share a database: dimensions numbered anew, or the keys of a stored star.
NEW_KEYS, STORED_KEYS = "new_dimensions", "stored_star"


def _store(spark: SparkSession, df: DataFrame, table: str, database: str) -> DataFrame:
    return Warehouse(spark, database).replace(df, table)


def load_dim_day(spark: SparkSession, root: str, database: str = NEW_KEYS) -> DataFrame:
    return _store(spark, dims.dim_day(Tables(spark, root).accident_rows), "Day", database)


def load_dim_time(spark: SparkSession, root: str, database: str = NEW_KEYS) -> DataFrame:
    return _store(spark, dims.dim_time(Tables(spark, root).accident_rows), "Time", database)


def load_dim_poi(spark: SparkSession, root: str, database: str = NEW_KEYS) -> DataFrame:
    return _store(spark, dims.dim_poi(Tables(spark, root).accident_rows), "Poi", database)


def load_dim_weather(spark: SparkSession, root: str, database: str = NEW_KEYS) -> DataFrame:
    return _store(spark, dims.dim_weather(observations(spark, root)), "Weather", database)


def load_dim_localization(spark: SparkSession, root: str, database: str = NEW_KEYS) -> DataFrame:
    t = Tables(spark, root)
    return _store(spark, dims.dim_localization(t.accident_rows, t.geo_rows), "Localization", database)


def _fact_inputs(spark: SparkSession, root: str) -> tuple:
    t = Tables(spark, root)
    return (
        t.accident_rows, observations_once(spark, root), t.day_dim, t.time_dim, t.poi_dim, t.weather_dim,
        t.location_dim,
    )


def fact_batch(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows from the raw feeds and the stored dimensions of ``root`` (not written)."""
    return facts.fact_accidents(*_fact_inputs(spark, root))


def load_fact_accidents(spark: SparkSession, root: str, database: str = STORED_KEYS) -> DataFrame:
    """Write the fact rows built against the stored dimensions into ``Accidents``.

    The parsed weather log feeds two branches of the plan (the hourly
    summary and the fetch of winning observations), so it is parsed once and
    checkpointed (see :func:`starloom.jobs.weather.observations_once`).
    """
    return _store(spark, fact_batch(spark, root), "Accidents", database)


def resume_star_load_after_failure(spark: SparkSession, root: str, database: str = STORED_KEYS) -> DataFrame:
    """Rerun the fact load after an interrupted attempt.

    The load writes to a fresh folder and switches the table only after the
    write finished, so whatever an interrupted attempt wrote is never part of
    the table; a rerun after success writes the same rows again.
    """
    return load_fact_accidents(spark, root, database)


def fact_one_row_per_accident(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_one_row_per_accident(*_fact_inputs(spark, root))


def upsert_dim_localization(
    spark: SparkSession, root: str, database: str = STORED_KEYS, stored: DataFrame | None = None
) -> DataFrame:
    """Add the delivery's locations to ``stored``, by default the folder's own dimension.

    To add one delivery after another, pass what the last call returned.
    """
    t = Tables(spark, root)
    merged = dims.upsert_localization(stored or t.location_dim, t.accident_rows, t.geo_rows)
    return _store(spark, merged, "Localization", database)


def upsert_dim_weather(
    spark: SparkSession, root: str, database: str = STORED_KEYS, stored: DataFrame | None = None
) -> DataFrame:
    """Add the delivery's readings to ``stored``, by default the folder's own dimension."""
    t = Tables(spark, root)
    merged = dims.upsert_weather(stored or t.weather_dim, observations(spark, root))
    return _store(spark, merged, "Weather", database)


def upsert_fact_by_accident(spark: SparkSession, root: str, database: str = STORED_KEYS) -> DataFrame:
    """Stored fact rows of accidents absent from the new batch, plus the whole batch, in one atomic write."""
    merged = replace_groups(Tables(spark, root).accidents_fact, fact_batch(spark, root), "Accidents_id")
    return _store(spark, merged, "Accidents", database)


def _stored_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {
        "Accidents": t.accidents_fact, "Day": t.day_dim, "Time": t.time_dim, "Poi": t.poi_dim, "Weather": t.weather_dim,
        "Localization": t.location_dim,
    }


def load_star_tables(
    wh: Warehouse, rows: DataFrame, geo: DataFrame, observations: DataFrame
) -> dict[str, DataFrame]:
    """Full refresh from raw rows: write all six tables anew, then switch to them together.

    Each dimension is written once and the fact is built from the written
    dimensions, so its keys are exactly the keys in the tables.
    """
    built = {
        "Day": dims.dim_day(rows),
        "Time": dims.dim_time(rows),
        "Poi": dims.dim_poi(rows),
        "Weather": dims.dim_weather(observations),
        "Localization": dims.dim_localization(rows, geo),
    }
    versions = {}

    def write(table: str, df: DataFrame) -> DataFrame:
        typed = df.select(*[F.col(c).cast(kind).alias(c) for c, kind in STAR_TABLES[table].items()])
        versions[table] = (wh.write_version(typed, table), typed.schema)
        return wh.spark.read.schema(typed.schema).orc(versions[table][0])

    new = {table: write(table, df) for table, df in built.items()}
    write("Accidents", facts.fact_accidents(rows, observations, *new.values()))
    return wh.switch(versions)


def load_star(spark: SparkSession, root: str, database: str = "star") -> dict[str, DataFrame]:
    """Full refresh from the raw tables of a folder; a failure leaves the star as it was."""
    t = Tables(spark, root)
    return load_star_tables(Warehouse(spark, database), t.accident_rows, t.geo_rows, observations_once(spark, root))


def load_star_full_refresh(spark: SparkSession, root: str, database: str = "star") -> DataFrame:
    """Run :func:`load_star` and return the loaded fact table."""
    return load_star(spark, root, database)["Accidents"]


def reports_from_raw_files(
    spark: SparkSession, accidents: Mapping[str, str], geography: Mapping[str, str], log: str, database: str = "star"
) -> DataFrame:
    """Load the star from CSV files (one path per feed) and the weather log, then report on the stored tables."""
    # Times stay text here: which of an accident's rows counts depends on their exact wording.
    types = {c: kind.replace("timestamp_ntz", "string") for c, kind in ACCIDENT_TYPES.items()}
    feeds = read_feed_files(spark, accidents, types, REQUIRED_ACCIDENT_COLUMNS)
    # Every table is built from these rows, so the CSV is parsed once.  No table holds descriptions.
    parsed = f"{require_checkpoint_dir(spark)}/accidents-{uuid.uuid4().hex}"
    feeds.drop("Description").write.parquet(parsed)
    rows = spark.read.schema(feeds.drop("Description").schema).parquet(parsed)
    observations = parse_weather_log(read_weather_log(spark, log)).checkpoint()
    return star_reports(load_star_tables(Warehouse(spark, database), rows, read_geo_feeds(spark, geography), observations))


def add_delivery_to_star(
    spark: SparkSession, root: str, database: str = STORED_KEYS, star: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add the raw feeds of a folder to ``star`` and store all six tables as one update.

    ``star`` is by default the folder's own; to add one delivery after another, pass the
    stored tables.  Returns every fact row with its members' attributes.
    """
    wh, t, versions = Warehouse(spark, database), Tables(spark, root), {}

    def store(table: str, df: DataFrame) -> DataFrame:
        if table not in STAR_TABLES:
            return df.checkpoint()
        versions[table] = (wh.write_version(df, table), df.schema)
        return spark.read.schema(df.schema).orc(versions[table][0])

    with_delivery(star or _stored_star(spark, root), t.accident_rows, t.geo_rows, observations_once(spark, root), store)
    return fact_in_words(wh.switch(versions))


def repair_star_duplicates(spark: SparkSession, root: str, database: str = STORED_KEYS) -> DataFrame:
    """Merge equal members of the folder's star and the fact rows they multiplied; store all six tables."""
    return Warehouse(spark, database).replace_all(without_duplicates(_stored_star(spark, root)))["Accidents"]


def remove_replaced_table_data(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Store the folder's star, replace each table by its distinct rows, and delete what was replaced.

    Returns per table its rows, the bytes freed and how many replaced files are left.  By
    default the tables go to a new database, since data of earlier sessions is never deleted.
    """
    wh = Warehouse(spark, database or f"star_{uuid.uuid4().hex[:12]}")
    results = []
    for name in ("accidents_fact", *DIMENSION_KEYS):
        wh.replace(Tables(spark, root)[name], name)
        stored = wh.replace(wh.read(name).distinct(), name)
        freed = wh.remove_replaced(name)
        results.append(stored.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(freed).cast("long").alias("bytes_freed"),
            F.lit(wh.replaced_files(name)).cast("long").alias("replaced_files_left"),
        ))
    return reduce(DataFrame.union, results)


# Expected results stated in SQL (DuckDB) for the fact rows built against the stored dimensions.
FACT_BATCH_SQL = f"""
WITH f AS ({accident_features_sql(with_duration=True)}),
m AS ({WEATHER_MATCH_LATEST_SQL})
SELECT f.ID AS Accidents_id, CAST(t.Time_id AS BIGINT) AS Time_id, CAST(p.Poi_id AS BIGINT) AS Poi_id,
       CAST(w.Weather_id AS BIGINT) AS Weather_id, CAST(l.Localization_id AS BIGINT) AS Localization_id,
       CAST(d.Day_id AS BIGINT) AS Day_id, f.Accident_duration
FROM f
JOIN m ON m.ID = f.ID
LEFT JOIN weather_dim w ON w.Temperature = m.Temperature AND w.Humidity = m.Humidity
  AND w.Visibility = m.Visibility AND w.Weather_condition = m.Weather_condition
JOIN day_dim d ON d.Sunrise_Sunset = f.Sunrise_Sunset AND d.Civil_Twilight = f.Civil_Twilight
  AND d.Nautical_Twilight = f.Nautical_Twilight AND d.Astronomical_Twilight = f.Astronomical_Twilight
JOIN time_dim t ON t.Interval = f.Interval AND t.Day = f.Day AND t.Month = f.Month AND t.Year = f.Year
JOIN poi_dim p ON p.Object_poi_count = f.Object_poi_count AND p.Calming_poi_count = f.Calming_poi_count
  AND p.Road_poi_count = f.Road_poi_count AND p.Sign_poi_count = f.Sign_poi_count
JOIN location_dim l ON l.Zip_code = f.Zipcode AND l.Street = f.Street
"""

UPSERT_FACT_BY_ACCIDENT_SQL = f"""
WITH b AS ({FACT_BATCH_SQL})
SELECT * FROM accidents_fact s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.Accidents_id = s.Accidents_id)
UNION ALL
SELECT * FROM b
"""

FACT_ONE_ROW_PER_ACCIDENT_SQL = f"""
WITH f AS ({accident_features_sql(with_duration=True)}),
m AS ({WEATHER_MATCH_LATEST_SQL}),
w1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Temperature ASC NULLS FIRST, Humidity ASC NULLS FIRST,
                                 Visibility ASC NULLS FIRST, Weather_condition ASC NULLS FIRST) AS rn
    FROM m)
  WHERE rn = 1
),
dd AS (SELECT Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, min(Day_id) AS Day_id
       FROM day_dim GROUP BY ALL),
td AS (SELECT Interval, Day, Month, Year, min(Time_id) AS Time_id FROM time_dim GROUP BY ALL),
pd AS (SELECT Object_poi_count, Calming_poi_count, Road_poi_count, Sign_poi_count, min(Poi_id) AS Poi_id
       FROM poi_dim GROUP BY ALL),
wd AS (SELECT Temperature, Humidity, Visibility, Weather_condition, min(Weather_id) AS Weather_id
       FROM weather_dim GROUP BY ALL),
ld AS (SELECT Zip_code, Street, min(Localization_id) AS Localization_id FROM location_dim GROUP BY ALL)
SELECT f.ID AS Accidents_id, CAST(td.Time_id AS BIGINT) AS Time_id, CAST(pd.Poi_id AS BIGINT) AS Poi_id,
       CAST(wd.Weather_id AS BIGINT) AS Weather_id, CAST(ld.Localization_id AS BIGINT) AS Localization_id,
       CAST(dd.Day_id AS BIGINT) AS Day_id, f.Accident_duration
FROM f
JOIN w1 ON w1.ID = f.ID
LEFT JOIN wd ON wd.Temperature = w1.Temperature AND wd.Humidity = w1.Humidity
  AND wd.Visibility = w1.Visibility AND wd.Weather_condition = w1.Weather_condition
LEFT JOIN dd ON dd.Sunrise_Sunset = f.Sunrise_Sunset AND dd.Civil_Twilight = f.Civil_Twilight
  AND dd.Nautical_Twilight = f.Nautical_Twilight AND dd.Astronomical_Twilight = f.Astronomical_Twilight
LEFT JOIN td ON td.Interval = f.Interval AND td.Day = f.Day AND td.Month = f.Month AND td.Year = f.Year
LEFT JOIN pd ON pd.Object_poi_count = f.Object_poi_count AND pd.Calming_poi_count = f.Calming_poi_count
  AND pd.Road_poi_count = f.Road_poi_count AND pd.Sign_poi_count = f.Sign_poi_count
LEFT JOIN ld ON ld.Zip_code = f.Zipcode AND ld.Street = f.Street
"""


def fact_rows_per_accident_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Per accident, the factors (ties, repeated members) whose product is its fact rows."""
    return facts.fact_rows_by_cause(*_fact_inputs(spark, root))


FACT_ROWS_PER_ACCIDENT_BY_CAUSE_SQL = f"""
WITH f AS ({accident_features_sql()}),
m AS ({WEATHER_MATCH_LATEST_SQL}),
wk AS (SELECT Temperature, Humidity, Visibility, Weather_condition, count(*) AS n FROM weather_dim GROUP BY ALL),
wr AS (SELECT m.ID, CAST(sum(coalesce(wk.n, 1)) AS BIGINT) AS weather_rows
       FROM m LEFT JOIN wk ON m.Temperature = wk.Temperature AND m.Humidity = wk.Humidity
         AND m.Visibility = wk.Visibility AND m.Weather_condition = wk.Weather_condition
       GROUP BY m.ID),
dk AS (SELECT Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, count(*) AS n
       FROM day_dim GROUP BY ALL),
tk AS (SELECT Interval, Day, Month, Year, count(*) AS n FROM time_dim GROUP BY ALL),
pk AS (SELECT Object_poi_count, Calming_poi_count, Road_poi_count, Sign_poi_count, count(*) AS n
       FROM poi_dim GROUP BY ALL),
lk AS (SELECT Zip_code, Street, count(*) AS n FROM location_dim GROUP BY ALL),
c AS (
  SELECT f.ID, wr.weather_rows, CAST(coalesce(dk.n, 0) AS BIGINT) AS day_members,
         CAST(coalesce(tk.n, 0) AS BIGINT) AS time_members, CAST(coalesce(pk.n, 0) AS BIGINT) AS poi_members,
         CAST(coalesce(lk.n, 0) AS BIGINT) AS location_members
  FROM f JOIN wr ON wr.ID = f.ID
  LEFT JOIN dk ON dk.Sunrise_Sunset = f.Sunrise_Sunset AND dk.Civil_Twilight = f.Civil_Twilight
    AND dk.Nautical_Twilight = f.Nautical_Twilight AND dk.Astronomical_Twilight = f.Astronomical_Twilight
  LEFT JOIN tk ON tk.Interval = f.Interval AND tk.Day = f.Day AND tk.Month = f.Month AND tk.Year = f.Year
  LEFT JOIN pk ON pk.Object_poi_count = f.Object_poi_count AND pk.Calming_poi_count = f.Calming_poi_count
    AND pk.Road_poi_count = f.Road_poi_count AND pk.Sign_poi_count = f.Sign_poi_count
  LEFT JOIN lk ON lk.Zip_code = f.Zipcode AND lk.Street = f.Street
)
SELECT *, weather_rows * day_members * time_members * poi_members * location_members AS fact_rows FROM c
"""
