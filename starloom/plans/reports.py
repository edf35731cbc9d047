"""Reports over the stored star: the fact table joined to its dimensions.

Most reports count fact rows, not accidents: the fact load can multiply an
accident (tied observations, repeated dimension members), and the reports
say so in their column names (``accident_count`` and ``fact_rows`` count
rows, ``accidents`` counts distinct IDs).

Scale notes.  The fact table is the only large input.  Reports that count
rows first reduce it to one row per dimension key with a partially
aggregated ``groupBy`` - a key holding a third of the fact costs one row per
task - and only then join the dimension, so the join sees at most one row per
key.  Distinct counts keep (key, accident) pairs instead.  The join strategy
is left to Spark: a dimension read from files is broadcast when its estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
re-decides from measured sizes), and is joined by shuffle otherwise; an
explicit row count would cost one more job per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.accidents import POI_COUNTS

DIMENSION_KEYS = {
    "day_dim": "Day_id",
    "time_dim": "Time_id",
    "poi_dim": "Poi_id",
    "weather_dim": "Weather_id",
    "location_dim": "Localization_id",
}


def _rows_per_key(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows with a non-NULL accident id, per key value."""
    return fact.groupBy(key).agg(F.count("Accidents_id").alias("_n"))


def _pairs_per_key(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows per (key, accident)."""
    return fact.groupBy(key, "Accidents_id").agg(F.count(F.lit(1)).alias("_n"))


def _dim(dim: DataFrame, key: str, *attributes: str) -> DataFrame:
    return dim.select(key, *attributes)


def accidents_by_daylight(fact: DataFrame, day: DataFrame) -> DataFrame:
    joined = _rows_per_key(fact, "Day_id").join(_dim(day, "Day_id", "Sunrise_Sunset"), "Day_id")
    return joined.groupBy("Sunrise_Sunset").agg(F.sum("_n").cast("long").alias("accident_count"))


ACCIDENTS_BY_DAYLIGHT_SQL = """
SELECT d.Sunrise_Sunset, CAST(count(f.Accidents_id) AS BIGINT) AS accident_count
FROM accidents_fact f JOIN day_dim d ON f.Day_id = d.Day_id
GROUP BY d.Sunrise_Sunset
"""


def accidents_by_month(fact: DataFrame, time: DataFrame) -> DataFrame:
    joined = _rows_per_key(fact, "Time_id").join(_dim(time, "Time_id", "Month"), "Time_id")
    return joined.groupBy("Month").agg(F.sum("_n").cast("long").alias("accident_count"))


ACCIDENTS_BY_MONTH_SQL = """
SELECT t.Month, CAST(count(f.Accidents_id) AS BIGINT) AS accident_count
FROM accidents_fact f JOIN time_dim t ON f.Time_id = t.Time_id
GROUP BY t.Month
"""


def accidents_by_poi_total(fact: DataFrame, poi: DataFrame, k: int = 10) -> DataFrame:
    """Fact rows per total of the four POI counts; the ``k`` highest totals, NULL last."""
    total = F.col(POI_COUNTS[0]) + F.col(POI_COUNTS[1]) + F.col(POI_COUNTS[2]) + F.col(POI_COUNTS[3])
    members = _dim(poi.select("Poi_id", total.alias("sumAll")), "Poi_id", "sumAll")
    joined = _rows_per_key(fact, "Poi_id").join(members, "Poi_id")
    counted = joined.groupBy("sumAll").agg(F.sum("_n").cast("long").alias("accident_count"))
    return counted.orderBy(F.desc_nulls_last("sumAll")).limit(k)


ACCIDENTS_BY_POI_TOTAL_SQL = """
SELECT p.Object_poi_count + p.Calming_poi_count + p.Road_poi_count + p.Sign_poi_count AS sumAll,
       CAST(count(f.Accidents_id) AS BIGINT) AS accident_count
FROM accidents_fact f JOIN poi_dim p ON f.Poi_id = p.Poi_id
GROUP BY 1
ORDER BY sumAll DESC NULLS LAST
LIMIT 10
"""


def accidents_by_slot_and_daylight(fact: DataFrame, time: DataFrame, day: DataFrame) -> DataFrame:
    pre = fact.groupBy("Time_id", "Day_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = pre.join(_dim(time, "Time_id", "Interval"), "Time_id").join(_dim(day, "Day_id", "Sunrise_Sunset"), "Day_id")
    return joined.groupBy("Interval", "Sunrise_Sunset").agg(F.sum("_n").cast("long").alias("fact_rows"))


ACCIDENTS_BY_SLOT_AND_DAYLIGHT_SQL = """
SELECT t.Interval, d.Sunrise_Sunset, CAST(count(*) AS BIGINT) AS fact_rows
FROM accidents_fact f JOIN time_dim t ON f.Time_id = t.Time_id JOIN day_dim d ON f.Day_id = d.Day_id
GROUP BY t.Interval, d.Sunrise_Sunset
"""


def _rows_and_accidents(pairs: DataFrame, group: list[str]) -> DataFrame:
    return pairs.groupBy(*group).agg(
        F.sum("_n").cast("long").alias("fact_rows"), F.countDistinct("Accidents_id").alias("accidents")
    )


def accidents_by_state(fact: DataFrame, location: DataFrame) -> DataFrame:
    joined = _pairs_per_key(fact, "Localization_id").join(_dim(location, "Localization_id", "State"), "Localization_id")
    return _rows_and_accidents(joined, ["State"])


ACCIDENTS_BY_STATE_SQL = """
SELECT l.State, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
FROM accidents_fact f JOIN location_dim l ON f.Localization_id = l.Localization_id
GROUP BY l.State
"""


def accidents_by_weather_condition(fact: DataFrame, weather: DataFrame) -> DataFrame:
    pairs = _pairs_per_key(fact, "Weather_id")
    joined = pairs.join(_dim(weather, "Weather_id", "Weather_condition"), "Weather_id", "left")
    return _rows_and_accidents(joined, ["Weather_condition"])


ACCIDENTS_BY_WEATHER_CONDITION_SQL = """
SELECT w.Weather_condition, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
FROM accidents_fact f LEFT JOIN weather_dim w ON f.Weather_id = w.Weather_id
GROUP BY w.Weather_condition
"""


def accidents_by_year_month(fact: DataFrame, time: DataFrame) -> DataFrame:
    joined = _pairs_per_key(fact, "Time_id").join(_dim(time, "Time_id", "Year", "Month"), "Time_id")
    return _rows_and_accidents(joined, ["Year", "Month"])


ACCIDENTS_BY_YEAR_MONTH_SQL = """
SELECT t.Year, t.Month, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
FROM accidents_fact f JOIN time_dim t ON f.Time_id = t.Time_id
GROUP BY t.Year, t.Month
"""


def distinct_accidents_by_month(fact: DataFrame, time: DataFrame) -> DataFrame:
    joined = _pairs_per_key(fact, "Time_id").join(_dim(time, "Time_id", "Month"), "Time_id")
    return joined.groupBy("Month").agg(F.countDistinct("Accidents_id").alias("accidents"))


DISTINCT_ACCIDENTS_BY_MONTH_SQL = """
SELECT t.Month, CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
FROM accidents_fact f JOIN time_dim t ON f.Time_id = t.Time_id
GROUP BY t.Month
"""


def accidents_year_over_year(fact: DataFrame, time: DataFrame) -> DataFrame:
    dated = _dim(time, "Time_id", "Year", "Month").where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    joined = _pairs_per_key(fact, "Time_id").join(dated, "Time_id")
    per_month = joined.groupBy("Year", "Month").agg(F.countDistinct("Accidents_id").alias("accidents"))
    prev = per_month.select(
        (F.col("Year") + 1).alias("Year"), "Month", F.col("accidents").alias("prev_year_accidents")
    )
    return per_month.join(prev, ["Year", "Month"], "left").select(
        "Year", "Month", "accidents", "prev_year_accidents",
        (F.col("accidents") - F.col("prev_year_accidents")).alias("yoy_change"),
    )


ACCIDENTS_YEAR_OVER_YEAR_SQL = """
WITH m AS (
  SELECT t.Year, t.Month, CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
  FROM accidents_fact f JOIN time_dim t ON f.Time_id = t.Time_id
  WHERE t.Year IS NOT NULL AND t.Month IS NOT NULL
  GROUP BY t.Year, t.Month
)
SELECT m.Year, m.Month, m.accidents, p.accidents AS prev_year_accidents,
       m.accidents - p.accidents AS yoy_change
FROM m LEFT JOIN m p ON p.Year = m.Year - 1 AND p.Month = m.Month
"""


def approx_distinct_accidents_by_month(fact: DataFrame, time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accidents per month (relative error ``rsd``)."""
    joined = fact.select("Time_id", "Accidents_id").join(_dim(time, "Time_id", "Month"), "Time_id")
    return joined.groupBy("Month").agg(
        F.approx_count_distinct("Accidents_id", rsd=rsd).cast("double").alias("approx_accidents")
    )


def duration_stats_by_daylight(fact: DataFrame, day: DataFrame) -> DataFrame:
    pre = fact.groupBy("Day_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Accident_duration").alias("_sum"),
        F.count("Accident_duration").alias("_known"),
        F.min("Accident_duration").alias("_min"), F.max("Accident_duration").alias("_max"),
    )
    joined = pre.join(_dim(day, "Day_id", "Sunrise_Sunset"), "Day_id")
    return joined.groupBy("Sunrise_Sunset").agg(
        F.sum("_n").cast("long").alias("fact_rows"),
        (F.sum("_sum") / F.sum("_known")).alias("avg_minutes"),
        F.min("_min").alias("min_minutes"),
        F.max("_max").alias("max_minutes"),
    )


DURATION_STATS_BY_DAYLIGHT_SQL = """
SELECT d.Sunrise_Sunset, CAST(count(*) AS BIGINT) AS fact_rows, avg(f.Accident_duration) AS avg_minutes,
       min(f.Accident_duration) AS min_minutes, max(f.Accident_duration) AS max_minutes
FROM accidents_fact f JOIN day_dim d ON f.Day_id = d.Day_id
GROUP BY d.Sunrise_Sunset
"""


def approx_duration_quantiles(fact: DataFrame, day: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of duration by day and night.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches of all tasks, so its rank error is at most ``1 / accuracy``.
    """
    joined = fact.select("Day_id", "Accident_duration").join(_dim(day, "Day_id", "Sunrise_Sunset"), "Day_id")
    q = F.percentile_approx("Accident_duration", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("Sunrise_Sunset").agg(F.count(F.lit(1)).alias("fact_rows"), q.alias("_q")).select(
        "Sunrise_Sunset", "fact_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def fact_fanout_histogram(fact: DataFrame) -> DataFrame:
    per_accident = fact.where(F.col("Accidents_id").isNotNull()).groupBy("Accidents_id").agg(
        F.count(F.lit(1)).alias("rows_per_accident")
    )
    return per_accident.groupBy("rows_per_accident").agg(F.count(F.lit(1)).alias("accidents"))


FACT_FANOUT_HISTOGRAM_SQL = """
SELECT rows_per_accident, CAST(count(*) AS BIGINT) AS accidents
FROM (SELECT Accidents_id, CAST(count(*) AS BIGINT) AS rows_per_accident
      FROM accidents_fact WHERE Accidents_id IS NOT NULL GROUP BY Accidents_id)
GROUP BY rows_per_accident
"""


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_FACT_ROWS_SQL = """
SELECT Accidents_id, Time_id, Poi_id, Weather_id, Localization_id, Day_id, Accident_duration,
       CAST(count(*) AS BIGINT) AS copies
FROM accidents_fact
GROUP BY ALL
HAVING count(*) > 1
"""


def top_streets_per_state(fact: DataFrame, location: DataFrame, k: int = 3) -> DataFrame:
    places = _dim(location, "Localization_id", "State", "Street").where(
        F.col("State").isNotNull() & F.col("Street").isNotNull()
    )
    pre = fact.groupBy("Localization_id").agg(F.count(F.lit(1)).alias("_n"))
    per_street = pre.join(places, "Localization_id").groupBy("State", "Street").agg(
        F.sum("_n").cast("long").alias("fact_rows")
    )
    rank = F.row_number().over(Window.partitionBy("State").orderBy(F.desc("fact_rows"), F.asc("Street")))
    return (
        per_street.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("State", "rank", "Street", "fact_rows")
    )


TOP_STREETS_PER_STATE_SQL = """
WITH s AS (
  SELECT l.State, l.Street, CAST(count(*) AS BIGINT) AS fact_rows
  FROM accidents_fact f JOIN location_dim l ON f.Localization_id = l.Localization_id
  WHERE l.State IS NOT NULL AND l.Street IS NOT NULL
  GROUP BY l.State, l.Street
), r AS (
  SELECT State, CAST(row_number() OVER (PARTITION BY State ORDER BY fact_rows DESC, Street ASC) AS INTEGER) AS rank,
         Street, fact_rows
  FROM s
)
SELECT State, rank, Street, fact_rows FROM r WHERE rank <= 3
"""


def poi_count_collisions(poi: DataFrame) -> DataFrame:
    return (
        poi.groupBy(*POI_COUNTS)
        .agg(F.count(F.lit(1)).alias("members"), F.min("Poi_id").cast("long").alias("min_poi_id"))
        .where(F.col("members") > 1)
    )


POI_COUNT_COLLISIONS_SQL = """
SELECT Object_poi_count, Calming_poi_count, Road_poi_count, Sign_poi_count,
       CAST(count(*) AS BIGINT) AS members, CAST(min(Poi_id) AS BIGINT) AS min_poi_id
FROM poi_dim
GROUP BY ALL
HAVING count(*) > 1
"""


def denormalize_fact(
    fact: DataFrame, day: DataFrame, time: DataFrame, poi: DataFrame, weather: DataFrame, location: DataFrame
) -> DataFrame:
    """Every fact row with the attributes of all five dimensions; a missing member gives NULLs."""
    out = fact
    for dim, key, attrs in (
        (day, "Day_id", ["Sunrise_Sunset"]),
        (time, "Time_id", ["Interval", "Day", "Month", "Year"]),
        (poi, "Poi_id", list(POI_COUNTS)),
        (weather, "Weather_id", ["Temperature", "Humidity", "Visibility", "Weather_condition"]),
        (location, "Localization_id", ["Zip_code", "Street", "City", "County", "State", "Country", "Timezone"]),
    ):
        side = dim.select(F.col(key).alias(f"_k_{key}"), *attrs)
        out = out.join(side, F.col(key) == F.col(f"_k_{key}"), "left").drop(f"_k_{key}")
    return out.select(
        *fact.columns, "Sunrise_Sunset", "Interval", "Day", "Month", "Year", *POI_COUNTS,
        "Temperature", "Humidity", "Visibility", "Weather_condition",
        "Zip_code", "Street", "City", "County", "State", "Country", "Timezone",
    )


DENORMALIZE_FACT_SQL = """
SELECT f.Accidents_id, f.Time_id, f.Poi_id, f.Weather_id, f.Localization_id, f.Day_id, f.Accident_duration,
       d.Sunrise_Sunset, t.Interval, t.Day, t.Month, t.Year,
       p.Object_poi_count, p.Calming_poi_count, p.Road_poi_count, p.Sign_poi_count,
       w.Temperature, w.Humidity, w.Visibility, w.Weather_condition,
       l.Zip_code, l.Street, l.City, l.County, l.State, l.Country, l.Timezone
FROM accidents_fact f
LEFT JOIN day_dim d ON f.Day_id = d.Day_id
LEFT JOIN time_dim t ON f.Time_id = t.Time_id
LEFT JOIN poi_dim p ON f.Poi_id = p.Poi_id
LEFT JOIN weather_dim w ON f.Weather_id = w.Weather_id
LEFT JOIN location_dim l ON f.Localization_id = l.Localization_id
"""


def orphan_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values that no member of their dimension carries, with their fact rows."""
    parts = []
    for name, key in DIMENSION_KEYS.items():
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        members = dims[name].select(key).distinct()
        orphans = used.join(members, key, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("dimension"), F.col(key).cast("long").alias("key_value"), "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST(f.{key} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM accidents_fact f WHERE f.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {name} d WHERE d.{key} = f.{key})
GROUP BY f.{key}
"""
    for name, key in DIMENSION_KEYS.items()
)


def unused_dimension_members(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: its members and how many no fact row references."""
    parts = []
    for name, key in DIMENSION_KEYS.items():
        used = fact.where(F.col(key).isNotNull()).select(key).distinct()
        dim = dims[name].select(key)
        flagged = dim.join(used.withColumn("_used", F.lit(True)), key, "left")
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("_used").isNull(), 1)).alias("unused"),
        ).select(F.lit(name).alias("dimension"), "members", "unused"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNUSED_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accidents_fact f WHERE f.{key} = d.{key})) AS BIGINT) AS unused
FROM {name} d
"""
    for name, key in DIMENSION_KEYS.items()
)


def distinct_accidents_by_daylight(fact: DataFrame, day: DataFrame) -> DataFrame:
    """Distinct accidents, not fact rows, by day and night."""
    joined = _pairs_per_key(fact, "Day_id").join(_dim(day, "Day_id", "Sunrise_Sunset"), "Day_id")
    return joined.groupBy("Sunrise_Sunset").agg(F.countDistinct("Accidents_id").alias("accidents"))


DISTINCT_ACCIDENTS_BY_DAYLIGHT_SQL = """
SELECT d.Sunrise_Sunset, CAST(count(DISTINCT f.Accidents_id) AS BIGINT) AS accidents
FROM accidents_fact f JOIN day_dim d ON f.Day_id = d.Day_id
GROUP BY d.Sunrise_Sunset
"""
