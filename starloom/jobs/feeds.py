"""Jobs over the raw accident and geography feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.keys import with_row_ids
from starloom.plans import accidents as acc
from starloom.plans import geography as geo_plans
from starloom.sources.tables import Tables
from starloom.sources.warehouse import Warehouse


def read_accident_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All accident rows, columns taken by name with declared types; nothing dropped."""
    return acc.typed_accidents(Tables(spark, root).accident_rows)


def dedup_accidents_by_id(spark: SparkSession, root: str) -> DataFrame:
    """One repeatable row per accident ID."""
    rows = acc.dedup_accidents(Tables(spark, root).accident_rows)
    return rows.select("feed", "ID", "Severity", "Start_Time", "End_Time", "Street", "Zipcode", "Airport_Code")


def accident_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per accident with slot, date parts and POI group counts."""
    return acc.accident_features(Tables(spark, root).accident_rows)


def validate_accident_rows(spark: SparkSession, root: str, database: str = "star") -> DataFrame:
    """Write accepted rows to ``accident_rows_clean`` and rejected ones, with a reason, to
    ``accident_rows_rejected``; return the rejected rows."""
    accepted, rejected = acc.validate_accidents(Tables(spark, root).accident_rows)
    wh = Warehouse(spark, database)
    wh.replace(accepted, "accident_rows_clean")
    stored = wh.replace(rejected, "accident_rows_rejected")
    return stored.select("feed", "ID", "reason")


def unique_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """A distinct 64-bit id for every raw row, without a global sort."""
    return with_row_ids(Tables(spark, root).accident_rows.select("feed", "ID"), "row_id")


def surrogate_keys_dense(spark: SparkSession, root: str) -> DataFrame:
    """Distinct zip-street pairs numbered 1..N in attribute order."""
    return geo_plans.zip_street_keys(Tables(spark, root).accident_rows)


def raw_intake_by_month(spark: SparkSession, root: str) -> DataFrame:
    return acc.raw_intake_by_month(Tables(spark, root).accident_rows)


def light_condition_mix(spark: SparkSession, root: str) -> DataFrame:
    return acc.light_condition_mix(Tables(spark, root).accident_rows)


def repeated_accident_ids(spark: SparkSession, root: str) -> DataFrame:
    return acc.repeated_accident_ids(Tables(spark, root).accident_rows)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return acc.feed_reconciliation(Tables(spark, root).accident_rows)


def negative_durations(spark: SparkSession, root: str) -> DataFrame:
    return acc.negative_durations(Tables(spark, root).accident_rows)


def top_airports_by_accidents(spark: SparkSession, root: str) -> DataFrame:
    return acc.top_airports_by_accidents(Tables(spark, root).accident_rows)


def approx_top_airports(spark: SparkSession, root: str) -> DataFrame:
    return acc.approx_top_airports(Tables(spark, root).accident_rows)


def sample_accidents_by_feed(spark: SparkSession, root: str) -> DataFrame:
    return acc.sample_accidents(Tables(spark, root).accident_rows)


def left_enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_plans.left_enrich_geography(t.accident_rows, t.geo_rows)


def accidents_without_geography(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_plans.accidents_without_geography(t.accident_rows, t.geo_rows)


def geo_zip_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return geo_plans.geo_zip_conflicts(Tables(spark, root).geo_rows)


# Expected results stated in SQL (DuckDB) for the jobs above whose result is fully determined.
TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
    "THEN try_cast({c} AS TIMESTAMP) END"
)

FLAG_COLUMNS_SQL = (
    "Amenity, Bump, Crossing, Give_Way, Junction, No_Exit, Railway, Roundabout, Station, Stop, "
    "Traffic_Calming, Traffic_Signal, Turning_Loop"
)

READ_ACCIDENT_FEEDS_SQL = f"""
SELECT feed, ID, CAST(Severity AS INTEGER) AS Severity, {TIMESTAMP_SQL.format(c="Start_Time")} AS Start_Time,
       {TIMESTAMP_SQL.format(c="End_Time")} AS End_Time, Description, Street, Zipcode, Airport_Code,
       Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, {FLAG_COLUMNS_SQL}
FROM accident_rows
"""

DEDUP_ACCIDENTS_BY_ID_SQL = f"""
SELECT feed, ID, Severity, Start_Time, End_Time, Street, Zipcode, Airport_Code FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
    feed ASC NULLS FIRST, Severity ASC NULLS FIRST, Start_Time ASC NULLS FIRST, End_Time ASC NULLS FIRST,
    Description ASC NULLS FIRST, Street ASC NULLS FIRST, Zipcode ASC NULLS FIRST, Airport_Code ASC NULLS FIRST,
    Sunrise_Sunset ASC NULLS FIRST, Civil_Twilight ASC NULLS FIRST, Nautical_Twilight ASC NULLS FIRST,
    Astronomical_Twilight ASC NULLS FIRST,
    {", ".join(c.strip() + " ASC NULLS FIRST" for c in FLAG_COLUMNS_SQL.split(","))}) AS rn
  FROM accident_rows WHERE ID IS NOT NULL)
WHERE rn = 1
"""

def accident_features_sql(with_duration: bool = False) -> str:
    """SQL of the accident features; optionally with the accident's duration in minutes."""
    duration = (
        ",\n       CAST(round(date_diff('second', date_trunc('second', ts), date_trunc('second', te)) / 60.0)"
        " AS DOUBLE) AS Accident_duration"
        if with_duration else ""
    )
    order = ", ".join(c.strip() + " ASC NULLS FIRST" for c in FLAG_COLUMNS_SQL.split(","))
    return f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
      feed ASC NULLS FIRST, Severity ASC NULLS FIRST, Start_Time ASC NULLS FIRST, End_Time ASC NULLS FIRST,
      Street ASC NULLS FIRST, Zipcode ASC NULLS FIRST, Airport_Code ASC NULLS FIRST,
      Sunrise_Sunset ASC NULLS FIRST, Civil_Twilight ASC NULLS FIRST, Nautical_Twilight ASC NULLS FIRST,
      Astronomical_Twilight ASC NULLS FIRST, {order}) AS rn
    FROM accident_rows WHERE ID IS NOT NULL)
  WHERE rn = 1
), t AS (SELECT *, {TIMESTAMP_SQL.format(c="Start_Time")} AS ts, {TIMESTAMP_SQL.format(c="End_Time")} AS te FROM d)
SELECT ID, ts AS Start_Time, CAST(hour(ts) // 6 AS INTEGER) AS Interval, CAST(year(ts) AS INTEGER) AS Year,
       CAST(month(ts) AS INTEGER) AS Month, CAST(day(ts) AS INTEGER) AS Day, CAST(hour(ts) AS INTEGER) AS Hour,
       CAST(Amenity AS INTEGER) + CAST(Railway AS INTEGER) + CAST(Station AS INTEGER) AS Object_poi_count,
       CAST(Bump AS INTEGER) + CAST(Traffic_Calming AS INTEGER) + CAST(Traffic_Signal AS INTEGER) AS Calming_poi_count,
       CAST(Crossing AS INTEGER) + CAST(Junction AS INTEGER) + CAST(Roundabout AS INTEGER)
         + CAST(Turning_Loop AS INTEGER) AS Road_poi_count,
       CAST(Give_Way AS INTEGER) + CAST(No_Exit AS INTEGER) + CAST(Stop AS INTEGER) AS Sign_poi_count,
       Airport_Code, Zipcode, Street, Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight{duration}
FROM t
"""


ACCIDENT_FEATURES_SQL = accident_features_sql()

VALIDATE_ACCIDENT_ROWS_SQL = f"""
SELECT feed, ID, CASE
    WHEN ID IS NULL THEN 'null_id'
    WHEN ({TIMESTAMP_SQL.format(c="Start_Time")}) IS NULL THEN 'bad_start'
    WHEN Sunrise_Sunset IS NULL OR Civil_Twilight IS NULL OR Nautical_Twilight IS NULL
         OR Astronomical_Twilight IS NULL THEN 'no_light'
    WHEN {" OR ".join(c.strip() + " IS NULL" for c in FLAG_COLUMNS_SQL.split(","))} THEN 'null_flag'
    WHEN Zipcode IS NULL OR Street IS NULL THEN 'no_location'
  END AS reason
FROM accident_rows
WHERE reason IS NOT NULL
"""

SURROGATE_KEYS_DENSE_SQL = """
SELECT Zipcode, Street,
       CAST(row_number() OVER (ORDER BY Zipcode ASC NULLS FIRST, Street ASC NULLS FIRST) AS BIGINT) AS pair_id
FROM (SELECT DISTINCT Zipcode, Street FROM accident_rows)
"""

RAW_INTAKE_BY_MONTH_SQL = f"""
SELECT feed, CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ID) AS BIGINT) AS distinct_ids
FROM (SELECT feed, ID, {TIMESTAMP_SQL.format(c="Start_Time")} AS ts FROM accident_rows)
WHERE ts IS NOT NULL
GROUP BY ALL
"""

LIGHT_CONDITION_MIX_SQL = """
SELECT Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, CAST(count(*) AS BIGINT) AS rows,
       (Sunrise_Sunset IS NOT NULL AND Civil_Twilight IS NOT NULL AND Nautical_Twilight IS NOT NULL
        AND Astronomical_Twilight IS NOT NULL) AS in_fact_lookup
FROM accident_rows
GROUP BY Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight
"""

REPEATED_ACCIDENT_IDS_SQL = """
WITH c AS (
  SELECT ID, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT feed) AS BIGINT) AS feeds
  FROM accident_rows WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1
), v AS (
  SELECT ID, CAST(count(*) AS BIGINT) AS versions FROM (
    SELECT DISTINCT ID, Severity, Start_Time, End_Time, Description, Street, Zipcode, Airport_Code,
      Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, Amenity, Bump, Crossing,
      Give_Way, Junction, No_Exit, Railway, Roundabout, Station, Stop, Traffic_Calming, Traffic_Signal, Turning_Loop
    FROM accident_rows WHERE ID IN (SELECT ID FROM c))
  GROUP BY ID
)
SELECT c.ID, c.rows, c.feeds, v.versions FROM c JOIN v ON c.ID = v.ID
"""

FEED_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT feed, ID FROM accident_rows WHERE ID IS NOT NULL),
     n AS (SELECT ID, count(*) AS feeds FROM p GROUP BY ID)
SELECT r.feed, r.rows, r.null_ids, CAST(coalesce(i.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(i.shared_ids, 0) AS BIGINT) AS shared_ids
FROM (SELECT feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ID IS NULL) AS BIGINT) AS null_ids
      FROM accident_rows GROUP BY feed) r
LEFT JOIN (SELECT p.feed, count(*) AS distinct_ids, count(*) FILTER (WHERE n.feeds > 1) AS shared_ids
           FROM p JOIN n ON p.ID = n.ID GROUP BY p.feed) i ON r.feed = i.feed
"""

NEGATIVE_DURATIONS_SQL = f"""
SELECT feed, ID, s AS Start_Time, e AS End_Time,
       CAST(round((date_diff('second', date_trunc('second', s), date_trunc('second', e))) / 60.0) AS DOUBLE) AS minutes
FROM (SELECT feed, ID, {TIMESTAMP_SQL.format(c="Start_Time")} AS s, {TIMESTAMP_SQL.format(c="End_Time")} AS e FROM accident_rows)
WHERE s IS NOT NULL AND e IS NOT NULL AND e < s
"""

TOP_AIRPORTS_BY_ACCIDENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, Airport_Code ASC) AS INTEGER) AS rank, Airport_Code, accidents
FROM (SELECT Airport_Code, CAST(count(DISTINCT ID) AS BIGINT) AS accidents FROM accident_rows
      WHERE ID IS NOT NULL AND Airport_Code IS NOT NULL GROUP BY Airport_Code)
ORDER BY accidents DESC, Airport_Code ASC
LIMIT 10
"""

LEFT_ENRICH_GEOGRAPHY_SQL = """
SELECT a.feed, a.ID, a.Zipcode, a.Street, g.City, g.County, g.State, g.Country, g.Timezone
FROM accident_rows a LEFT JOIN geo_rows g ON a.feed = g.feed AND a.Zipcode = g.Zipcode
"""

ACCIDENTS_WITHOUT_GEOGRAPHY_SQL = """
SELECT a.feed, a.Zipcode, CAST(count(*) AS BIGINT) AS accident_rows,
       CAST((SELECT count(DISTINCT g2.feed) FROM geo_rows g2 WHERE g2.Zipcode = a.Zipcode) AS BIGINT) AS other_feeds
FROM accident_rows a
WHERE a.Zipcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geo_rows g WHERE g.feed = a.feed AND g.Zipcode = a.Zipcode)
GROUP BY a.feed, a.Zipcode
"""

GEO_ZIP_CONFLICTS_SQL = """
SELECT Zipcode, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT feed) AS BIGINT) AS feeds,
       CAST(count(DISTINCT (City, County, State, Country, Timezone)) AS BIGINT) AS versions
FROM geo_rows WHERE Zipcode IS NOT NULL
GROUP BY Zipcode
HAVING count(DISTINCT (City, County, State, Country, Timezone)) > 1 OR count(DISTINCT feed) > 1
"""


def location_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_plans.location_spelling_variants(t.accident_rows, t.geo_rows)


LOCATION_SPELLING_VARIANTS_SQL = geo_plans.LOCATION_SPELLING_VARIANTS_SQL
