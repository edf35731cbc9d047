"""Jobs that attach weather observations to accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.feeds import ACCIDENT_FEATURES_SQL
from starloom.jobs.weather import PARSE_WEATHER_LOG_SQL, observations, observations_once
from starloom.plans import accidents as acc
from starloom.plans import facts
from starloom.plans import matching as m
from starloom.sources.tables import Tables


def _features(spark: SparkSession, root: str) -> DataFrame:
    return acc.accident_features(Tables(spark, root).accident_rows)


def weather_match_latest(spark: SparkSession, root: str) -> DataFrame:
    return m.weather_match_latest(_features(spark, root), observations_once(spark, root))


def weather_match_nearest(spark: SparkSession, root: str) -> DataFrame:
    return m.weather_match_nearest(_features(spark, root), observations_once(spark, root))


def band_join_airport_day(spark: SparkSession, root: str) -> DataFrame:
    return m.band_join(_features(spark, root), observations(spark, root))


def min_time_diff_per_accident(spark: SparkSession, root: str) -> DataFrame:
    return m.min_time_diff(_features(spark, root), observations(spark, root))


def latest_not_nearest(spark: SparkSession, root: str) -> DataFrame:
    return m.latest_not_nearest(_features(spark, root), observations_once(spark, root))


def tied_weather_matches(spark: SparkSession, root: str) -> DataFrame:
    return m.tied_matches(weather_match_latest(spark, root))


def weather_coverage_by_airport(spark: SparkSession, root: str) -> DataFrame:
    return m.coverage_by_airport(_features(spark, root), observations_once(spark, root))


def required_location_lookup(spark: SparkSession, root: str) -> DataFrame:
    return facts.required_location_lookup(_features(spark, root), Tables(spark, root).location_dim)


# Expected results stated in SQL (DuckDB): the brute-force band join, ranked.
_SOD = "(hour({t}) * 3600 + minute({t}) * 60 + second({t}))"

BAND_CANDIDATES_SQL = f"""
SELECT a.ID, a.Airport_Code, o.observed, CAST(abs(hour(a.Start_Time) - hour(o.observed)) AS INTEGER) AS hour_gap,
       CAST({_SOD.format(t="a.Start_Time")} - {_SOD.format(t="o.observed")} AS BIGINT) AS diff_seconds,
       o.Temperature, o.Humidity, o.Visibility, o.Weather_condition
FROM ({ACCIDENT_FEATURES_SQL}) a
JOIN ({PARSE_WEATHER_LOG_SQL}) o
  ON a.Airport_Code = o.Airport_Code AND CAST(a.Start_Time AS DATE) = CAST(o.observed AS DATE)
 AND abs(hour(a.Start_Time) - hour(o.observed)) <= 5
"""

BAND_JOIN_AIRPORT_DAY_SQL = f"SELECT ID, Airport_Code, observed, hour_gap FROM ({BAND_CANDIDATES_SQL})"

_MATCH_SQL = """
WITH c AS ({cand}),
r AS (SELECT *, rank() OVER (PARTITION BY ID ORDER BY {order}) AS rk FROM c)
SELECT ID, observed, diff_seconds, Temperature, Humidity, Visibility, Weather_condition FROM r WHERE rk = 1
UNION ALL
SELECT ID, NULL, NULL, NULL, NULL, NULL, NULL FROM ({acc}) a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.ID = a.ID)
"""

WEATHER_MATCH_LATEST_SQL = _MATCH_SQL.format(cand=BAND_CANDIDATES_SQL, order="diff_seconds", acc=ACCIDENT_FEATURES_SQL)
WEATHER_MATCH_NEAREST_SQL = _MATCH_SQL.format(
    cand=BAND_CANDIDATES_SQL, order="abs(diff_seconds)", acc=ACCIDENT_FEATURES_SQL
)

MIN_TIME_DIFF_PER_ACCIDENT_SQL = f"""
SELECT a.ID, CAST(min(c.diff_seconds) AS BIGINT) AS min_diff_seconds
FROM ({ACCIDENT_FEATURES_SQL}) a LEFT JOIN ({BAND_CANDIDATES_SQL}) c ON a.ID = c.ID
GROUP BY a.ID
"""

LATEST_NOT_NEAREST_SQL = f"""
SELECT ID, latest_diff_seconds, nearest_abs_seconds FROM (
  SELECT ID, CAST(min(diff_seconds) AS BIGINT) AS latest_diff_seconds,
         CAST(min(abs(diff_seconds)) AS BIGINT) AS nearest_abs_seconds
  FROM ({BAND_CANDIDATES_SQL}) GROUP BY ID)
WHERE abs(latest_diff_seconds) > nearest_abs_seconds
"""

TIED_WEATHER_MATCHES_SQL = f"""
SELECT ID, CAST(count(*) AS BIGINT) AS winners,
       CAST(count(DISTINCT (Temperature, Humidity, Visibility, Weather_condition)) AS BIGINT) AS distinct_readings
FROM ({WEATHER_MATCH_LATEST_SQL}) GROUP BY ID HAVING count(*) > 1
"""

WEATHER_COVERAGE_BY_AIRPORT_SQL = f"""
WITH a AS (SELECT * FROM ({ACCIDENT_FEATURES_SQL}) WHERE Airport_Code IS NOT NULL),
o AS (SELECT Airport_Code, count(*) AS n FROM ({PARSE_WEATHER_LOG_SQL}) GROUP BY Airport_Code),
m AS (SELECT DISTINCT ID FROM ({BAND_CANDIDATES_SQL}))
SELECT a.Airport_Code, CAST(count(*) AS BIGINT) AS accidents, CAST(count(m.ID) AS BIGINT) AS matched,
       CAST(count(m.ID) AS DOUBLE) / count(*) AS share, CAST(coalesce(any_value(o.n), 0) AS BIGINT) AS observations
FROM a LEFT JOIN m ON a.ID = m.ID LEFT JOIN o ON a.Airport_Code = o.Airport_Code
GROUP BY a.Airport_Code
"""

REQUIRED_LOCATION_LOOKUP_SQL = f"""
SELECT a.ID, CAST(l.Localization_id AS BIGINT) AS Localization_id
FROM ({ACCIDENT_FEATURES_SQL}) a JOIN location_dim l ON a.Zipcode = l.Zip_code AND a.Street = l.Street
"""


def accidents_dropped_by_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Accidents of the feeds the fact load would drop, with the first failing lookup."""
    t = Tables(spark, root)
    return facts.accidents_dropped_by_fact_load(t.accident_rows, t.day_dim, t.time_dim, t.poi_dim, t.location_dim)


ACCIDENTS_DROPPED_BY_FACT_LOAD_SQL = f"""
SELECT ID, reason FROM (
  SELECT a.ID, CASE
    WHEN NOT EXISTS (SELECT 1 FROM day_dim d WHERE d.Sunrise_Sunset = a.Sunrise_Sunset
         AND d.Civil_Twilight = a.Civil_Twilight AND d.Nautical_Twilight = a.Nautical_Twilight
         AND d.Astronomical_Twilight = a.Astronomical_Twilight) THEN 'no_day'
    WHEN NOT EXISTS (SELECT 1 FROM time_dim t WHERE t.Interval = a.Interval AND t.Day = a.Day
         AND t.Month = a.Month AND t.Year = a.Year) THEN 'no_time'
    WHEN NOT EXISTS (SELECT 1 FROM poi_dim p WHERE p.Object_poi_count = a.Object_poi_count
         AND p.Calming_poi_count = a.Calming_poi_count AND p.Road_poi_count = a.Road_poi_count
         AND p.Sign_poi_count = a.Sign_poi_count) THEN 'no_poi'
    WHEN NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.Zip_code = a.Zipcode AND l.Street = a.Street)
         THEN 'no_location'
  END AS reason
  FROM ({ACCIDENT_FEATURES_SQL}) a)
WHERE reason IS NOT NULL
"""


def weather_gap_by_airport_day(spark: SparkSession, root: str) -> DataFrame:
    """Station-days with reports but with accidents that found none in their band."""
    return m.weather_gaps(_features(spark, root), observations_once(spark, root))


WEATHER_GAP_BY_AIRPORT_DAY_SQL = f"""
WITH a AS (SELECT * FROM ({ACCIDENT_FEATURES_SQL}) WHERE Airport_Code IS NOT NULL AND Start_Time IS NOT NULL),
m AS (SELECT DISTINCT ID FROM ({BAND_CANDIDATES_SQL})),
missed AS (SELECT a.Airport_Code, CAST(a.Start_Time AS DATE) AS obs_date, CAST(count(*) AS BIGINT) AS unmatched
           FROM a WHERE a.ID NOT IN (SELECT ID FROM m) GROUP BY ALL),
reported AS (SELECT Airport_Code, CAST(observed AS DATE) AS obs_date, CAST(count(*) AS BIGINT) AS observations
             FROM ({PARSE_WEATHER_LOG_SQL}) WHERE observed IS NOT NULL GROUP BY ALL)
SELECT missed.Airport_Code, missed.obs_date, missed.unmatched, reported.observations
FROM missed JOIN reported ON missed.Airport_Code = reported.Airport_Code AND missed.obs_date = reported.obs_date
"""
