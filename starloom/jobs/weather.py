"""Jobs over the weather log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.keys import require_checkpoint_dir
from starloom.plans import facts
from starloom.plans import weather as w
from starloom.sources.tables import Tables
from starloom.sources.warehouse import Warehouse


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations parsed from the log of ``root``."""
    return w.parse_weather_log(Tables(spark, root).weather_lines)


def observations_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed observations written once to the session's checkpoint folder.

    For jobs that use the observations in two branches of one plan:
    splitting sentences costs far more than reading back the parsed rows
    (about a sixth of the log's size), Spark cannot share the parse between
    branches that keep different columns, and the checkpoint also cuts the
    lineage, so a lost executor never re-parses the log.
    """
    require_checkpoint_dir(spark)
    return observations(spark, root).checkpoint(eager=True)


def extract_weather_fields(spark: SparkSession, root: str) -> DataFrame:
    return w.extract_weather_fields(Tables(spark, root).weather_lines)


def parse_weather_log(spark: SparkSession, root: str) -> DataFrame:
    return observations(spark, root)


def quarantine_weather_lines(spark: SparkSession, root: str, database: str = "star") -> DataFrame:
    """Write unusable lines with their reason to ``weather_lines_rejected`` and return them."""
    _, rejected = w.split_weather_lines(Tables(spark, root).weather_lines)
    return Warehouse(spark, database).replace(rejected, "weather_lines_rejected")


def duplicate_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    return w.duplicate_lines(Tables(spark, root).weather_lines)


def observations_per_airport_day(spark: SparkSession, root: str) -> DataFrame:
    return w.observations_per_airport_day(observations(spark, root))


def weather_by_airport_month(spark: SparkSession, root: str) -> DataFrame:
    return w.weather_by_airport_month(observations(spark, root))


def optional_weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    return facts.optional_weather_lookup(observations(spark, root), Tables(spark, root).weather_dim)


# Expected results stated in SQL (DuckDB).  The twelve slots are captured by name, since
# DuckDB numbers at most nine groups.
_PATTERN_SQL = w.WEATHER_SENTENCE.replace("'", "''")
_FIELDS_SQL = "[" + ", ".join(f"'{f}'" for f in w.WEATHER_FIELDS) + "]"
_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
    "THEN try_cast({c} AS TIMESTAMP) END"
)

EXTRACT_WEATHER_FIELDS_SQL = f"""
SELECT r.* FROM (
  SELECT regexp_extract(line, '{_PATTERN_SQL}', {_FIELDS_SQL}) AS r
  FROM weather_lines WHERE regexp_matches(line, '{_PATTERN_SQL}'))
"""

PARSE_WEATHER_LOG_SQL = f"""
SELECT airport AS Airport_Code, {_TS.format(c="(obs_date || ' ' || obs_time)")} AS observed,
       try_cast(temperature AS FLOAT) AS Temperature, try_cast(humidity AS FLOAT) AS Humidity,
       try_cast(visibility AS FLOAT) AS Visibility, condition AS Weather_condition
FROM ({EXTRACT_WEATHER_FIELDS_SQL})
"""

QUARANTINE_WEATHER_LINES_SQL = f"""
SELECT line, CASE WHEN NOT regexp_matches(line, '{_PATTERN_SQL}') THEN 'no_match' ELSE 'bad_time' END AS reason
FROM (SELECT line, regexp_extract(line, '{_PATTERN_SQL}', {_FIELDS_SQL}) AS r FROM weather_lines)
WHERE NOT regexp_matches(line, '{_PATTERN_SQL}')
   OR ({_TS.format(c="(r.obs_date || ' ' || r.obs_time)")}) IS NULL
"""

DUPLICATE_WEATHER_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies FROM weather_lines GROUP BY line HAVING count(*) > 1
"""

OBSERVATIONS_PER_AIRPORT_DAY_SQL = f"""
SELECT Airport_Code, CAST(observed AS DATE) AS obs_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT observed) AS BIGINT) AS distinct_times
FROM ({PARSE_WEATHER_LOG_SQL}) WHERE observed IS NOT NULL
GROUP BY ALL
"""

WEATHER_BY_AIRPORT_MONTH_SQL = f"""
SELECT Airport_Code, CAST(year(observed) AS INTEGER) AS Year, CAST(month(observed) AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS observations, avg(CAST(Temperature AS DOUBLE)) AS avg_temperature,
       avg(CAST(Humidity AS DOUBLE)) AS avg_humidity
FROM ({PARSE_WEATHER_LOG_SQL}) WHERE observed IS NOT NULL
GROUP BY ALL
"""

OPTIONAL_WEATHER_LOOKUP_SQL = f"""
SELECT o.Airport_Code, o.observed, CAST(w.Weather_id AS BIGINT) AS Weather_id
FROM ({PARSE_WEATHER_LOG_SQL}) o
LEFT JOIN weather_dim w ON o.Temperature = w.Temperature AND o.Humidity = w.Humidity
  AND o.Visibility = w.Visibility AND o.Weather_condition = w.Weather_condition
"""
