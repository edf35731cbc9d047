"""Report jobs over the stored star schema of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import reports as r
from starloom.plans.regression import duration_regression as fit_duration_model
from starloom.sources.tables import Tables


def _dims(t: Tables) -> dict[str, DataFrame]:
    return {name: t[name] for name in r.DIMENSION_KEYS}


def accidents_by_daylight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_daylight(t.accidents_fact, t.day_dim)


def accidents_by_poi_total(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_poi_total(t.accidents_fact, t.poi_dim)


def accidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_month(t.accidents_fact, t.time_dim)


def accidents_by_slot_and_daylight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_slot_and_daylight(t.accidents_fact, t.time_dim, t.day_dim)


def accidents_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_state(t.accidents_fact, t.location_dim)


def accidents_by_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_weather_condition(t.accidents_fact, t.weather_dim)


def accidents_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_by_year_month(t.accidents_fact, t.time_dim)


def accidents_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.accidents_year_over_year(t.accidents_fact, t.time_dim)


def distinct_accidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.distinct_accidents_by_month(t.accidents_fact, t.time_dim)


def approx_distinct_accidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.approx_distinct_accidents_by_month(t.accidents_fact, t.time_dim)


def duration_stats_by_daylight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.duration_stats_by_daylight(t.accidents_fact, t.day_dim)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.approx_duration_quantiles(t.accidents_fact, t.day_dim)


def fact_fanout_histogram(spark: SparkSession, root: str) -> DataFrame:
    return r.fact_fanout_histogram(Tables(spark, root).accidents_fact)


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return r.duplicate_fact_rows(Tables(spark, root).accidents_fact)


def top_streets_per_state(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.top_streets_per_state(t.accidents_fact, t.location_dim)


def poi_count_collisions(spark: SparkSession, root: str) -> DataFrame:
    return r.poi_count_collisions(Tables(spark, root).poi_dim)


def denormalize_fact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.denormalize_fact(t.accidents_fact, t.day_dim, t.time_dim, t.poi_dim, t.weather_dim, t.location_dim)


def orphan_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.orphan_foreign_keys(t.accidents_fact, _dims(t))


def unused_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.unused_dimension_members(t.accidents_fact, _dims(t))


def duration_regression(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a duration model trained on the denormalized fact."""
    return fit_duration_model(denormalize_fact(spark, root))


def distinct_accidents_by_daylight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return r.distinct_accidents_by_daylight(t.accidents_fact, t.day_dim)
