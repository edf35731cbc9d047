"""Build the five dimensions of the accident star schema, with dense surrogate keys.

Each builder reduces the feed to distinct members (partial aggregation, so
repeated values never travel more than once per task) and then numbers them
with :func:`starloom.operators.keys.dense_keys`, which spreads the numbering
over many tasks.  Which member gets which key is open; a rerun over the same
input gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import all_null, day_slot, parse_timestamp
from starloom.operators.keys import dense_keys
from starloom.operators.merge import add_new_members
from starloom.plans.accidents import poi_counts
from starloom.plans.weather import READING_COLUMNS
from starloom.sources.feeds import LIGHT_COLUMNS, POI_FLAGS

TIME_COLUMNS = ("Interval", "Day", "Month", "Year")
LOCATION_COLUMNS = ("Zip_code", "Street", "City", "County", "State", "Country", "Timezone")
GEO_ATTRIBUTES = ("City", "County", "State", "Country", "Timezone")


def _keyed(members: DataFrame, key: str) -> DataFrame:
    keyed = dense_keys(members, key)
    return keyed.select(F.col(key).cast("int").alias(key), *members.columns)


def day_members(rows: DataFrame) -> DataFrame:
    """Distinct light-condition tuples, without the all-NULL one."""
    return rows.select(*LIGHT_COLUMNS).distinct().where(~all_null(*LIGHT_COLUMNS))


def dim_day(rows: DataFrame) -> DataFrame:
    return _keyed(day_members(rows), "Day_id")


def time_members(rows: DataFrame) -> DataFrame:
    """Distinct (slot, day, month, year) of start times; an unreadable time gives the all-NULL member."""
    t = parse_timestamp("Start_Time")
    return rows.select(
        day_slot(t).alias("Interval"), F.dayofmonth(t).alias("Day"), F.month(t).alias("Month"), F.year(t).alias("Year")
    ).distinct()


def dim_time(rows: DataFrame) -> DataFrame:
    return _keyed(time_members(rows), "Time_id")


def poi_vectors(rows: DataFrame) -> DataFrame:
    """Distinct 13-flag vectors, without the all-NULL one."""
    return rows.select(*POI_FLAGS).distinct().where(~all_null(*POI_FLAGS))


def dim_poi(rows: DataFrame) -> DataFrame:
    """Number the distinct flag vectors, then reduce each to its four group counts.

    The counts are taken only after deduplication, so a count tuple appears
    once per distinct flag vector that produces it.
    """
    keyed = dense_keys(poi_vectors(rows), "Poi_id")
    return keyed.select(F.col("Poi_id").cast("int").alias("Poi_id"), *poi_counts())


def weather_members(observations: DataFrame) -> DataFrame:
    """Distinct readings of the log, NULL equal to NULL; station and time are not part of a member."""
    return observations.select(*READING_COLUMNS).distinct()


def dim_weather(observations: DataFrame) -> DataFrame:
    return _keyed(weather_members(observations), "Weather_id")


def enrich_geography(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Each accident row with every geography row of its own feed and zip; unmatched kept once.

    Zips compare as exact text.
    """
    side = geo.select(
        F.col("feed").alias("_g_feed"), F.col("Zipcode").alias("_g_zip"), *GEO_ATTRIBUTES
    )
    cond = (F.col("feed") == F.col("_g_feed")) & (F.col("Zipcode") == F.col("_g_zip"))
    return rows.join(side, cond, "left")


def located_streets(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct accident zip (``Zipcode``) and street with their feed's geography.

    ``Zip_code`` is the geography's zip, NULL without one.  Accident rows
    are reduced to distinct (feed, zip, street) before the join, so a busy
    street costs one row per task.
    """
    places = rows.select("feed", "Zipcode", "Street").distinct()
    enriched = enrich_geography(places, geo)
    return enriched.select("Zipcode", "Street", F.col("_g_zip").alias("Zip_code"), *GEO_ATTRIBUTES).distinct()


def location_members(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Location members without their keys.  Those whose zip had no geography may repeat."""
    return located_streets(rows, geo).select(*LOCATION_COLUMNS)


def dim_localization(rows: DataFrame, geo: DataFrame) -> DataFrame:
    # Numbered with the accident's zip, which tells members without geography apart and spreads them.
    keyed = dense_keys(located_streets(rows, geo), "Localization_id")
    return keyed.select(F.col("Localization_id").cast("int").alias("Localization_id"), *LOCATION_COLUMNS)


def upsert_localization(stored: DataFrame, rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Stored members with their keys, plus new zip-street members keyed after the largest key."""
    return add_new_members(stored, location_members(rows, geo), "Localization_id", LOCATION_COLUMNS)


def upsert_weather(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Stored readings with their keys, plus new distinct readings keyed after the largest key."""
    return add_new_members(stored, weather_members(observations), "Weather_id", READING_COLUMNS)
