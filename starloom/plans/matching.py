"""Attach weather observations to accidents.

A candidate observation shares the accident's station and calendar date and
its hour of day is at most five away (hour numbers, so never across
midnight).  The time difference is accident start minus observation, in
whole seconds.  The load keeps the candidate with the smallest signed
difference - the latest observation, even one after the accident - and every
observation tied with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.temporal import attach_observations, band_pairs, has_candidate, latest_in_band, nearest_in_band
from starloom.plans.weather import READING_COLUMNS

BAND_HOURS = 5
KEYS = ["Airport_Code"]
MATCH_COLUMNS = ("ID", "observed", "diff_seconds", *READING_COLUMNS)


def _events(features: DataFrame) -> DataFrame:
    return features.select("ID", "Airport_Code", "Start_Time")


def weather_match_latest(features: DataFrame, observations: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every tied latest candidate per accident, or one row of NULLs when there is none.

    ``carry`` names further accident columns to keep.
    """
    events = features.select("ID", "Airport_Code", "Start_Time", *carry)
    matched = latest_in_band(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS)
    joined = attach_observations(matched, observations, KEYS, "observed", ["observed", *READING_COLUMNS])
    return joined.select(*MATCH_COLUMNS, *carry)


def weather_match_nearest(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Every candidate with the smallest absolute difference; the sign of ``diff_seconds`` is kept."""
    matched = nearest_in_band(_events(features), observations, KEYS, "Start_Time", "observed", BAND_HOURS)
    joined = attach_observations(
        matched, observations, KEYS, "observed", ["observed", *READING_COLUMNS], match_col="match_secs"
    )
    return joined.select(*MATCH_COLUMNS)


def min_time_diff(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Smallest signed difference per accident (that of the latest candidate), or NULL."""
    events = _events(features)
    matched = latest_in_band(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS)
    return matched.select("ID", (F.col("_b_sec") - F.col("match_sec")).cast("long").alias("min_diff_seconds"))


def latest_not_nearest(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Accidents whose latest candidate is farther away than their nearest one."""
    events = _events(features)
    latest = latest_in_band(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS).select(
        "ID", (F.col("_b_sec") - F.col("match_sec")).cast("long").alias("latest_diff_seconds")
    )
    nearest = nearest_in_band(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS).select(
        "ID", F.col("nearest_abs").alias("nearest_abs_seconds")
    )
    return (
        latest.join(nearest, "ID")
        .where(F.abs("latest_diff_seconds") > F.col("nearest_abs_seconds"))
        .select("ID", "latest_diff_seconds", "nearest_abs_seconds")
    )


def band_join(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Every accident-observation pair of the band, repeated observations pairing once per copy."""
    pairs = band_pairs(_events(features), observations.select(*KEYS, "observed"), KEYS, "Start_Time", "observed", BAND_HOURS)
    return pairs.select("ID", "Airport_Code", "observed", "hour_gap")


def tied_matches(matches: DataFrame) -> DataFrame:
    """Accidents with more than one winning observation, and how many distinct readings win."""
    readings = F.struct(*READING_COLUMNS)
    return (
        matches.groupBy("ID")
        .agg(F.count(F.lit(1)).alias("winners"), F.countDistinct(readings).alias("_d"))
        .where(F.col("winners") > 1)
        .select("ID", "winners", F.col("_d").alias("distinct_readings"))
    )


def coverage_by_airport(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Per station: accidents, how many have a candidate, their share, and observations."""
    events = _events(features).where(F.col("Airport_Code").isNotNull())
    flagged = has_candidate(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS)
    per_station = flagged.groupBy("Airport_Code").agg(
        F.count(F.lit(1)).alias("accidents"), F.count(F.when(F.col("has_candidate"), 1)).alias("matched")
    )
    obs = observations.groupBy("Airport_Code").agg(F.count(F.lit(1)).alias("observations"))
    return per_station.join(obs, "Airport_Code", "left").select(
        "Airport_Code", "accidents", "matched",
        (F.col("matched") / F.col("accidents")).cast("double").alias("share"),
        F.coalesce("observations", F.lit(0)).alias("observations"),
    )


def weather_gaps(features: DataFrame, observations: DataFrame) -> DataFrame:
    """Station-days where some accidents found no observation in their band although the
    station reported that day - holes in the log rather than silent stations.

    ``unmatched`` counts those accidents; ``observations`` the station's
    reports that day.
    """
    events = _events(features).where(F.col("Airport_Code").isNotNull() & F.col("Start_Time").isNotNull())
    flagged = has_candidate(events, observations, KEYS, "Start_Time", "observed", BAND_HOURS)
    missed = flagged.where(~F.col("has_candidate")).groupBy(
        "Airport_Code", F.to_date("Start_Time").alias("obs_date")
    ).agg(F.count(F.lit(1)).alias("unmatched"))
    reported = observations.where(F.col("observed").isNotNull()).groupBy(
        "Airport_Code", F.to_date("observed").alias("obs_date")
    ).agg(F.count(F.lit(1)).alias("observations"))
    return missed.join(reported, ["Airport_Code", "obs_date"])
