"""Match events to observations at the same place on the same calendar date
whose hour of day lies within a band of the event's hour.

The band compares hour numbers (0-23), never crosses midnight, and a time
difference is counted in whole seconds.  Spark has no as-of join, and the
obvious plan - join on (place, date) and filter - produces every
event-observation pair of a place-day; one busy station makes that quadratic.
The matchers below never build those pairs.  They summarize observations per
(place, date, hour) with ordinary aggregates, look the summaries up by
equi-joins, and only then fetch the observations that actually win, so their
cost grows with the number of events plus observations.

Conventions: ``keys`` name the place columns, equal on both sides; ``left_ts``
and ``right_ts`` are zone-free timestamps.  A NULL key or time never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import second_of_day

_DATE, _HOUR, _SEC = "_b_date", "_b_hour", "_b_sec"


def _stamp(df: DataFrame, ts: str) -> DataFrame:
    t = F.col(ts)
    return df.withColumns({_DATE: F.to_date(t), _HOUR: F.hour(t), _SEC: second_of_day(t)})


def _valid(keys: Sequence[str], ts: str) -> Column:
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _hour_summary(right: DataFrame, keys: Sequence[str], right_ts: str) -> DataFrame:
    """Latest and earliest observation second per (keys, date, hour); partial aggregation."""
    obs = _stamp(right.where(_valid(keys, right_ts)).select(*keys, right_ts), right_ts)
    return obs.groupBy(*keys, _DATE, _HOUR).agg(
        F.max(_SEC).alias("_last_sec"), F.min(_SEC).alias("_first_sec")
    )


def _hours_around(hour: Column, low: int, high: int) -> Column:
    """Hours ``hour + low`` .. ``hour + high`` clipped to the day."""
    return F.sequence(F.greatest(hour + low, F.lit(0)), F.least(hour + high, F.lit(23)))


def latest_in_band(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, band_hours: int = 5
) -> DataFrame:
    """Add ``match_sec``: second of day of the latest candidate observation, or NULL.

    Observations are reduced to one row per (place, date) with the latest second of
    each of its 24 hours.  An event looks up that row and takes the latest
    second among the hours of its band.
    """
    obs = _stamp(right.where(_valid(keys, right_ts)).select(*keys, right_ts), right_ts)
    hours = range(24)
    latest = obs.groupBy(*keys, _DATE).agg(*[F.max(F.when(F.col(_HOUR) == h, F.col(_SEC))).alias(f"_h{h}") for h in hours])
    days = latest.select(*keys, _DATE, F.array(*[f"_h{h}" for h in hours]).alias("_latest"))
    first = F.greatest(F.col(_HOUR) - band_hours, F.lit(0))
    last = F.least(F.col(_HOUR) + band_hours, F.lit(23))
    in_band = F.slice("_latest", first + 1, last - first + 1)
    joined = _stamp(left, left_ts).join(days, [*keys, _DATE], "left")
    return joined.withColumn("match_sec", F.array_max(in_band)).drop("_latest")


def nearest_in_band(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, band_hours: int = 5
) -> DataFrame:
    """Add ``match_secs``: seconds of day of the nearest candidates (one or two), or NULL.

    The nearest candidate is either the latest observation at or before the
    event or the earliest at or after it.  Other hours of the band come from
    the hourly summary; the event's own hour is resolved by a running maximum
    and minimum over the events and observations of that (place, date, hour),
    sorted by time - a scan of the group, not a pairing.  Both neighbours are
    returned when they are equally near.  Also adds ``nearest_abs``.
    """
    hourly = _hour_summary(right, keys, right_ts)
    # Each hourly summary serves the event hours around it: its latest second
    # for events in later hours, its earliest second for events in earlier ones.
    spread = hourly.select(
        *keys, _DATE, F.col(_HOUR).alias("_obs_hour"), "_last_sec", "_first_sec",
        F.explode(_hours_around(F.col(_HOUR), -band_hours, band_hours)).alias(_HOUR),
    )
    other = (
        spread.select(
            *keys, _DATE, _HOUR,
            F.when(F.col(_HOUR) > F.col("_obs_hour"), F.col("_last_sec")).alias("_earlier_last"),
            F.when(F.col(_HOUR) < F.col("_obs_hour"), F.col("_first_sec")).alias("_later_first"),
        )
        .groupBy(*keys, _DATE, _HOUR)
        .agg(F.max("_earlier_last").alias("_before_other"), F.min("_later_first").alias("_after_other"))
    )

    valid = _valid(keys, left_ts)
    events = _stamp(left.where(valid), left_ts)
    payload = [c for c in left.columns]
    obs = _stamp(right.where(_valid(keys, right_ts)).select(*keys, right_ts), right_ts)
    stacked = events.select(
        *keys, _DATE, _HOUR, _SEC, F.lit(1).alias("_is_event"), F.struct(*payload).alias("_row")
    ).unionByName(
        obs.select(*keys, _DATE, _HOUR, _SEC, F.lit(0).alias("_is_event"), F.lit(None).cast(
            events.select(F.struct(*payload).alias("_row")).schema["_row"].dataType).alias("_row"))
    )
    group = Window.partitionBy(*keys, _DATE, _HOUR)
    obs_sec = F.when(F.col("_is_event") == 0, F.col(_SEC))
    upward = group.orderBy(F.col(_SEC).asc(), F.col("_is_event").asc()).rowsBetween(Window.unboundedPreceding, 0)
    downward = group.orderBy(F.col(_SEC).desc(), F.col("_is_event").asc()).rowsBetween(Window.unboundedPreceding, 0)
    scanned = (
        stacked.withColumn("_before_same", F.max(obs_sec).over(upward))
        .withColumn("_after_same", F.min(obs_sec).over(downward))
        .where(F.col("_is_event") == 1)
    )
    resolved = scanned.join(other, [*keys, _DATE, _HOUR], "left")
    before = F.greatest("_before_same", "_before_other")
    after = F.least("_after_same", "_after_other")
    d_before = F.col(_SEC) - before
    d_after = after - F.col(_SEC)
    nearest = F.least(d_before, d_after)
    winners = F.array_distinct(
        F.array_compact(F.array(F.when(d_before == nearest, before), F.when(d_after == nearest, after)))
    )
    matched = resolved.select(
        *[F.col(f"_row.{c}").alias(c) for c in payload],
        F.col(_DATE), F.col(_HOUR), F.col(_SEC),
        F.when(F.size(winners) > 0, winners).alias("match_secs"),
        nearest.cast("long").alias("nearest_abs"),
    )
    unmatched = _stamp(left.where(~valid), left_ts).select(
        *payload, _DATE, _HOUR, _SEC,
        F.lit(None).cast("array<int>").alias("match_secs"), F.lit(None).cast("long").alias("nearest_abs"),
    )
    return matched.unionByName(unmatched)


def attach_observations(
    matched: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_ts: str,
    right_columns: Sequence[str],
    match_col: str = "match_sec",
) -> DataFrame:
    """Left-join each event to every observation at its matched second.

    ``matched`` comes from :func:`latest_in_band` or :func:`nearest_in_band`
    (an array column is exploded first).  Repeated observations each give a
    row; an event without a match keeps one row with NULL observation
    columns.  Adds ``diff_seconds`` = event second minus observation second.
    """
    if dict(matched.dtypes)[match_col].startswith("array"):
        matched = matched.withColumn(match_col, F.explode_outer(match_col))
    extra = [c for c in right_columns if c != right_ts]
    obs = _stamp(right.where(_valid(keys, right_ts)).select(*keys, right_ts, *extra), right_ts).select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col(_DATE).alias("_o_date"),
        F.col(_SEC).alias("_o_sec"), *right_columns,
    )
    cond = [F.col(k) == F.col(f"_o_{k}") for k in keys] + [
        F.col(_DATE) == F.col("_o_date"), F.col(match_col) == F.col("_o_sec")
    ]
    joined = matched.join(obs, cond, "left")
    diff = F.when(F.col("_o_sec").isNotNull(), F.col(_SEC) - F.col("_o_sec")).cast("long")
    return joined.withColumn("diff_seconds", diff).drop(
        *[f"_o_{k}" for k in keys], "_o_date", "_o_sec", _DATE, _HOUR, _SEC
    )


def band_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, band_hours: int = 5
) -> DataFrame:
    """Every (event, observation) pair of the band, as an equi-join on the hour.

    This is the operator to use when the pairs themselves are the result.
    Each observation is offered to the event hours within the band, so the
    join key is (place, date, event hour): a busy place is split 24 ways and
    each pair is produced exactly once.  Adds ``hour_gap``.
    """
    events = _stamp(left.where(_valid(keys, left_ts)), left_ts)
    obs = _stamp(right.where(_valid(keys, right_ts)), right_ts)
    offered = obs.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col(_DATE).alias("_o_date"),
        F.col(_HOUR).alias("_o_hour"), *[F.col(c) for c in right.columns if c not in keys],
        F.explode(_hours_around(F.col(_HOUR), -band_hours, band_hours)).alias("_ev_hour"),
    )
    cond = [F.col(k) == F.col(f"_o_{k}") for k in keys] + [
        F.col(_DATE) == F.col("_o_date"), F.col(_HOUR) == F.col("_ev_hour")
    ]
    return (
        events.join(offered, cond, "inner")
        .withColumn("hour_gap", F.abs(F.col(_HOUR) - F.col("_o_hour")).cast("int"))
        .drop(*[f"_o_{k}" for k in keys], "_o_date", "_o_hour", "_ev_hour", _DATE, _HOUR, _SEC)
    )


def has_candidate(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str, band_hours: int = 5
) -> DataFrame:
    """Add boolean ``has_candidate``: some observation lies in the event's band."""
    hourly = _hour_summary(right, keys, right_ts)
    covered = (
        hourly.select(*keys, _DATE, F.explode(_hours_around(F.col(_HOUR), -band_hours, band_hours)).alias(_HOUR))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    stamped = _stamp(left, left_ts)
    return (
        stamped.join(covered, [*keys, _DATE, _HOUR], "left")
        .withColumn("has_candidate", F.coalesce(F.col("_covered"), F.lit(False)))
        .drop("_covered", _DATE, _HOUR, _SEC)
    )
