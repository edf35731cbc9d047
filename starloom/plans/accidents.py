"""Accident feed rows: typing, repeatable deduplication, features and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import any_null, day_slot, duration_minutes, flag_count, parse_timestamp
from starloom.operators.dedup import first_per_key
from starloom.operators.quarantine import split_rejects
from starloom.sources.feeds import ACCIDENT_TYPES, LIGHT_COLUMNS, POI_FLAGS, conform

# The four point-of-interest groups and the flags each one adds up.
POI_GROUPS: dict[str, tuple[str, ...]] = {
    "Object_poi_count": ("Amenity", "Railway", "Station"),
    "Calming_poi_count": ("Bump", "Traffic_Calming", "Traffic_Signal"),
    "Road_poi_count": ("Crossing", "Junction", "Roundabout", "Turning_Loop"),
    "Sign_poi_count": ("Give_Way", "No_Exit", "Stop"),
}
POI_COUNTS = tuple(POI_GROUPS)

# Tie-break order among rows of one accident ID: every other column in table order.
ACCIDENT_ORDER = [c for c in ACCIDENT_TYPES if c != "ID"]
# The same order without the free-text description.  Rows that differ only in
# the description give identical features, so leaving it out keeps the choice
# repeatable while the scan skips the widest column.
FEATURE_ORDER = [c for c in ACCIDENT_ORDER if c != "Description"]

FEATURE_COLUMNS = [
    "ID", "Start_Time", "Interval", "Year", "Month", "Day", "Hour", *POI_COUNTS,
    "Airport_Code", "Zipcode", "Street", *LIGHT_COLUMNS,
]


def typed_accidents(rows: DataFrame) -> DataFrame:
    """Every feed row with declared types, taken by column name; nothing dropped."""
    return conform(rows, ACCIDENT_TYPES)


def poi_counts() -> list:
    """The four group counts; a count is NULL when one of its flags is NULL."""
    return [flag_count(*flags).alias(name) for name, flags in POI_GROUPS.items()]


def dedup_accidents(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ID: the first when its rows are sorted by all other columns.

    The order is ascending with NULL first, text by code point and false
    before true, so the survivor does not depend on row order or partitioning.
    """
    order = order or ACCIDENT_ORDER
    kept = rows.select("ID", *order)
    return first_per_key(kept.where(F.col("ID").isNotNull()), ["ID"], order)


def accident_features(rows: DataFrame, keep_end_time: bool = False) -> DataFrame:
    """One row per accident with parsed start, slot, date parts and POI group counts."""
    acc = dedup_accidents(rows, FEATURE_ORDER)
    start = parse_timestamp("Start_Time")
    extra = [duration_minutes(start, parse_timestamp("End_Time")).alias("Accident_duration")] if keep_end_time else []
    feats = acc.select(
        "ID", start.alias("Start_Time"), *[F.col(c) for c in ("Airport_Code", "Zipcode", "Street", *LIGHT_COLUMNS)],
        *poi_counts(), *extra,
    )
    t = F.col("Start_Time")
    feats = feats.withColumns({
        "Interval": day_slot(t), "Year": F.year(t), "Month": F.month(t),
        "Day": F.dayofmonth(t), "Hour": F.hour(t),
    })
    return feats.select(*FEATURE_COLUMNS, *(["Accident_duration"] if keep_end_time else []))


def negative_durations(rows: DataFrame) -> DataFrame:
    """Rows whose end time precedes their start time, with the (negative) minutes."""
    start, end = parse_timestamp("Start_Time"), parse_timestamp("End_Time")
    return (
        rows.select("feed", "ID", start.alias("Start_Time"), end.alias("End_Time"))
        .where(F.col("End_Time") < F.col("Start_Time"))
        .withColumn("minutes", duration_minutes("Start_Time", "End_Time"))
    )


def rejection_rules() -> list:
    """Why the fact load would lose a row, in the order the checks apply."""
    return [
        ("null_id", F.col("ID").isNull()),
        ("bad_start", parse_timestamp("Start_Time").isNull()),
        ("no_light", any_null(*LIGHT_COLUMNS)),
        ("null_flag", any_null(*POI_FLAGS)),
        ("no_location", any_null("Zipcode", "Street")),
    ]


def validate_accidents(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` feed rows; rejected rows carry the first failing reason."""
    return split_rejects(rows, rejection_rules())


def raw_intake_by_month(rows: DataFrame) -> DataFrame:
    """Rows and distinct IDs per feed and start month."""
    t = parse_timestamp("Start_Time")
    return (
        rows.select("feed", "ID", F.year(t).alias("Year"), F.month(t).alias("Month"))
        .where(F.col("Year").isNotNull())
        .groupBy("feed", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ID").alias("distinct_ids"))
    )


def light_condition_mix(rows: DataFrame) -> DataFrame:
    """Rows per combination of the four light columns, partly missing ones included."""
    return rows.groupBy(*LIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "in_fact_lookup", ~any_null(*LIGHT_COLUMNS)
    )


def repeated_accident_ids(rows: DataFrame) -> DataFrame:
    """IDs delivered more than once, with rows, feeds and differing versions.

    Counting per ID comes first (partially aggregated), so the wide
    comparison of versions only touches the rows of repeated IDs.
    """
    others = [c for c in rows.columns if c not in ("ID", "feed")]
    counts = (
        rows.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("feed").alias("feeds"))
        .where(F.col("rows") > 1)
    )
    repeated = rows.join(counts.select("ID"), "ID", "left_semi")
    versions = repeated.select("ID", *others).distinct().groupBy("ID").agg(F.count(F.lit(1)).alias("versions"))
    return counts.join(versions, "ID").select("ID", "rows", "feeds", "versions")


def feed_reconciliation(rows: DataFrame) -> DataFrame:
    """Per feed: rows, NULL IDs, distinct IDs and IDs also delivered by another feed."""
    per_feed = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ID").isNull(), 1)).alias("null_ids"),
    )
    pairs = rows.where(F.col("ID").isNotNull()).select("feed", "ID").distinct()
    feeds_per_id = pairs.groupBy("ID").agg(F.count(F.lit(1)).alias("_feeds"))
    ids = pairs.join(feeds_per_id, "ID").groupBy("feed").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("_feeds") > 1, 1)).alias("shared_ids"),
    )
    return per_feed.join(ids, "feed", "left").select(
        "feed", "rows", "null_ids",
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
        F.coalesce("shared_ids", F.lit(0)).alias("shared_ids"),
    )


def top_airports_by_accidents(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most distinct accidents, ties by code; a ranked top-k."""
    counted = (
        rows.where(F.col("ID").isNotNull() & F.col("Airport_Code").isNotNull())
        .select("Airport_Code", "ID").distinct()
        .groupBy("Airport_Code").agg(F.count(F.lit(1)).alias("accidents"))
    )
    top = counted.orderBy(F.desc("accidents"), F.asc("Airport_Code")).limit(k)
    # The limited set has at most k rows, so ranking it in one task is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("accidents"), F.asc("Airport_Code")))
    return top.select(rank.cast("int").alias("rank"), "Airport_Code", "accidents").orderBy("rank")


def approx_top_airports(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of the rows that name a station.

    One aggregation pass over the rows: per-task partial counts, so the
    busiest station is combined before the shuffle.  The total is a scalar
    subquery over those per-station counts (the same shuffle, reused), not a
    second scan and not a join.
    """
    counts = rows.where(F.col("Airport_Code").isNotNull()).groupBy("Airport_Code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select("Airport_Code", (F.col("_n") / total).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def sample_accidents(rows: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of a file-backed table with probability ``fraction``; reproducible per seed.

    The draw hashes the seed with the row's place in its file, so it does not
    depend on how the files are split into tasks.

    Independent Bernoulli draws keep every feed's share in expectation, so the
    sample is stratified by feed without knowing the feeds in advance.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return rows.where(F.pmod(draw, F.lit(1_000_000)) < round(fraction * 1_000_000)).select(
        "feed", "ID", "Start_Time", "Airport_Code"
    )
