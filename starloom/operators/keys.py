"""Row identifiers and dense surrogate keys that do not funnel rows into one task.

A plain ``row_number()`` over an unpartitioned window sends every row to a
single task.  Here rows are spread over ``n`` buckets, numbered within each
bucket, and shifted by the sizes of the buckets before them; the only data
gathered in one place is one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the position inside the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a distinct, non-NULL 64-bit id per row without sorting or shuffling."""
    return df.withColumn(name, F.monotonically_increasing_id())


def _partitions(spark: SparkSession, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, adopting ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "ordered surrogate keys materialize their range partitioning there"
        )
    sc.setCheckpointDir(configured)
    return configured


def _number(tagged: DataFrame, name: str, start: Column | int, columns: list[str]) -> DataFrame:
    """Key = rows in earlier buckets + position in own bucket + start.

    ``tagged`` carries ``_part`` (bucket) and ``_pos`` (0-based position in
    the bucket); both must be functions of the data alone, so every use of
    ``tagged`` agrees.
    """
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the window below sees at most num_partitions rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = (F.col("_offset") + F.col("_pos") + start_col).cast("long")
    return tagged.join(F.broadcast(offsets), "_part").select(key.alias(name), *columns)


def dense_keys(
    df: DataFrame,
    name: str,
    start: Column | int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``start`` .. ``start + N - 1`` with no gaps, in open order.

    Each row goes to one of ``n`` buckets by a hash of all its columns and
    is numbered inside its bucket in column order; both depend on the data
    alone, so a rerun, a retried task or a second use of the plan gives every
    row the same number (identical rows are interchangeable).  Distinct rows
    hash evenly, so no bucket is hot.  The key becomes the first column.
    """
    columns = df.columns
    n = _partitions(df.sparkSession, num_partitions)
    order = [F.col(c).asc_nulls_first() for c in columns]
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(n))).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    )
    return _number(tagged, name, start, columns)


def ordered_dense_keys(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    start: Column | int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start`` .. in ascending ``order`` (NULL first, text by code point).

    Rows are range-partitioned on ``order`` and sorted within partitions, so
    partition ``i`` holds only rows sorting before partition ``i + 1``.  The
    range bounds come from a sample, so the partitioned rows are checkpointed
    to the session's checkpoint folder once; the numbering is then computed
    from that fixed copy and cannot shift between the two uses below.
    """
    require_checkpoint_dir(df.sparkSession)
    columns = df.columns
    n = _partitions(df.sparkSession, num_partitions)
    sort = [F.col(c).asc_nulls_first() for c in order] + [
        F.col(c).asc_nulls_first() for c in columns if c not in order
    ]
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.select(
        *columns,
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    )
    return _number(tagged, name, start, columns)
