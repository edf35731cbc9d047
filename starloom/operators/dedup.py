"""Keep one repeatable row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key: the first row in ``order``.

    ``order`` lists columns compared ascending, NULL before any value, text
    by code point and false before true; columns not listed break the
    remaining ties, so the survivor never depends on input order or
    partitioning.  The minimum of a struct is an ordinary aggregate, so each
    task keeps one row per key before the shuffle: a key holding a third of
    all rows costs no more than any other key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in (order or rest) if c not in keys]
    tail = [c for c in rest if c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *tail)).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])
