"""Merge new rows into stored tables: new dimension members and replaced fact groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import dense_keys


def add_new_members(
    stored: DataFrame, candidates: DataFrame, key: str, attributes: Sequence[str], above: int = 0
) -> DataFrame:
    """Stored members unchanged, plus candidates not yet stored, keyed after the largest key.

    A candidate equal to a stored member on every attribute (NULL equal to
    NULL) is skipped; the rest are added once per distinct tuple and numbered
    without gaps from the first key over ``max(key)`` and ``above``.  Merging the same candidates again
    adds nothing.
    """
    attributes = list(attributes)
    cand = candidates.select(*attributes).distinct()
    known = stored.select(*[F.col(a).alias(f"_s_{a}") for a in attributes])
    cond = [F.col(a).eqNullSafe(F.col(f"_s_{a}")) for a in attributes]
    fresh = cand.join(known, cond, "left_anti")
    next_key = F.greatest(stored.agg(F.max(key)).scalar(), F.lit(above)) + 1
    numbered = dense_keys(fresh, key, start=next_key)
    key_type = dict(stored.dtypes)[key]
    return stored.select(key, *attributes).unionByName(
        numbered.select(F.col(key).cast(key_type).alias(key), *attributes)
    )


def replace_groups(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose ``key`` is absent from ``batch``, plus every batch row.

    A group present in the batch loses all its stored rows; stored duplicates
    of other groups are kept as they are.  Applying the same batch twice gives
    the same table.
    """
    incoming = batch.select(key).distinct()
    return stored.join(incoming, key, "left_anti").unionByName(batch.select(*stored.columns))
