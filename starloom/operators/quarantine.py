"""Split rows into accepted and rejected ones, keeping the first failing reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL.

    A condition that evaluates to NULL counts as not failing, so rules should
    be written with ``isNull`` and ``coalesce`` where NULLs matter.
    """
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in rules])


def split_rejects(
    df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Return ``(accepted, rejected)``; rejected rows carry ``reason``.

    Every input row lands in exactly one of the two, in one pass each.
    """
    tagged = df.withColumn(reason, first_failure(rules))
    accepted = tagged.where(F.col(reason).isNull()).drop(reason)
    rejected = tagged.where(F.col(reason).isNotNull())
    return accepted, rejected
