"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.keys import require_checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path of its own for every call, below the session's checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later uses read the files instead of computing ``df`` again, and a lost
    executor costs only the tasks it was running.  The files live as long as
    the checkpoint folder keeps them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
