"""Shared Spark session and test-data locations.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` folder with NULLs and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from helpers import data_dir
from pyspark.sql import SparkSession

TABLES = (
    "accident_rows", "geo_rows", "weather_lines", "accidents_fact", "day_dim", "time_dim", "poi_dim",
    "weather_dim", "location_dim",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections over the test folders, one per folder name, views named like the tables."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(folder)}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]

    return connect
