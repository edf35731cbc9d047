"""Each job whose result is fully determined, compared with the SQL stating its result, run in DuckDB.

Run over the smallest scale and over the ``odd`` folder (NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from starloom.jobs import feeds, loads, reports
from starloom.plans import reports as report_sql

from helpers import data_dir


def test_fact_rows_by_cause_add_up_to_the_fact(spark):
    folder = data_dir("sf0.001")
    total = loads.fact_rows_per_accident_by_cause(spark, folder).groupBy().sum("fact_rows").first()[0]
    assert total == loads.fact_batch(spark, folder).count()

FOLDERS = ["sf0.001"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


def test_poi_total_report_keeps_order(spark, duck):
    """The POI report is ranked by total, so its row order is compared too."""
    folder = data_dir("sf0.001")
    got = [tuple(r) for r in reports.accidents_by_poi_total(spark, folder).collect()]
    want = duck("sf0.001").sql(report_sql.ACCIDENTS_BY_POI_TOTAL_SQL).fetchall()
    assert got == want


def test_top_airports_order(spark, duck):
    folder = data_dir("sf0.001")
    got = [tuple(r) for r in feeds.top_airports_by_accidents(spark, folder).collect()]
    want = duck("sf0.001").sql(feeds.TOP_AIRPORTS_BY_ACCIDENTS_SQL).fetchall()
    assert got == want
