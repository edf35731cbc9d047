"""Physical plans of the main jobs: no all-pairs joins, no Python in the data path, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from starloom.jobs import feeds, loads, matching, reports, weather
from starloom.plans import dimensions as dims
from starloom.plans.geography import zip_street_keys
from starloom.plans.weather import parse_weather_log
from starloom.sources.tables import Tables

from helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

JOBS = [
    reports.accidents_by_daylight,
    reports.accidents_by_poi_total,
    reports.accidents_by_month,
    reports.denormalize_fact,
    reports.top_streets_per_state,
    feeds.dedup_accidents_by_id,
    feeds.accident_features,
    feeds.surrogate_keys_dense,
    weather.parse_weather_log,
    matching.weather_match_latest,
    matching.weather_match_nearest,
    matching.band_join_airport_day,
    matching.weather_coverage_by_airport,
    loads.fact_batch,
    loads.fact_one_row_per_accident,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairs_join_and_no_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_report_reads_only_the_columns_it_needs(spark):
    plan = plan_text(reports.accidents_by_daylight(spark, data_dir("sf0.001")))
    fact_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "Accidents_id" in line]
    assert fact_schema == ["ReadSchema: struct<Accidents_id:string,Day_id:bigint>"]


def test_feature_dedup_skips_the_description(spark):
    plan = plan_text(feeds.accident_features(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "Start_Time" in line]
    assert scans and all("Description" not in line for line in scans)


def _single_partition_inputs(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_large_dimensions_are_numbered_without_a_single_task_window(spark):
    """Only one row per bucket (the bucket sizes) is ever gathered into one partition."""
    t = Tables(spark, data_dir("sf0.001"))
    for df in (
        dims.dim_localization(t.accident_rows, t.geo_rows),
        dims.dim_weather(parse_weather_log(t.weather_lines)),
        zip_street_keys(t.accident_rows),
    ):
        inputs = _single_partition_inputs(df)
        assert inputs, "expected the bucket offsets to be gathered"
        assert all(line.startswith("+- HashAggregate(keys=[_part") for line in inputs), inputs
