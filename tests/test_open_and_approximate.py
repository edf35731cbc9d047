"""Queries whose output is open or approximate, checked against exact results and their laws."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.jobs import feeds, loads, reports, weather
from starloom.plans.dimensions import LOCATION_COLUMNS

from helpers import data_dir
from helpers import as_multiset

SF = "sf0.01"


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir(SF)
    approx = {r.Month: r.approx_accidents for r in reports.approx_distinct_accidents_by_month(spark, folder).collect()}
    exact = {r.Month: r.accidents for r in reports.distinct_accidents_by_month(spark, folder).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, duck):
    folder = data_dir(SF)
    rows = duck(SF).sql(
        "SELECT d.Sunrise_Sunset, f.Accident_duration FROM accidents_fact f JOIN day_dim d ON f.Day_id = d.Day_id"
    ).fetchall()
    groups: dict = {}
    for key, dur in rows:
        groups.setdefault(key, []).append(dur)
    for r in reports.approx_duration_quantiles(spark, folder).collect():
        values = sorted(v for v in groups[r.Sunrise_Sunset] if v is not None)
        assert r.fact_rows == len(groups[r.Sunrise_Sunset])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert est is None
                continue
            lo = values.index(est)
            hi = n - 1 - values[::-1].index(est)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_heavy_hitter_bounds(spark, duck):
    folder = data_dir(SF)
    exact = dict(duck(SF).sql(
        "SELECT Airport_Code, count(*) / sum(count(*)) OVER () FROM accident_rows "
        "WHERE Airport_Code IS NOT NULL GROUP BY Airport_Code"
    ).fetchall())
    got = {r.Airport_Code: r.est_share for r in feeds.approx_top_airports(spark, folder).collect()}
    for code, share in exact.items():
        if share >= 0.02:
            assert code in got
        if share < 0.01:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.002


def test_sample_size_per_feed(spark, duck):
    folder = data_dir(SF)
    sample = feeds.sample_accidents_by_feed(spark, folder)
    again = feeds.sample_accidents_by_feed(spark, folder)
    assert as_multiset(sample.collect()) == as_multiset(again.collect())
    sizes = Counter(r.feed for r in sample.collect())
    for feed, n in duck(SF).sql("SELECT feed, count(*) FROM accident_rows GROUP BY feed").fetchall():
        assert abs(sizes.get(feed, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_row_ids_cover_every_row(spark):
    ids = feeds.unique_row_ids(spark, data_dir(SF))
    total = ids.count()
    assert ids.select("row_id").distinct().count() == total
    assert ids.where(F.col("row_id").isNull()).count() == 0


@pytest.mark.parametrize("job,key,sql", [
    (loads.load_dim_day, "Day_id",
     "SELECT DISTINCT Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight FROM accident_rows "
     "WHERE NOT (Sunrise_Sunset IS NULL AND Civil_Twilight IS NULL AND Nautical_Twilight IS NULL "
     "AND Astronomical_Twilight IS NULL)"),
    (loads.load_dim_time, "Time_id",
     "SELECT DISTINCT CAST(hour(ts) // 6 AS INTEGER), CAST(day(ts) AS INTEGER), CAST(month(ts) AS INTEGER), "
     "CAST(year(ts) AS INTEGER) FROM (SELECT CASE WHEN regexp_full_match(Start_Time, "
     "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') THEN try_cast(Start_Time AS TIMESTAMP) END AS ts "
     "FROM accident_rows)"),
    (loads.load_dim_weather, "Weather_id",
     f"SELECT DISTINCT Temperature, Humidity, Visibility, Weather_condition FROM ({weather.PARSE_WEATHER_LOG_SQL})"),
])
def test_dimension_members_and_dense_keys(spark, duck, tmp_path, job, key, sql):
    db = f"t_{key.lower()}"
    built = job(spark, data_dir(SF), database=db)
    keys = sorted(r[0] for r in built.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))
    members = as_multiset(built.drop(key).collect())
    assert members == as_multiset(duck(SF).sql(sql).fetchall())


def test_poi_and_location_members(spark):
    folder = data_dir(SF)
    poi = loads.load_dim_poi(spark, folder, database="t_poi")
    assert sorted(r[0] for r in poi.select("Poi_id").collect()) == list(range(1, poi.count() + 1))
    loc = loads.load_dim_localization(spark, folder, database="t_loc")
    assert sorted(r[0] for r in loc.select("Localization_id").collect()) == list(range(1, loc.count() + 1))


def test_upserts_keep_keys_and_are_idempotent(spark):
    folder = data_dir(SF)
    merged = loads.upsert_dim_localization(spark, folder, database="t_up")
    stored = spark.read.parquet(os.path.join(folder, "location_dim.parquet"))
    kept = merged.join(stored.select("Localization_id"), "Localization_id", "left_semi")
    assert as_multiset(kept.collect()) == as_multiset(stored.select("Localization_id", *LOCATION_COLUMNS).collect())
    new_keys = sorted(r[0] for r in merged.join(stored, "Localization_id", "left_anti").select("Localization_id").collect())
    top = stored.agg(F.max("Localization_id")).first()[0]
    assert new_keys == list(range(top + 1, top + 1 + len(new_keys)))
    fact = loads.upsert_fact_by_accident(spark, folder, database="t_up")
    batch_ids = {r[0] for r in loads.fact_batch(spark, folder).select("Accidents_id").distinct().collect()}
    stored_fact = spark.read.parquet(os.path.join(folder, "accidents_fact.parquet"))
    untouched = stored_fact.where(~F.col("Accidents_id").isin(list(batch_ids)))
    assert fact.count() == untouched.count() + loads.fact_batch(spark, folder).count()


def test_duration_model_reports_both_sides(spark):
    out = {r.split: r for r in reports.duration_regression(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"train", "held_out"}
    assert all(r.rows > 0 and r.rmse >= 0 and r.baseline_rmse >= 0 for r in out.values())


def test_full_refresh_is_repeatable_and_consistent(spark):
    folder = data_dir("sf0.001")
    first = {t: as_multiset(df.collect()) for t, df in loads.load_star(spark, folder, database="t_full").items()}
    star = loads.load_star(spark, folder, database="t_full")
    assert {t: as_multiset(df.collect()) for t, df in star.items()} == first
    for table, key in (("Day", "Day_id"), ("Time", "Time_id"), ("Poi", "Poi_id"), ("Weather", "Weather_id"),
                       ("Localization", "Localization_id")):
        keys = sorted(r[0] for r in star[table].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
        fact_keys = star["Accidents"].where(F.col(key).isNotNull()).select(key)
        assert fact_keys.join(star[table].select(key), key, "left_anti").count() == 0
    assert star["Accidents"].count() > 0
