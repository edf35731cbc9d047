"""Operators checked against brute-force versions on small inputs built here, odd rows included."""

from __future__ import annotations

import random
import re
import time
from datetime import datetime, timedelta

from pyspark.sql import Row
from pyspark.sql import functions as F

from starloom.operators.dedup import first_per_key
from starloom.operators.keys import dense_keys, ordered_dense_keys, with_row_ids
from starloom.operators.merge import add_new_members, replace_groups
from starloom.operators.records import extract_template, template_regex
from starloom.operators.temporal import attach_observations, band_pairs, latest_in_band, nearest_in_band
from starloom.sources.warehouse import Warehouse

PREFIX = "On "
SEPARATORS = (" ", " at ", ", T: ", ", C: ")


def _random_line(rng: random.Random) -> str:
    # Random text made up for the test: half shaped like the template (with
    # separators repeated inside slots), half arbitrary fragments.
    pieces = ["On ", "on ", " ", " at ", ", T: ", ", C: ", "x", "yy", "", "12", "é", " "]
    if rng.random() < 0.5:
        slots = [rng.choice(["2019-01-01", "a b", "x", "", " at ", ", C: z"]) for _ in range(5)]
        return PREFIX + "".join(s + sep for s, sep in zip(slots, SEPARATORS)) + slots[-1]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))


def test_template_split_equals_backtracking_regex(spark):
    rng = random.Random(5)
    lines = sorted({_random_line(rng) for _ in range(3000)})
    pattern = re.compile(template_regex(PREFIX, SEPARATORS).replace(r"\z", r"\Z"))  # Python's name for the end
    want = []
    for line in lines:
        m = pattern.search(line)
        if m:
            want.append((line, *m.groups()))
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = [f"f{i}" for i in range(len(SEPARATORS) + 1)]
    got = extract_template(df, PREFIX, SEPARATORS, fields, keep=["line"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert len(want) > 100


def _brute_matches(events, obs, band=5, nearest=False):
    out = {}
    for eid, place, ts in events:
        cands = []
        for oplace, ots in obs:
            if place is None or ts is None or oplace != place or ots.date() != ts.date():
                continue
            if abs(ts.hour - ots.hour) > band:
                continue
            diff = (ts.hour * 3600 + ts.minute * 60 + ts.second) - (ots.hour * 3600 + ots.minute * 60 + ots.second)
            cands.append((diff, ots))
        if not cands:
            out[eid] = [None]
            continue
        best = min(abs(d) if nearest else d for d, _ in cands)
        out[eid] = sorted(d for d, _ in cands if (abs(d) if nearest else d) == best)
    return out


def _random_events(rng):
    base = datetime(2020, 1, 1)
    events = []
    for i in range(300):
        ts = base + timedelta(days=rng.randint(0, 2), seconds=rng.randint(0, 86399))
        place = rng.choice(["A", "B", None]) if i % 17 else "A"
        events.append((f"E{i}", place, None if i % 23 == 0 else ts))
    obs = []
    for _ in range(400):
        ts = base + timedelta(days=rng.randint(0, 2), seconds=rng.randint(0, 86399), microseconds=rng.choice([0, 5]))
        obs.append((rng.choice(["A", "B"]), ts))
    obs += obs[:40]  # repeated reports give ties
    return events, obs


def test_latest_and_nearest_equal_brute_force(spark):
    rng = random.Random(11)
    events, obs = _random_events(rng)
    ev = spark.createDataFrame(events, "id string, place string, ts timestamp_ntz")
    ob = spark.createDataFrame(obs, "place string, observed timestamp_ntz")
    for nearest in (False, True):
        if nearest:
            m = nearest_in_band(ev, ob, ["place"], "ts", "observed")
            joined = attach_observations(m, ob, ["place"], "observed", ["observed"], match_col="match_secs")
        else:
            m = latest_in_band(ev, ob, ["place"], "ts", "observed")
            joined = attach_observations(m, ob, ["place"], "observed", ["observed"])
        got = {}
        for r in joined.collect():
            got.setdefault(r.id, []).append(r.diff_seconds)
        got = {k: sorted(v, key=lambda d: (d is not None, d)) for k, v in got.items()}
        assert got == _brute_matches(events, obs, nearest=nearest)


def test_latest_in_band_keeps_one_summary_row_per_place_and_day(spark):
    rows = [("A", datetime(2020, 1, 1, hour, 30)) for hour in range(24)]
    ob = spark.createDataFrame(rows, "place string, observed timestamp_ntz")
    ev = spark.createDataFrame([("e", "A", datetime(2020, 1, 1, 9, 0))], "id string, place string, ts timestamp_ntz")
    matched = latest_in_band(ev, ob, ["place"], "ts", "observed")
    assert [r.match_sec for r in matched.collect()] == [14 * 3600 + 1800]
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan  # no hour of observations is copied to other hours


def test_band_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    events, obs = _random_events(rng)
    ev = spark.createDataFrame(events, "id string, place string, ts timestamp_ntz")
    ob = spark.createDataFrame(obs, "place string, observed timestamp_ntz")
    got = sorted((r.id, r.observed, r.hour_gap) for r in band_pairs(ev, ob, ["place"], "ts", "observed").collect())
    want = sorted(
        (eid, ots, abs(ts.hour - ots.hour))
        for eid, place, ts in events
        for oplace, ots in obs
        if place is not None and ts is not None and place == oplace and ts.date() == ots.date()
        and abs(ts.hour - ots.hour) <= 5
    )
    assert got == want


def test_dense_keys_are_dense_and_stable(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"s{i % 11}") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string").distinct()
    one = {(r.a, r.b): r.k for r in dense_keys(df, "k").collect()}
    two = {(r.a, r.b): r.k for r in dense_keys(df.repartition(3), "k", num_partitions=4).collect()}
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    assert sorted(two.values()) == list(range(1, len(two) + 1))
    again = {(r.a, r.b): r.k for r in dense_keys(df.repartition(5), "k").collect()}
    assert again == one


def test_ordered_keys_follow_order(spark):
    rows = [(None if i % 9 == 0 else f"{i % 13:02d}", None if i % 4 == 0 else f"st{i % 3}") for i in range(100)]
    df = spark.createDataFrame(rows, "z string, s string").distinct()
    got = [(r.z, r.s) for r in ordered_dense_keys(df, "k", ["z", "s"], num_partitions=3).orderBy("k").collect()]
    want = sorted({r for r in rows}, key=lambda t: ((t[0] is not None, t[0] or ""), (t[1] is not None, t[1] or "")))
    assert got == want


def test_row_ids_distinct(spark):
    df = spark.createDataFrame([("x",)] * 50, "v string").repartition(4)
    ids = [r.row_id for r in with_row_ids(df).collect()]
    assert len(set(ids)) == 50 and None not in ids


def test_first_per_key_ignores_row_order(spark):
    rows = [("k1", 2, "b"), ("k1", 1, None), ("k1", 1, "a"), ("k2", None, "z"), ("k2", 3, "y")]
    for perm in (rows, rows[::-1]):
        df = spark.createDataFrame(perm, "id string, n int, t string").repartition(3)
        got = sorted(tuple(r) for r in first_per_key(df, ["id"], ["n", "t"]).collect())
        assert got == [("k1", 1, None), ("k2", None, "z")]


def test_merge_laws(spark):
    stored = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "b", "x")], "k long, p string, q string")
    cand = spark.createDataFrame([("a", None), ("c", "y"), ("c", "y"), (None, None)], "p string, q string")
    merged = add_new_members(stored, cand, "k", ["p", "q"])
    rows = sorted(tuple(r) for r in merged.collect())
    assert rows[:3] == [(1, "a", None), (2, "b", "x"), (3, "b", "x")]
    assert sorted(r[0] for r in rows) == [1, 2, 3, 4, 5]
    assert add_new_members(merged, cand, "k", ["p", "q"]).count() == merged.count()

    fact = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "id string, v int")
    batch = spark.createDataFrame([("A", 9), ("C", 3)], "id string, v int")
    once = replace_groups(fact, batch, "id")
    twice = replace_groups(once, batch, "id")
    assert sorted(tuple(r) for r in once.collect()) == [("A", 9), ("B", 2), ("C", 3)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_replace_is_atomic_and_repeatable(spark, tmp_path):
    wh = Warehouse(spark, "test_star", location=str(tmp_path / "db"))
    first = spark.createDataFrame([Row(a=1), Row(a=2)])
    wh.replace(first, "t")
    # An interrupted attempt leaves files in a folder the table never points to.
    orphan = tmp_path / "db" / "t_versions" / "0-interrupted"
    orphan.mkdir(parents=True)
    (orphan / "part-0.orc").write_bytes(b"partial")
    second = spark.createDataFrame([Row(a=3)])
    assert [r.a for r in wh.replace(second, "t").collect()] == [3]
    assert [r.a for r in wh.replace(second, "t").collect()] == [3]
    wh.recreate_star()
    assert wh.read("Day").count() == 0
    wh.insert(spark.createDataFrame([(1, "Day", "Day", "Day", "Day")],
                                    "Day_id int, Sunrise_Sunset string, Civil_Twilight string, "
                                    "Nautical_Twilight string, Astronomical_Twilight string"), "Day")
    assert wh.read("Day").count() == 1
    assert wh.read("t").where(F.col("a") == 3).count() == 1


def test_repeated_separators_take_no_backtracking(spark):
    # Made up for the test: every "c" comes before the first "b", so a regular expression would try all pairs of "a" and "b".
    repeats = 4000
    hopeless = "P" + "xc" * repeats + "xa" * repeats + "xb" * repeats + "x"
    df = spark.createDataFrame([(hopeless,), ("P1a2b3a4b5c6c",)], "line string")
    began = time.monotonic()
    got = extract_template(df, "P", ["a", "b", "c"], ["w", "x", "y", "z"]).collect()
    assert [tuple(r) for r in got] == [("1a2b3", "4", "5", "6c")]
    assert time.monotonic() - began < 20
