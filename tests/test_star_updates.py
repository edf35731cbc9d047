"""Updates of all six star tables together, raw files, and removal of replaced data."""

from __future__ import annotations

import os

import pytest
from helpers import as_multiset, data_dir

from starloom.jobs import loads
from starloom.sources.feeds import FEEDS, GEO_COLUMNS, read_feed_files, write_feed_files
from starloom.sources.tables import Tables
from starloom.sources.warehouse import Warehouse


def test_lost_session_leaves_the_old_tables(spark):
    """A session that dies between two tables can't clean up; readers and the next writer still see the old rows."""
    wh = Warehouse(spark, "t_lost")
    wh.replace_all({"one": spark.range(1), "two": spark.range(1)})
    wh._note_switch({t: wh._folder(t) for t in ("one", "two")} | {"three": None})
    wh.replace(spark.range(5), "one")
    assert (wh.read("one").count(), wh.read("two").count(), spark.table("t_lost.one").count()) == (1, 1, 5)
    Warehouse(spark, "t_lost").undo_unfinished_switch()
    assert spark.table("t_lost.one").count() == 1


def test_replaced_data_are_deleted_and_nothing_else(spark, tmp_path):
    rows = loads.remove_replaced_table_data(spark, data_dir("sf0.001"), database="t_removed").collect()
    assert len(rows) == 6 and all(r.bytes_freed > 0 and r.replaced_files_left == 0 and r.rows > 0 for r in rows)
    wh = Warehouse(spark, "t_removed")
    wh.replace(wh.read("day_dim"), "day_dim")
    assert wh.replaced_files("day_dim") > 0
    assert Warehouse(spark, "t_removed").remove_replaced("day_dim") == 0  # written by another session
    assert wh.read("day_dim").count() == next(r.rows for r in rows if r.table_name == "day_dim")


def test_csv_files_keep_every_value(spark, tmp_path):
    """Texts made up to break CSV: quotes, commas, spaces, line breaks, backslashes; NULL next to empty text."""
    texts = [None, "", " ", " a ", '"', '""', 'a"b', ",", "a,\n\"b\"", "\\", "\\\"", "x\\", "\r", "a\r\nb", "#c", "NULL", "é\t", "'"]
    rows = [(FEEDS[i % 4], a, b, "US", t, None, "") for i, t in enumerate(texts) for a, b in ((t, "1"), ("01234", t))]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GEO_COLUMNS))
    paths = write_feed_files(table, f"{tmp_path}/geo")
    assert sorted(os.listdir(f"{tmp_path}/geo")) == sorted(FEEDS)
    back = read_feed_files(spark, paths, {c: "string" for c in GEO_COLUMNS})
    assert as_multiset(back.collect()) == as_multiset(table.collect())


def test_tables_are_built_from_rows_parsed_once(spark, tmp_path, monkeypatch):
    t, read = Tables(spark, data_dir("sf0.001")), []
    accidents, geography = write_feed_files(t.accident_rows, f"{tmp_path}/a"), write_feed_files(t.geo_rows, f"{tmp_path}/g")
    t.weather_lines.write.text(f"{tmp_path}/log")
    monkeypatch.setattr(loads, "load_star_tables", lambda wh, rows, *rest: read.extend(rows.inputFiles()))
    monkeypatch.setattr(loads, "star_reports", lambda star: star)
    loads.reports_from_raw_files(spark, accidents, geography, f"{tmp_path}/log", "t_once")
    assert read and not [path for path in read if path.endswith(".csv")]
