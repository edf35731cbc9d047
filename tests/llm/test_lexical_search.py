"""Ranked documents, compared with SQL that scores every pair."""

from __future__ import annotations

import duckdb
import pytest
from helpers import assert_same, data_dir

from starloom.llm import lexical_search
from starloom.llm.jobs import ranked_documents
from starloom.llm.lexical_search import RANKED_DOCUMENTS_SQL, rank_documents


def tables(docs: str, items: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{docs}'")
    con.execute(f"CREATE VIEW benchmark AS FROM '{items}'")
    return con


@pytest.mark.parametrize("groups", [1, 64])
def test_job_equals_sql(spark, monkeypatch, groups):
    monkeypatch.setattr(lexical_search, "GROUPS", groups)
    folder = data_dir("sf0.01")
    assert_same(ranked_documents(spark, folder), tables(f"{folder}/documents.parquet", f"{folder}/benchmark.parquet"), RANKED_DOCUMENTS_SQL)


def test_odd_rows_equal_sql(spark, texts, tmp_path, monkeypatch):
    """Repeated and long queries, ties, copies, NULLs and clashing columns; queries in several blocks."""
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    docs = [r for r in dict.fromkeys(texts) if r[0] is not None] + [(90, "é É e-E " * 20_000, None, "clash", 1)]
    items = [(i, r[1], 5) for i, r in enumerate(docs)] + [(70, "É e", 5), (71, "?!", 5), (72, docs[3][1] * 30, 5)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, score string, words int").repartition(4)
    items = spark.createDataFrame(items, "item_id long, text string, rank int")
    docs.write.parquet(f"{tmp_path}/docs")
    items.write.parquet(f"{tmp_path}/items")
    assert_same(rank_documents(docs, items.union(items)), tables(f"{tmp_path}/docs/*.parquet", f"{tmp_path}/items/*.parquet"), RANKED_DOCUMENTS_SQL)


def test_null_ids_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "b a"), (2, "b a"), (1, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "B"), ("y", None)], "item_id string, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [
        ("x", 1, 2), ("x", 2, 2), ("x", 3, None)
    ]


def test_no_documents_or_queries(spark, no_documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(no_documents, items).collect() == []
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
