"""Exact search for the highest inner products between rows of a vector table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.metric_tree import MetricTree, from_bytes, to_bytes
from starloom.llm.tables import saved

#: Vectors in one tree, and queries that search it together.
TREE_ROWS, QUERY_ROWS = 16_384, 1_024


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its columns.  Components become ``floor(scale * x)``, so scores are exact
    integers.  Rows without an id, and vectors that are NULL, empty or hold a
    NULL or non-finite component, take no part.  Shorter vectors count as ending
    in zeros.  Rows that repeat a ``vec_id`` are rows of their own: each can be
    found, also by its copies.

    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  Rows are dealt to trees of about ``TREE_ROWS`` by
    hash, each tree is built once and blocks of queries pass it, and each tree
    returns ``k`` rows for a query.
    """
    x = F.col("embedding")
    sound = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    whole = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")))
    rows = vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))).where(sound & (F.size(x) > 0) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), "asks")
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector", "asks"))
    rows = saved(rows.withColumn("copy", copy), "vectors")
    total, reach, width = rows.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, v: s + v * v)), F.max(F.size("vector"))
    ).first()
    if not total:
        return rows.selectExpr("vec_id query_id", "copy rank", "vec_id", "0L score")
    trees = -(-total // TREE_ROWS)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        out = np.zeros((len(column), width), dtype=np.int64)
        for i, v in enumerate(column):
            out[i, : len(v.values)] = v.values.to_numpy(zero_copy_only=False)
        return out

    def pack(_: tuple, table: pa.Table) -> pa.Table:
        ids = np.column_stack([table.column(c).to_numpy() for c in ("vec_id", "copy")])
        return pa.table({"part": table.column("part")[:1], "ids": [to_bytes(ids)], "vectors": [to_bytes(matrix(table.column("vector")))]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = from_bytes(row["ids"]), from_bytes(row["vectors"])
                if row["block"] < 0:  # the part's own rows come first, then all blocks of queries
                    order = np.lexsort((ids[:, 1], ids[:, 0]))
                    members = ids[order]
                    place = {(i, c): n for n, (i, c) in enumerate(members.tolist())}
                    tree = MetricTree(vectors[order], reach)
                    continue
                found = []
                for (query_id, copy), query in zip(ids.tolist(), vectors, strict=True):
                    best = tree.search(query, place.get((query_id, copy), -1), k)
                    found += [(query_id, copy, int(members[n, 0]), score) for score, n in best]
                yield pa.record_batch({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("query_id", "copy", "vec_id", "score"))})

    spread = F.xxhash64("vec_id", "copy")
    schema = "part int, ids binary, vectors binary"
    asked = rows.where("asks")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    indexed = rows.withColumn("part", F.pmod(spread, F.lit(trees)).cast("int")).groupBy("part").applyInArrow(pack, schema)
    queries = asked.withColumn("part", F.pmod(spread, F.lit(blocks)).cast("int")).groupBy("part").applyInArrow(pack, schema)
    queries = queries.withColumnRenamed("part", "block").select(
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("part"), "ids", "vectors", "block"
    )
    passing = indexed.withColumn("block", F.lit(-1)).unionByName(queries).repartition("part").sortWithinPartitions("part", "block")
    found = passing.mapInArrow(search, "query_id long, copy long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
