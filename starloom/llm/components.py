"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import saved


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, component)`` for every node of an edge; the component is its smallest node.

    Every pass links each node's neighbours to the smallest of them, first
    among the larger neighbours and then among the smaller ones, until each
    node points straight at its component.  The number of passes grows with
    the logarithm of the graph, every pass is a grouped minimum and a join,
    and its edges are written to the checkpoint folder.
    """
    links = saved(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(),
        "links",
    )
    before = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node beside it."""
    pairs = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        pairs = pairs.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = pairs.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"), "node")
    moved = moved.where("high > node" if larger else "high > low").select("high", "low")
    if not larger:
        moved = moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()
