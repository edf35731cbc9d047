"""Groups of texts whose word-shingle sets are nearly equal: an exact grouped prefix join.

Documents with an identical prefix and a size of the same class form one group
(``shingle_sets`` explains the prefixes and how many of them linked documents
share).  Groups that hold one distinct set are done with, and so are sets that meet
others in too few groups.  What remains are small clusters of likely copies.
Their texts are read once more and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.shingle_sets import CLASS_BITS, linked_sets, prefix_keys, set_key, shingle_sets, spare_prefixes
from starloom.llm.tables import saved
from starloom.llm.words import word_hashes

#: Shingles that are compared at a time; larger clusters are split into blocks.
BLOCK_SHINGLES = 100_000

_SIGNED = "doc_id long, n_shingles long, set_key binary, set_id long"
_PREFIXES = "set_id long, prefix long"
_LINKS = "set_key binary, root binary"


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of anything but ASCII white space, with A-Z lower-cased.  Two
    documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is ``percent`` / 100 or more.  The result has a row for every input
    row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest ``doc_id`` of its group).

    A text with fewer words has them all as its one shingle.  NULL, empty and
    blank texts have an empty set and are groups of their own.  Rows that repeat
    a ``doc_id`` are compared by their own texts.  A NULL ``doc_id`` takes part
    but never names a group unless all of the group are NULL.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, hashes, bounds in word_hashes(batch.column("text")):
                sets = list(shingle_sets(hashes, bounds, words))
                keys = [set_key(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array([_set_id(k) for k in keys], pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "set_id"],
                )

    signed = saved(documents.mapInArrow(sign, _SIGNED), "signed")
    roots = _verified(documents, signed, _candidate_clusters(documents, words, percent), words, percent)
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(named, "root").select("set_key", "component_id")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _set_id(key: bytes) -> int:
    """Half of a set's key, which is enough for candidates: should two halves be equal, a set more is compared."""
    return int.from_bytes(key[:8], "big", signed=True)


def _candidate_clusters(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(set_id, cluster)`` for all sets that may be linked to a different set.

    Linked sets have more than twice as many prefixes in common as each may
    leave out.  Sets that share fewer with any others are done with, and the
    rest leave out those that most sets have, which are the ones made of common
    passages.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task add nothing
        for batch in batches:
            for _, hashes, bounds in word_hashes(batch.column("text")):
                ids, keys = [], []
                for s in shingle_sets(hashes, bounds, words):
                    set_id = _set_id(set_key(s))
                    if set_id not in seen:
                        seen.add(set_id)
                        keys.append(prefix_keys(s, percent))
                        ids.append(np.full(len(keys[-1]), set_id))
                if ids:
                    yield _rows(np.concatenate(ids), np.concatenate(keys).view("int64"))

    prefixes = documents.select("text").mapInArrow(emit, _PREFIXES)
    shared = prefixes.repartition("prefix").sortWithinPartitions("prefix", "set_id").mapInArrow(_shared_prefixes, f"{_PREFIXES}, uses long")
    spare = F.element_at(F.lit(spare_prefixes(percent)), (F.col("class") + 1).cast("int"))
    met = shared.groupBy("set_id", F.col("prefix").bitwiseAND((1 << CLASS_BITS) - 1).alias("class")).agg(
        F.sort_array(F.collect_set(F.struct("uses", "prefix")), asc=False).alias("met")
    )
    met = met.withColumn("spare", spare).where("size(met) > 2 * spare")
    rarer = met.select("set_id", F.explode(F.expr("slice(met, spare + 1, size(met))")).alias("of"))
    rarer = saved(rarer.select("set_id", F.col("of.prefix").alias("prefix")), "prefixes")
    groups = rarer.groupBy("prefix").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    pairs = rarer.join(groups.select("prefix", "low"), "prefix")
    return connected_components(pairs.select("set_id", "low"), "set_id", "low").toDF("set_id", "cluster")


def _shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by prefix and set, those whose prefix another set has too.

    ``uses`` counts the sets with the prefix within a batch.  Only the last row
    of a batch is carried over, so a prefix may have any number of sets.
    """
    prefix = ids = np.zeros(0, dtype=np.int64)
    passed_on = False  # whether the row carried over is in the output already
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.concatenate([ids[-1:], batch.column("set_id").to_numpy()])
        prefix = np.concatenate([prefix[-1:], batch.column("prefix").to_numpy()])
        different = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (ids[1:] != ids[:-1])])
        ids, prefix = ids[different], prefix[different]
        _, group, sizes = np.unique(prefix, return_inverse=True, return_counts=True)
        uses = sizes[group]
        new = uses > 1
        last = bool(new[-1]) or (len(new) == 1 and passed_on)
        new[0] &= not passed_on
        passed_on = last
        yield _rows(ids[new], prefix[new], uses[new])


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["set_id", "prefix", "uses"][: len(columns)])


def _verified(documents: DataFrame, signed: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """``(set_key, root)`` for sets that are truly linked to a set other than themselves."""
    sets = signed.groupBy("set_key", "set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    sets = sets.join(clusters, "set_id").drop("set_id")
    blocks = sets.groupBy("cluster").agg(
        F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"), F.min("set_key").alias("pivot")
    )
    sets = sets.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    texts = documents.withColumnRenamed("doc_id", "id")
    members = saved(sets.join(texts, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id", "doc_id"), "members")

    def compare(_: tuple, table: pa.Table) -> pa.Table:
        found: dict[bytes, object] = {}
        wanted = table.column("set_key").to_pylist()
        row = 0
        for chunk in table.column("text").chunks:
            for _, hashes, bounds in word_hashes(chunk):
                for s in shingle_sets(hashes, bounds, words):
                    if set_key(s) == wanted[row]:
                        found[wanted[row]] = s
                    row += 1
        keys = sorted(found)
        root = linked_sets([found[k] for k in keys], percent)
        return pa.table({"set_key": pa.array(keys, pa.binary()), "root": pa.array([keys[i] for i in root], pa.binary())})

    # One set of each cluster is in all of its blocks, which joins the blocks of a group of copies at once.
    everywhere = F.when(F.col("set_key") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    inside = members.withColumn("block", F.explode(everywhere)).select("cluster", "block", "set_key", "text")
    links = saved(inside.groupBy("cluster", "block").applyInArrow(compare, _LINKS), "links")
    split = members.where("blocks > 1")
    if split.isEmpty():
        return links
    apart = saved(_outside_largest_group(split.select("cluster", "set_key", "n"), links), "apart")
    if apart.isEmpty():
        return connected_components(links, "set_key", "root").toDF("set_key", "root")
    # Of two sets in different groups, one is outside the largest group, so only these meet all blocks.
    shares = apart.groupBy("cluster").agg(F.max("shares").alias("shares"))
    met = split.join(shares, "cluster").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    asking = split.join(apart.select("set_key", "share"), "set_key").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = ["cluster", "share", "block"]
    across = met.select(*task, "set_key", "text").unionByName(asking.select(*task, "set_key", "text"))
    more = across.groupBy(*task).applyInArrow(compare, _LINKS)
    return connected_components(links.unionByName(more), "set_key", "root").toDF("set_key", "root")


def _outside_largest_group(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``(cluster, set_key, share, shares)``: sets not yet linked to their cluster's largest group, dealt into shares of a block's size."""
    roots = connected_components(links, "set_key", "root").toDF("set_key", "root")
    sets = sets.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    groups = sets.groupBy("cluster", "root").agg(F.count("*").alias("members"), F.sum("n").alias("n"))
    largest = groups.groupBy("cluster").agg(F.max(F.struct("members", "root", "n")).alias("largest"), F.sum("n").alias("n"))
    shares = F.ceil((F.col("n") - F.col("largest.n")) / F.lit(BLOCK_SHINGLES)).cast("int")
    largest = largest.select("cluster", F.col("largest.root").alias("main"), shares.alias("shares")).where("shares > 0")
    apart = sets.drop("n").join(largest, "cluster").where("root <> main")
    return apart.select("cluster", "set_key", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("shares")).cast("int").alias("share"), "shares")
