"""Packing, shards, mixtures, vector search and the pipeline on small tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.mixture import drawn_pieces, mix_sources, mixed_documents, source_targets
from starloom.llm.packing import pack_documents, pack_lengths
from starloom.llm.permutation import permuted
from starloom.llm.shards import read_sequences, write_training_shards
from starloom.llm.vector_search import top_inner_products

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(n):
    places = permuted(np.arange(n), n, key=5)
    assert sorted(places) == list(range(n))
    assert np.array_equal(permuted(places, n, key=5, inverse=True), np.arange(n))


def test_packing_leaves_no_padding():
    lengths = [1, 9000, 4096, 300, 300, 2500, 2500, 2500, 7, 1]
    room = Counter()
    covered = defaultdict(list)
    for i, start, n, sequence, offset in sorted(pack_lengths(lengths, 4096), key=lambda p: p[3:]):
        assert offset == room[sequence]
        room[sequence] += n
        covered[i].append((start, start + n))
    assert all(n == 4096 or n & (n - 1) == 0 for n in room.values())
    for i, n in enumerate(lengths):
        parts = sorted(covered[i])
        assert parts[0][0] == 0 and parts[-1][1] == n and all(a[1] == b[0] for a, b in zip(parts, parts[1:], strict=False))


def test_packed_ids_are_the_tokenizers(documents, texts, no_documents):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = Counter((r[0], tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2])) for r in texts)
    rows = pack_documents(documents, VOCABULARY, capacity=256).collect()
    whole = [(r.doc_id, tuple(np.frombuffer(r.ids, dtype="<u4"))) for r in rows if r.length == r.doc_tokens]
    assert not Counter(whole) - want
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    assert pack_documents(no_documents, VOCABULARY).count() == 0


def test_shards_hold_every_token_once(documents, texts, no_documents):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = write_training_shards(documents, VOCABULARY, length=64, shard_sequences=16).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    read = np.concatenate([read_sequences(os.path.dirname(r.path), r.slot, 1, 64, 16)[0][: r.tokens] for r in rows])
    want = Counter(i for r in texts for i in tokenizer.encode(r[1] or "", add_special_tokens=False).ids)
    assert Counter(read[read != 49407].tolist()) == want
    assert write_training_shards(no_documents, VOCABULARY).count() == 0


def test_targets_share_what_limited_sources_cannot_give():
    targets = source_targets(np.array([10, 1000, 1000, 0]), np.array([5.0, 2, 1, 5]))
    assert targets[0] == 30 and targets[3] == 0 and targets.sum() == pytest.approx(2010)
    assert targets[1] == pytest.approx(2 * targets[2])


def test_mixture_meets_its_targets(documents, texts, no_documents):
    placed, draws = mix_sources(documents, block_words=16, shard_blocks=20)
    taken = drawn_pieces(placed, draws, block_words=16).groupBy("source_number").agg(F.sum("words").alias("taken"))
    for r in placed.select("source_number", "source_size", "target").distinct().join(taken, "source_number").collect():
        assert abs(r.taken - r.target) <= 1
    assert draws.groupBy("shard").count().agg(F.max("count")).first()[0] == 20
    mixed = mixed_documents(documents, block_words=16)
    assert mixed.columns == documents.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in texts)
    assert abs(words - total) <= 4
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixed_documents(documents.repartition(5), block_words=16).collect()))
    assert mixed_documents(no_documents).count() == 0


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 900)]  # a large group of equal vectors
    rows += [(50, rows[9][1]), (901, None), (902, [1.0, None]), (903, [float("nan")] * 8), (None, [1.0] * 8)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    sound = rows[:901]
    ids, x = np.array([r[0] for r in sound]), np.floor(256 * np.array([r[1] for r in sound], dtype=np.float32).astype(float)).astype(int)
    want = Counter()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want.update((int(ids[q]), k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(order))
    assert Counter(map(tuple, found.collect())) == want
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(empty, F.col("vec_id") % 50 == 0).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.toPandas(), docs.schema)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert corpus_pipeline.run(spark, folder).where("length > 0").count() > 0
