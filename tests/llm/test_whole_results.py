"""Results stay whole where sizes, names or settings are unusual; jobs are compared with direct definitions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import data_dir
from pyspark.errors import PythonException
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import jobs
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.personal_data import find_disguised, find_plain
from starloom.llm.secret_samples import KINDS, with_secrets
from starloom.llm.secret_tagger import SecretTagger
from starloom.llm.shards import read_sequences, write_training_shards

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("percent", [50, 65, 80])
def test_links_are_found_at_low_similarities(spark, percent):
    """Pairs of sets whose sizes differ as much as the similarity allows: one text holds the whole other one."""
    draw = random.Random(percent)
    rows = []
    for i in range(60):
        size = draw.randint(5, 120)
        words = [f"{i}w{n}" for n in range(size)]
        rows += [(2 * i, " ".join(words[: -(-size * percent // 100)])), (2 * i + 1, " ".join(words))]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=percent)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i - i % 2 for i in range(120)}


def test_token_ids_beyond_the_shards_format_are_refused(spark, tmp_path):
    with open(VOCABULARY, encoding="utf-8") as f:
        definition = f.read()
    number = Tokenizer.from_file(VOCABULARY).encode("river", add_special_tokens=False)
    large = definition.replace(f": {number.ids[0]},", ": 70000,").replace(f":{number.ids[0]},", ":70000,")
    (tmp_path / "large.json").write_text(large, encoding="utf-8")
    table = spark.createDataFrame([("river",)], "text string")
    assert write_training_shards(table, VOCABULARY, length=8).count() == 1
    with pytest.raises(PythonException, match="16 bits"):
        write_training_shards(table, str(tmp_path / "large.json"), length=8)


def test_all_shards_are_written_whatever_is_read(documents):
    rows = write_training_shards(documents, VOCABULARY, length=64, shard_sequences=4)
    folder = os.path.dirname(rows.first().path)
    assert len([f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".bin")]) == rows.select("shard").distinct().count() > 3
    assert len(read_sequences(folder, 0, 4, 64, 4)) == 4


def test_quality_stage_keeps_columns_named_like_its_own(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'mine' AS score", "doc_id AS predicted", "lang AS held_out")
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.where("score <> 'mine' OR predicted <> doc_id OR held_out <> lang").isEmpty()


def test_first_stages_handle_odd_and_no_rows(spark):
    """NULL ids and texts, repeated rows: near duplicates leave one of each group, and all without words or an id."""
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.exceptAll(docs).isEmpty() and good.count() > 0
    one = "the same few words in both of these rows"
    rows = [(None, one), (7, one), (7, one), (9, one + " "), (3, None), (3, None), (4, ""), (None, None)]
    odd = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, component_id string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, odd, folder)
    assert kept.columns == odd.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(7, one), (None, one), (3, None), (4, ""), (None, None)])
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.keep_one_of_near_duplicates):
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_source_mixture_counts(spark):
    """Sizes by the word pattern, and each source's words taken up to its target."""
    folder = data_dir("sf0.01")
    texts = {r["doc_id"]: r for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    taken, target = defaultdict(int), {}
    for r in jobs.source_mixture(spark, folder).collect():
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]["text"] or "")) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_addresses_with_a_spoken_at():
    for text, found in (
        ("write to jane at example.com today", ["jane at example.com"]), ("jo at mail.example dot org", ["jo at mail.example dot org"]),
        ("meet us at example.com", []), ("we look at end.The next", []),
    ):
        assert [text[a:b] for _, a, b in find_disguised(text, find_plain(text))] == found


def test_tagger_finds_kinds_of_secrets_it_was_not_shown():
    """Made-up secrets in real texts; nine tenths of each unseen kind are found, nearly whole."""
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")["text"].to_pylist()
    texts = sorted({t for t in table if t and len(t) < 5000})
    unseen = ["mixed", "prefixed", "dotted", "block"]
    shown = with_secrets(texts[::2], [k for k in KINDS if k not in unseen])
    tagger = SecretTagger.fit([t for t, _ in shown], [s for _, s in shown], passes=40)
    for kind in unseen:
        found = 0
        for text, [(_, start, end)] in with_secrets(texts[1::8], [kind], seed=9):
            if kind == "block":  # its first and last line are the same for everyone
                start, end = text.index("\n", start) + 1, text.rindex("\n", start, end)
            covered = sum(max(0, min(b, end) - max(a, start)) for a, b in tagger.find(text))
            found += covered >= 0.9 * (end - start)
        assert found >= 0.9 * len(texts[1::8]), kind
