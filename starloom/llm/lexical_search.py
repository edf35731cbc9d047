"""Ranks documents for text queries by the words they share, exactly.

Within a task, bitmaps group the documents by the set of a query's terms that they
hold.  A group's highest possible score follows from the set alone, so the
groups are scored from the highest on, until none can hold a better document.  Only the
best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import saved

QUERIES = 2_000  # queries that go through the documents together
GROUPS = 64  # groups scored at a time
SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

FOUND = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

# Every (item, document) pair with a common term is scored, then ranked.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
  FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals GROUP BY term),
wanted AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
  FROM benchmark),
asked AS (SELECT item_id, term, count(*) AS times FROM wanted GROUP BY ALL),
scores AS (
  SELECT item_id, doc_id,
    sum(times * w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // words))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
  FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lowered."""
    return (text or "").encode().translate(SPACES).split()


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    Takes ``doc_id`` (long) and ``text``, and queries of ``item_id`` and ``text``; other columns are
    ignored.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Rare terms, terms that a
    document repeats and short documents score higher.  Equal scores go to the smaller ``doc_id``, NULL
    last.  NULL and empty texts match nothing.  Each row of ``docs`` is a document of its own, also a
    repeated one; equal queries count once, and different texts under one ``item_id`` are ranked apart.

    The queries pass through the driver in blocks; the documents are read once a block.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").distinct()
    blocks = -(-queries.count() // QUERIES) or 1
    results = []
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        numbered = [(i, r.item_id) for i, r in enumerate(chosen)]
        names = spark.createDataFrame(numbered, f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = _best_of_block(docs, [Counter(terms_of(r.text)) for r in chosen], top)
        results.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    while len(results) > 1:
        results = [a.union(b[0]) if b else a for a, *b in (results[i : i + 2] for i in range(0, len(results), 2))]
    return results[0]


def _best_of_block(docs: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    postings = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            partial(_postings, vocabulary=vocabulary), "doc_id long, words long, terms array<int>, counts array<int>"
        ),
        "query-terms",
    )
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    total = postings.agg(F.count("*").alias("docs"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    weights = np.array(
        [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    asked = [(np.array([vocabulary[t] for t in q], np.int64), np.array(list(q.values()), np.int64)) for q in queries]
    found = postings.where(F.size("terms") > 0).mapInArrow(
        partial(_best_of_task, asked=asked, weights=weights, docs=total.docs, words=total.words, top=top),
        "query int, doc_id long, score long",
    )
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)


def _postings(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Size of each text with any term, and how often it holds the terms of the queries."""
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms = terms_of(text)
            if terms:
                held = Counter(map(vocabulary.get, terms))
                held.pop(None, None)
                rows.append((doc_id, len(terms), list(held), list(held.values())))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "words", "terms", "counts"])


def _best_of_task(batches, asked, weights, docs: int, words: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * len(asked)
    for batch in batches:
        if not batch.num_rows:
            continue
        held = _Batch(batch, weights, docs, words)
        best = [held.better(*query, *known, top) for query, known in zip(asked, best)]
    for query, (scores, ids, missing) in enumerate(best):
        if len(scores):
            columns = [pa.array(np.full(len(scores), query, np.int32)), pa.array(ids, mask=missing), pa.array(scores)]
            yield pa.record_batch(columns, schema=FOUND)


class _Batch:
    """Documents of one batch with the score that each of their terms gives."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, docs: int, words: int):
        ids, terms, counts = batch.column("doc_id"), batch.column("terms"), batch.column("counts").flatten().to_numpy()
        self.missing = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        sizes = terms.value_lengths().to_numpy().astype(np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.sizes, self.terms = sizes, terms.flatten().to_numpy()
        length = 25 + np.array([75 * n * docs // words for n in batch.column("words").to_pylist()], np.int64)
        counts = counts.astype(np.int64)
        self.gains = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes)))
        by_term = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(sizes)), sizes)[by_term]
        self.cuts = np.searchsorted(self.terms[by_term], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.gains)
        self.times = np.zeros(len(weights), np.int64)

    def better(self, terms, times, scores, ids, missing, top: int):
        """The ``top`` of the known documents and this batch's for a query."""
        self.times[terms] = times
        groups, bounds, members = self._by_presence(terms)
        order = np.argsort(-bounds, kind="stable")
        ends = np.cumsum(groups)
        at = 0
        while at < len(order):
            # Ties may still go to a smaller id, so groups that can only reach the last score count too.
            least = max(scores[-1], 1) if len(scores) >= top else 1
            chosen = order[at : at + GROUPS]
            chosen = chosen[bounds[chosen] >= least]
            if not len(chosen):
                break
            documents = np.concatenate([members[ends[g] - groups[g] : ends[g]] for g in chosen])
            gained = self._scores(documents)
            documents, gained = documents[gained >= least], gained[gained >= least]
            scores, ids, missing = (
                np.append(scores, gained), np.append(ids, self.ids[documents]), np.append(missing, self.missing[documents])
            )
            ranked = np.lexsort((ids, missing, -scores))[:top]
            scores, ids, missing = scores[ranked], ids[ranked], missing[ranked]
            at += GROUPS
        self.times[terms] = 0
        return scores, ids, missing

    def _by_presence(self, terms):
        """Documents grouped by which of the terms they hold: group sizes, highest possible scores, and members."""
        group = np.zeros(len(self.ids), np.int64)
        for first in range(0, len(terms), 32):
            mask = np.zeros(len(self.ids), np.int64)
            for bit, term in enumerate(terms[first : first + 32]):
                mask[self.holders[self.cuts[term] : self.cuts[term + 1]]] |= 1 << bit
            group = np.unique(group << 32 | mask, return_inverse=True)[1]
        members = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        # All members of a group hold the same terms, so any one tells them.
        firsts = members[np.cumsum(sizes) - sizes]
        return sizes, self._scores(firsts, self.most[self.terms]), members

    def _scores(self, documents, gains=None):
        gains = self.gains if gains is None else gains
        sizes = self.sizes[documents]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.begins[documents] - ends + sizes, sizes)
        return np.add.reduceat(gains[places] * self.times[self.terms[places]], ends - sizes)
