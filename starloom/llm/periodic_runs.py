"""Finds stretches of text that repeat the same few words over and over.

Every position gets a name for the words that follow it, over lengths that double:
equal names mean equal words (a dictionary of basic factors).  Where the next position
with the same name comes no later than the named length, the words between repeat.  Such
positions lie side by side at the same distance, and each unbroken series of them is one run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20  # words that are named at a time, or one document's if they are more

RESULT = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")]
    + [(c, pa.string()) for c in ("runs_sha256", "collapsed_sha256")]
)


def periodic_runs(docs: DataFrame, repeats: int = 4, words: int = 6) -> DataFrame:
    """The runs of each document, and a digest of its text with every run cut to its first period.

    A run is a longest stretch of words that repeats with a smallest period ``q`` and has at least
    ``repeats * q`` and ``words`` words; ``repeats`` is 3 or more.  Words are parted by ASCII white space and compared exactly.
    Returns one row per row of ``docs`` (``doc_id`` long, ``text``; other columns are ignored):
    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` of the run with the most
    repeats, the first of several (NULL without runs); ``runs_sha256`` of all runs as lines
    ``start,length,period``; and ``collapsed_sha256`` of the words kept, one space between them.
    NULL and empty texts have no words and no runs.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three repeats are not found by their names alone")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in RESULT)
    return texts.mapInArrow(partial(_documents, repeats=repeats, shortest=words), schema)


def _documents(batches: Iterable[pa.RecordBatch], repeats: int, shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block, size = [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            # bytes.split() parts at exactly the six ASCII white-space characters.
            block.append((doc_id, text.encode().split()))
            size += len(block[-1][1])
            if size >= BLOCK:
                yield _described(block, repeats, shortest)
                block, size = [], 0
        yield _described(block, repeats, shortest)


def _described(block: list[tuple[int, list[bytes]]], repeats: int, shortest: int) -> pa.RecordBatch:
    found = [[] for _ in block]
    for document, *run in word_runs([words for _, words in block], repeats, shortest):
        found[document].append(tuple(run))
    rows = []
    for (doc_id, words), runs in zip(block, found):
        runs.sort(key=lambda run: (run[0], run[2]))
        best = (None,) * 4
        if runs:
            start, length, period = runs[0]
            for run in runs[1:]:
                if run[1] * period > length * run[2]:
                    start, length, period = run
            best = (start, length, period, 1000 * length // period)
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        rows.append((doc_id, len(runs), *best, hashlib.sha256(lines).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()))
    columns = zip(*rows) if rows else [[]] * len(RESULT)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, RESULT)], schema=RESULT)


def word_runs(texts: list[list], repeats: int, shortest: int) -> Iterator[tuple[int, int, int, int]]:
    """Runs of several word lists: (number of the list, start, length, period)."""
    numbers: dict = {}
    count = sum(map(len, texts))
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, count)
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    positions, span = np.arange(count), 1
    while len(positions):
        # One sort brings equal names together, in the order of their positions.
        named = np.sort(names[positions] << 32 | positions)
        place, name = named & 0xFFFFFFFF, named >> 32
        same = (name[1:] == name[:-1]) & (document[place[1:]] == document[place[:-1]])
        gap = np.diff(place)
        # Smaller gaps were met at half the length.
        near = same & (gap <= span) & (2 * gap > span)
        begins, periods = place[:-1][near], gap[near]
        order = np.argsort(begins)
        begins, periods = begins[order], periods[order]
        if len(begins):
            heads = np.flatnonzero(np.append(True, (np.diff(begins) != 1) | (np.diff(periods) != 0) | (np.diff(document[begins]) != 0)))
            series = np.diff(np.append(heads, len(begins)))
            starts, periods = begins[heads], periods[heads]
            lengths = series - 1 + span + periods
            long = lengths >= np.maximum(shortest, repeats * periods)
            of = document[starts[long]]
            yield from zip(of.tolist(), (starts[long] - (ends - sizes)[of]).tolist(), lengths[long].tolist(), periods[long].tolist())
        # Only words that stand twice in a document can be part of a run.
        again = np.append(same, False) | np.append(False, same)
        place, name = place[again], name[again]
        names = np.full(count, -1, np.int64)
        names[place] = name
        positions = np.sort(place)
        positions = positions[positions + 2 * span <= ends[document[positions]]]
        positions = positions[names[positions + span] >= 0]
        pair = names[positions] * (names.max(initial=0) + 1) + names[positions + span]
        names[positions] = np.unique(pair, return_inverse=True)[1]
        span *= 2
