"""Runs of repeated words, compared with a search over all periods."""

from __future__ import annotations

import hashlib
import random

from starloom.llm.periodic_runs import periodic_runs, word_runs


def runs_by_definition(words: list, repeats: int, shortest: int) -> list[tuple]:
    """Longest stretches for every period; a stretch counts for its smallest period only."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, repeats * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_equals_definition():
    draw = random.Random(4)
    texts = []
    for _ in range(1500):
        letters, parts = draw.choice(["a", "ab", "abc", "abcdefgh"]), []
        for _ in range(draw.randint(0, 6)):
            parts += [draw.choice(letters) for _ in range(draw.randint(1, 9))] * draw.choice([1, 1, 3, 4, 5, 9])
            parts = parts[: len(parts) - draw.randint(0, 2)]
        texts.append(parts)
    for repeats, shortest in ((4, 6), (3, 1)):
        found = [[] for _ in texts]
        for document, *run in word_runs(texts, repeats, shortest):
            found[document].append(tuple(run))
        for words, runs in zip(texts, found, strict=True):
            assert sorted(runs) == runs_by_definition(words, repeats, shortest), words


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents(spark):
    """Literal results, with NULL, empty and very long texts, repeated rows and clashing columns."""
    rows = [
        (1, "x  no no\tno no no no\ny", 1), (1, "x  no no\tno no no no\ny", 1), (2, None, 1), (3, " \n", 1), (None, "a b " * 4, 1),
        (4, "five five five five five", 1), (5, "a b c " * 50_000 + "é é", 1),
    ]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, period int").repartition(2)).collect()
    none, nothing = (0, None, None, None, None, digest("")), digest("")
    one = (1, 1, 1, 6, 1, 6000, digest("1,6,1\n"), digest("x no y"))
    assert sorted(map(tuple, got), key=str) == sorted([
        one, one, (2, *none, nothing), (3, *none, nothing), (None, 1, 0, 8, 2, 4000, digest("0,8,2\n"), digest("a b")),
        (4, *none, digest("five five five five five")),
        (5, 1, 0, 150_000, 3, 50_000_000, digest("0,150000,3\n"), digest("a b c é é")),
    ], key=str)


def test_no_documents(spark, no_documents):
    assert periodic_runs(no_documents).collect() == []
