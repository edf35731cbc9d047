"""Repeated passages and suffix sorting, compared with direct definitions."""

from __future__ import annotations

import hashlib
import random

import pytest

from starloom.llm.induced_sort import joined, sorted_suffixes
from starloom.llm.repeated_passages import without_repeats


def kept_by_definition(docs: dict, length: int) -> dict:
    """Compare every window of every text with all windows before it."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items(), key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        removed = bytearray(len(data) + 1)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                removed[i : i + length] = b"\x01" * length
            seen.add(window)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        spans = sum(removed[i] and not removed[i - 1] for i in range(len(data)))
        result[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return result


def corpus() -> dict:
    """Invented texts that share passages of all lengths around the limit, in and across documents."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    def prose(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    passages = [prose(n)[:size] for n, size in ((40, 99), (40, 100), (40, 101), (60, 160), (400, 1500))]
    docs = {i: prose(draw.randint(0, 60)) + draw.choice(passages) + prose(draw.randint(0, 60)) for i in range(0, 120, 2)}
    docs |= {i: docs[draw.choice(range(0, 120, 2))] for i in range(1, 40, 2)}
    docs |= {201: None, 202: "", 203: "x" * 99, 204: "y" * 5000, 205: "ab" * 300, 206: passages[4] * 3, None: passages[3]}
    return docs


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_equals_definition(spark, crowd):
    docs = corpus()
    rows = [(i, t, "clash", 7) for i, t in docs.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string, digest int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in without_repeats(table, crowd=crowd).collect()}
    assert got == kept_by_definition(docs, 100)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(str(i) for i in range(80))
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(table).collect()) == [(1, 0), (1, 0), (2, len(text))]


def test_no_documents(spark, no_documents):
    assert without_repeats(no_documents).collect() == []


def test_very_long_text_is_cut_without_loss(spark):
    draw = random.Random(3)
    part = "".join(draw.choice("abcdefgh ") for _ in range(300_000))
    table = spark.createDataFrame([(1, part * 9), (2, part[1000:1300])], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in without_repeats(table).collect()) == [
        (1, 2_700_000, 2_400_000), (2, 300, 300)
    ]


@pytest.mark.parametrize("memory", [10, 1 << 20])
def test_suffix_order(memory):
    """Order and common prefixes equal those of plain sorting, in memory and from disk."""
    draw = random.Random(2)
    for letters in ("a", "ab", "abcdé "):
        for depth in (3, 100):
            passages = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 200))).encode() for _ in range(6)]
            text = joined([*passages, passages[0]])
            plain = text.tobytes()
            order, common = sorted_suffixes(text, depth, memory)
            prefixes = [plain[i : i + depth] for i in order]
            assert sorted(order.tolist()) == list(range(len(plain)))
            assert prefixes == sorted(prefixes)
            for one, two, shared in zip(prefixes, prefixes[1:], common[1:].tolist()):
                assert one[:shared] == two[:shared] and one[shared : shared + 1] != two[shared : shared + 1] or shared == depth
