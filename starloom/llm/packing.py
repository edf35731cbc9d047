"""Packs tokenized documents into training sequences of equal cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.token_ids import word_tokens

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_lengths(lengths: list[int], capacity: int, model_width: int = 1024) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts in sequences without gaps.

    Returns ``(document, start, length, sequence, offset)`` per piece.  A piece of
    ``n`` tokens costs ``n + n**2 / (6 * model_width)``: the layers' matrix
    products and the attention inside the document.  What exceeds ``capacity``
    is cut off in full sequences first.  The rest goes, longest first, to the
    cheapest sequence that can take it whole; what fits nowhere fills the gaps.
    The tokens left after the last full sequence get sequences of a power of
    two each, so that no sequence has padding.
    """
    pieces, sequence, rest = [], 0, []
    for i, n in enumerate(lengths):
        whole = n // capacity
        for k in range(whole):
            pieces.append((i, k * capacity, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            rest.append((n % capacity, i, whole * capacity))
    total = sum(n for n, _, _ in rest)
    tail = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in range(tail.bit_length())[::-1] if tail >> b & 1], dtype=np.int64)
    size, cost, over = room.copy(), np.zeros(len(room)), []

    def put(document: int, start: int, n: int, s: int) -> None:
        pieces.append((document, start, n, sequence + s, int(size[s] - room[s])))
        room[s] -= n
        cost[s] += n + n * n / (6 * model_width)

    for n, i, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        s = int(np.where(room >= n, cost, np.inf).argmin())
        if room[s] >= n:
            put(i, start, n, s)
        else:
            over.append((n, i, start))
    gaps = iter(sorted(np.flatnonzero(room).tolist(), key=lambda s: (-room[s], s)))
    s = next(gaps, -1)
    for n, i, start in over:
        while n:
            part = min(n, int(room[s]))
            put(i, start, part, s)
            n, start = n - part, start + part
            if not room[s]:
                s = next(gaps, -1)
    return pieces


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, packed_tokens: int = 4_000_000
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and pack them into sequences of ``capacity`` tokens.

    Each document's ids are followed by ``end_id``; NULL and empty texts have
    only that.  The result has a row per piece: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  Every id is in one
    piece; rows that repeat a ``doc_id``, or have none, are packed one by one.

    Documents are packed where they are read, in groups of ``packed_tokens``
    tokens or one longer document, so nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, bytes]] = []
        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + end
                held.append((doc_id.as_py(), ids))
                tokens += len(ids) // 4
                if tokens >= packed_tokens:
                    out, sequence = _packed(held, capacity, sequence)
                    yield out
                    held, tokens = [], 0
        if held:
            yield _packed(held, capacity, sequence)[0]

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, _PIECES)


def _packed(held: list[tuple[int | None, bytes]], capacity: int, first: int) -> tuple[pa.RecordBatch, int]:
    pieces = pack_lengths([len(ids) // 4 for _, ids in held], capacity)
    columns = [
        pa.array([held[i][0] for i, *_ in pieces], pa.int64()),
        pa.array([start for _, start, *_ in pieces], pa.int64()),
        pa.array([n for _, _, n, *_ in pieces], pa.int64()),
        pa.array([held[i][1][4 * start : 4 * (start + n)] for i, start, n, _, _ in pieces], pa.binary()),
        pa.array([len(held[i][1]) // 4 for i, *_ in pieces], pa.int64()),
        pa.array([first + s for *_, s, _ in pieces], pa.int64()),
        pa.array([offset for *_, offset in pieces], pa.int64()),
    ]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), first + 1 + max(s for *_, s, _ in pieces)
