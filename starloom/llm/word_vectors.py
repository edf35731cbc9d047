"""Word vectors by random indexing, gathered from all documents in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.words import mix, text_buffer, word_bounds, word_hashes

#: Rows of the vector table; words share rows by hash, so the table never grows.
ROWS, WIDTH = 1 << 14, 32
_BLOCKS = 64
_KIND = np.zeros((256, 3), dtype=np.int64)  # capital, digit, symbol
_KIND[65:91, 0] = 1
_KIND[48:58, 1] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()], 2] = 1


def text_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first row, words, shapes, bounds)``: table rows of each word and of its shape.

    The shape is the shares of capitals, digits and symbols in the word and
    whether it repeats the word before it.
    """
    raw, offsets = text_buffer(column)
    for first, hashes, bounds in word_hashes(column):
        part = raw[offsets[first] : offsets[first + len(bounds) - 1]]
        starts, ends = word_bounds(part, offsets[first : first + len(bounds)] - offsets[first])
        sums = np.zeros((len(part) + 1, 3), dtype=np.int32)
        np.cumsum(_KIND[part], axis=0, out=sums[1:])
        shares = -(-3 * (sums[ends] - sums[starts]) // np.maximum(1, ends - starts)[:, None])
        again = np.zeros(len(hashes), dtype=np.int64)
        again[1:] = hashes[1:] == hashes[:-1]
        shapes = (shares[:, 0] * 4 + shares[:, 1]) * 8 + shares[:, 2] * 2 + again
        yield first, (hashes >> np.uint64(50)).astype(np.int64), shapes.astype(np.int64), bounds


def _index_entries(symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places and signs of each symbol's sparse random index vector."""
    h = mix(symbols.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(s) & np.uint64(WIDTH - 1)).astype(np.int64), 1.0 - 2.0 * (h >> np.uint64(s + 8) & np.uint64(1))) for s in (0, 16)]


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors of all words of ``documents``: the sum of the index vectors of what stands beside them.

    Every task adds up its own table; the tables are added by blocks of rows, and
    only their sum, a fixed two megabytes, reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * WIDTH)
        for batch in batches:
            for _, words, shapes, bounds in text_rows(batch.column(0)):
                inner = np.ones(len(words), dtype=bool)
                inner[bounds[bounds < len(words)]] = False  # a text's first word has none before it
                here, there = np.flatnonzero(inner), np.flatnonzero(inner) - 1
                for a, b in ((here, there), (there, here)):
                    for symbols in (words[b], ROWS + shapes[b]):
                        for place, sign in _index_entries(symbols):
                            table += np.bincount(words[a] * WIDTH + place, sign, ROWS * WIDTH)
        yield _blocks(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((_BLOCKS, ROWS * WIDTH // _BLOCKS))
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                table[block] += np.frombuffer(values.as_buffer(), dtype=np.float32)
        yield _blocks(table)

    schema = "block int, sums binary"
    parts = documents.select("text").mapInArrow(count, schema).repartition(_BLOCKS // 4, "block").mapInArrow(add, schema)
    table = np.zeros((_BLOCKS, ROWS * WIDTH // _BLOCKS), dtype=np.float32)
    for row in parts.collect():
        table[row["block"]] += np.frombuffer(row["sums"], dtype=np.float32)
    table = table.reshape(ROWS, WIDTH)
    return table / np.maximum(1.0, np.linalg.norm(table, axis=1, keepdims=True))


def _blocks(table: np.ndarray) -> pa.RecordBatch:
    parts = table.reshape(_BLOCKS, -1).astype(np.float32)
    used = np.flatnonzero(parts.any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["block", "sums"])


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean and spread of its words' vectors, mean index vector of its shapes, and its length.

    A text without words has zeros.
    """
    out = np.zeros((len(column), 3 * WIDTH + 2), dtype=np.float32)
    places = np.zeros((128, WIDTH), dtype=np.float32)
    for place, sign in _index_entries(ROWS + np.arange(128)):
        places[np.arange(128), place] += sign
    for first, words, shapes, bounds in text_rows(column):
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        if not len(full):
            continue
        at, rows = bounds[:-1][full], first + full
        v = vectors[words]
        mean = np.add.reduceat(v, at, axis=0) / n[full, None]
        out[rows, :WIDTH] = mean
        out[rows, WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(0, np.add.reduceat(v * v, at, axis=0) / n[full, None] - mean**2))
        out[rows, 2 * WIDTH : 3 * WIDTH] = np.add.reduceat(places[shapes], at, axis=0) / n[full, None]
        out[rows, -2] = np.log1p(n[full]) / 10
        out[rows, -1] = 1.0
    return out
