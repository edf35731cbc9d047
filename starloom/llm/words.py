"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a maximal run of bytes other than ASCII white space (space, and tab
to carriage return).  All words of a column slice are hashed at once from
prefix sums of a polynomial over the UTF-8 bytes: the hash of bytes ``s..e`` is
``(S[e] - S[s]) / B**s`` modulo a prime, taken for two bases, which gives 62
bits.  Equal words have equal hashes; different words collide with a
probability of about ``2**-62`` a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME = (1 << 31) - 1
BASES = (1_000_003_373, 1_450_017_107)
#: Bytes worked on at a time; a longer single text is worked on whole.
SLICE_BYTES = 1 << 18
#: Up to this length the prefix sums fit 64 bits without reducing each term.
_PLAIN_SUM = 1 << 23

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64)
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] += np.uint64(32)
_P = np.uint64(PRIME)


class _Powers:
    """Powers of a base and of its inverse modulo the prime, extended on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, PRIME))
        self.tables = [np.ones(1, dtype=np.uint64) for _ in self.bases]

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) <= n:
            for i, b in enumerate(self.bases):
                t = self.tables[i]
                self.tables[i] = np.concatenate([t, t * np.uint64(pow(b, len(t), PRIME)) % _P])
        return self.tables


_POWERS = [_Powers(b) for b in BASES]


def powers(n: int) -> list[list[np.ndarray]]:
    """For each base, tables of its first ``n`` powers (or more) and of their inverses."""
    return [p.upto(n) for p in _POWERS]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row in them; NULL reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of up to ``limit`` bytes each (one row at least)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never cross rows."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[raw]
    begins = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    ends[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """62-bit hashes of the spans ``starts..ends`` of a sequence of small positive values."""
    out = np.zeros(len(starts), dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    for up, down in powers(len(values)):
        terms = values * up[: len(values)]
        if len(values) > _PLAIN_SUM:
            terms %= _P
        np.cumsum(terms, out=sums[1:])
        h = (sums[ends] - sums[starts]) % _P * down[starts] % _P
        out = (out << np.uint64(31)) | h
    return out


def word_hashes(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, bounds)`` for consecutive row ranges of a text column.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of row ``first row + i`` in
    reading order.  ``lower`` folds A-Z; other letters stay as they are.
    """
    raw, offsets = text_buffer(column)
    table = _LOWER_VALUE if lower else _VALUE
    for first, last in row_slices(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = raw[offsets[first] : offsets[last]]
        starts, ends = word_bounds(part, own)
        yield first, mix(span_hashes(table[part], starts, ends)), np.searchsorted(starts, own)
