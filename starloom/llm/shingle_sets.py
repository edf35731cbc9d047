"""Word-shingle sets of texts and the prefixes by which similar sets find each other.

A text's set holds the hashes of its distinct ``k``-word shingles in ascending
order.  For a similarity threshold, all hashes are dealt into ``R`` ranges.
Each range gives one order of all shingles, in which that range comes first,
and the shingles of a set in the range are its prefix in that order.  Two sets
with a Jaccard similarity of ``t`` or more differ in at most ``D`` shingles,
so at least ``R - D`` of their prefixes are identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from starloom.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Least growth of sizes from one class to the next; sets of one class use the same ranges.
CLASS_RATIO = 1.25
#: One prefix may be left out for so many differing shingles.
SPARE_SHARE = 5
#: Low bits of a prefix's key that hold the number of its size class.
CLASS_BITS = 7


def shingle_sets(words: np.ndarray, bounds: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's ``k``-word shingles.

    A row with fewer words has its whole sequence as one shingle; one without
    words has an empty set.
    """
    rolled = _rolled(words, k)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = last - first
        if n >= k:
            yield distinct(rolled[first : last - k + 1])
        else:
            yield _rolled(words[first:last], n) if n else words[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _rolled(words: np.ndarray, k: int) -> np.ndarray:
    n = len(words) - k + 1
    if n <= 0:
        return words[:0]
    out = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        out *= _STEP
        out += words[i : i + n]
    return mix(out)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([shingles.sum(dtype=np.uint64), (shingles * shingles).sum(dtype=np.uint64)], dtype=">u8").tobytes()


@lru_cache(maxsize=None)
def size_classes(limit: int, percent: int) -> tuple[int, ...]:
    """Largest set size of each class, up to one that holds ``limit``.

    The largest set that may be linked to a set is in the same class or the next one.
    """
    out, ratio = [8], max(CLASS_RATIO, 100 / percent)
    while out[-1] < limit:
        out.append(int(out[-1] * ratio) + 1)
    return tuple(out)


def ranges_of_class(largest: int, percent: int) -> tuple[int, int]:
    """How many ranges a size class uses, and how many prefixes each of its sets may leave out.

    ``|x| + |y| - 2 |x & y| <= (|x| + |y|) (100 - p) / (100 + p)`` holds for
    linked sets, so they differ in at most ``D`` ranges.  With ``D + 1 + 2 e``
    ranges they have ``1 + 2 e`` identical prefixes or more, and one that both
    keep remains when each side leaves out any ``e``.
    """
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = 1 + differing // SPARE_SHARE if differing >= 8 else 0
    return differing + 1 + 2 * spare, spare


def prefix_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's prefixes in each size class that it takes part in; the low bits name the class.

    Sets ``x`` and ``y`` with ``100 |x & y| >= percent |x | y|`` have a class in
    common, and in it more equal keys than both may leave out together
    (``spare_prefixes``).  A set whose size is near the end of its class also
    takes part in the next one, where larger partners are.
    """
    n = len(shingles)
    if n == 0:
        return np.zeros(0, dtype=np.uint64)
    classes = size_classes(max(1024, 1 << (2 * n).bit_length()), percent)
    own = int(np.searchsorted(classes, n))
    levels = [own, own + 1] if 100 * n >= percent * (classes[own] + 1) else [own]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(shingles, out=sums[1:])
    out = []
    for level in levels:
        ranges, _ = ranges_of_class(classes[level], percent)
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
        content = sums[at[1:]] - sums[at[:-1]]
        tag = np.arange(ranges, dtype=np.uint64) + np.uint64(level << 40)
        out.append(mix(content + mix(tag)) << np.uint64(CLASS_BITS) | np.uint64(level))
    return np.concatenate(out)


def spare_prefixes(percent: int) -> list[int]:
    """For each size class, how many prefixes each of two linked sets may leave out."""
    return [ranges_of_class(largest, percent)[1] for largest in size_classes(1 << 36, percent)]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set that links lead to.

    ``x`` and ``y`` are linked when ``100 |x & y| >= percent |x | y|``.  Each set
    that has been reached is compared, once, with all sets not reached yet, so a
    group of close copies takes a few comparisons with the whole group.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, flat = np.unique(np.concatenate(sets), return_inverse=True) if sets else (root, root)
    own = np.split(flat, np.cumsum(sizes)[:-1]) if sets else []
    left = np.flatnonzero(sizes > 0)
    flat = np.concatenate([own[i] for i in left]) if len(left) else flat
    marked = np.zeros(len(values), dtype=bool)
    while len(left):
        first, queue = left[0], [left[0]]
        left, flat = left[1:], flat[sizes[left[0]] :]
        while queue and len(left):
            x = queue.pop()
            marked[own[x]] = True
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[x]] = False
            hit = 100 * shared >= percent * (sizes[left] + sizes[x] - shared)
            if hit.any():
                root[left[hit]] = first
                queue.extend(left[hit].tolist())
                flat = flat[np.repeat(~hit, sizes[left])]
                left = left[~hit]
    return root
