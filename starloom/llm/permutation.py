"""Keyed pseudorandom permutations of ``0 .. n - 1`` that need no table."""

from __future__ import annotations

import numpy as np

from starloom.llm.words import mix

ROUNDS = 4


def permuted(index: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """Places of ``index`` under the permutation of ``0 .. n - 1`` that ``key`` selects.

    A balanced Feistel network permutes the smallest even-bit domain that holds
    ``n``.  A value that falls outside ``0 .. n - 1`` is sent through the network
    again until it falls inside (cycle-walking), which takes less than four
    passes on average and keeps the mapping one to one.  ``inverse`` maps places
    back to indexes.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key * ROUNDS % (1 << 64)))
    out = np.asarray(index).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ k) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)
