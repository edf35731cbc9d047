"""Prefix polynomial hashes of a text: span equality, common extensions and fingerprints."""

from __future__ import annotations

import numpy as np

from starloom.llm.words import PRIME, mix, powers

_P = np.uint64(PRIME)
_BITS = np.uint64(31)


class PrefixHashes:
    """Modular prefix sums over the code points of one text, for two bases.

    ``sums[i]`` holds ``c[0] + c[1] B + ... + c[i-1] B**(i-1)``, so the hash of
    any span is a difference of two entries times a power of ``1 / B``.
    """

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.tables = []
        for up, down in powers(self.size):
            terms = codes * up[: self.size]
            terms = (terms & _P) + (terms >> _BITS)
            sums = np.zeros(self.size + 1, dtype=np.uint64)
            np.cumsum(terms, out=sums[1:])
            self.tables.append((sums, down))

    def span(self, start: int, end: int) -> int:
        """62-bit hash of the code points ``start`` to ``end`` (exclusive)."""
        out = 0
        for sums, down in self.tables:
            out = out << 31 | (int(sums[end]) - int(sums[start])) * int(down[start]) % PRIME
        return out

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Longest length over which two spans agree, by binary search on their hashes."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def windows(self, width: int) -> np.ndarray:
        """32-bit hashes of all spans of ``width`` code points (of the whole text if it is shorter)."""
        if not self.size:
            return np.zeros(0, dtype=np.uint32)
        width = min(width, self.size)
        sums, down = self.tables[0]
        n = self.size - width + 1
        spans = (sums[width:] - sums[:n]) % _P * down[:n] % _P
        return (mix(spans) >> np.uint64(32)).astype(np.uint32)


class Fingerprint:
    """The text's length, its whole hash and the ``k`` smallest different hashes of its windows."""

    def __init__(self, hashes: PrefixHashes, width: int = 16, k: int = 64) -> None:
        windows = hashes.windows(width)
        few = np.unique(np.partition(windows, 4 * k)[: 4 * k]) if len(windows) > 8 * k else np.unique(windows)
        self.least = (few if len(few) >= k or len(windows) <= 8 * k else np.unique(windows))[:k]
        self.k = k
        self.text = f"{hashes.size:x}.{hashes.span(0, hashes.size):016x}.{self.least.astype('>u4').tobytes().hex()}"

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of common windows among all windows of both texts; 1 for equal texts."""
        if self.text == other.text:
            return 1.0
        both = np.sort(np.concatenate([self.least, other.least]))
        repeated = both[1:][both[1:] == both[:-1]]
        union = np.unique(both)[: self.k]
        return float(np.searchsorted(repeated, union[-1], side="right")) / len(union) if len(union) else 0.0
