"""An M-tree over integer vectors that finds the highest inner products exactly.

Vectors get one more component so that all have the same squared length ``reach``.
Then the squared distance of a query (with a zero there) to a vector is
``|q|**2 + reach - 2 q.x``: the nearest vectors have the highest inner
products, and the triangle inequality can rule out whole pages.
"""

from __future__ import annotations

import heapq
import io

import numpy as np

PAGE = 64


class MetricTree:
    """Pages of up to ``PAGE`` entries; each knows its pivot, covering radius and distance to its parent's pivot."""

    def __init__(self, vectors: np.ndarray, reach: int) -> None:
        """``reach`` is the largest squared length of any vector."""
        self.vectors = vectors.astype(np.int64)
        points = self.vectors.astype(np.float64)
        rest = np.maximum(0.0, float(reach) - (points**2).sum(axis=1))
        self.points = np.column_stack([points, np.sqrt(rest)])
        self.reach = reach
        self.pivot, self.radius, self.to_parent, self.children, self.rows = [], [], [], [], []
        self._add(np.arange(len(vectors)), -1)

    def _add(self, rows: np.ndarray, parent: int) -> int:
        """Add a page over ``rows`` and all pages below it; return its number."""
        node = len(self.pivot)
        centre = self.points[rows].mean(axis=0)
        pivot = rows[int(((self.points[rows] - centre) ** 2).sum(axis=1).argmin())]
        away = self._between(rows, pivot)
        self.pivot.append(pivot)
        self.radius.append(float(away.max()))
        self.to_parent.append(float(self._between(np.array([pivot]), self.pivot[parent])[0]) if parent >= 0 else 0.0)
        self.children.append([])
        self.rows.append((rows, away) if len(rows) <= PAGE else None)
        if len(rows) > PAGE:
            centres = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // PAGE)) + 1).astype(int)]
            near = np.argmin([self._between(rows, c) for c in centres], axis=0)
            parts = [rows[near == k] for k in range(len(centres)) if (near == k).any()]
            if len(parts) == 1:  # all alike: any split will do
                parts = np.array_split(rows, min(PAGE, -(-len(rows) // PAGE)))
            self.children[node] = [self._add(part, node) for part in parts]
        return node

    def _between(self, rows: np.ndarray, other: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[other]) ** 2).sum(axis=1))

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, row)``, ties to the smaller row, without the row ``own``.

        Pages are read best first.  A stored distance to the parent's pivot rules
        out many pages and entries before their own distance is computed.
        """
        query = query.astype(np.int64)
        point = np.append(query.astype(np.float64), 0.0)
        length = float((query**2).sum()) + float(self.reach)
        slack = 1e-6 * (1.0 + length**0.5)
        best: list[tuple[int, int]] = []  # a heap whose first entry is the worst kept
        far = np.inf

        def away(row: int) -> float:
            return float(np.sqrt(((self.points[row] - point) ** 2).sum()))

        first = away(self.pivot[0])
        pages = [(max(0.0, first - self.radius[0]), 0, first)]
        while pages:
            bound, node, distance = heapq.heappop(pages)
            if bound > far + slack:
                break
            if self.rows[node] is None:
                for child in self.children[node]:
                    if abs(distance - self.to_parent[child]) - self.radius[child] <= far + slack:
                        d = away(self.pivot[child])
                        if d - self.radius[child] <= far + slack:
                            heapq.heappush(pages, (max(0.0, d - self.radius[child]), child, d))
                continue
            rows, from_pivot = self.rows[node]
            rows = rows[np.abs(distance - from_pivot) <= far + slack]
            rows = rows[rows != own]
            for score, i in zip((self.vectors[rows] @ query).tolist(), rows.tolist(), strict=True):
                entry = (score, -i)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                far = max(0.0, length - 2.0 * best[0][0]) ** 0.5
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def to_bytes(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array, allow_pickle=False)
    return out.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)
