"""Marked spans of texts, as digests and as replacements."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

#: kind, first code point, end (exclusive)
Span = tuple[str, int, int]


def joined(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of all spans, by start and then by the order of ``kinds``."""
    rank = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def digest(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()


def overlaps(start: int, end: int, spans: Sequence[Span]) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def replaced(text: str, spans: Sequence[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``<KIND>`` of its first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
