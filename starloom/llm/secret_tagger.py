"""A linear-chain conditional random field that tags words as parts of secrets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starloom.llm.words import span_hashes, text_buffer, word_bounds

OUTSIDE, BEGIN, INSIDE = range(3)
#: Hashed neighbouring words, and values of a word's shape, of the file's and of a word's place in quotes.
WORDS, SHAPES, FILES, QUOTES, MIXES = 1 << 12, 8 * 4 * 3 * 3, 8, 4, 8 * 8
_OFFSETS = np.cumsum([0, 32, 3, 3, SHAPES, SHAPES, WORDS, WORDS, FILES, QUOTES])
_FEATURES = int(_OFFSETS[-1]) + MIXES

_CLASS = np.zeros((256, 3), dtype=np.int64)  # digit, capital, symbol
_CLASS[48:58, 0] = 1
_CLASS[65:91, 1] = 1
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()], 2] = 1
_GROUP = _CLASS @ [1, 2, 3]
_VALUE = np.arange(1, 257, dtype=np.uint64)


def tokens_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and its features: one column per kind.

    The kinds are the word's length with its share of digits, whether it
    has letters and capitals, its symbols, how often it goes from one of these to another, all of these together for both neighbours, the hashes
    of the two words before it, the share of digits in the whole file, and whether
    the word opens, continues or closes a quotation of several words in its line.
    """
    raw, offsets = text_buffer(pa.array([text]))
    starts, ends = word_bounds(raw, offsets)
    n = ends - starts
    sums = np.zeros((len(raw) + 1, 3), dtype=np.int64)
    np.cumsum(_CLASS[raw], axis=0, out=sums[1:])
    digits, capitals, symbols = (sums[ends] - sums[starts]).T
    length = np.searchsorted([2, 4, 8, 12, 16, 24, 36], n)
    size = length * 4 + -(-3 * digits // np.maximum(n, 1))
    letters = np.where(capitals > 0, 2, n > digits + symbols)
    symbol = np.minimum(symbols, 2)
    shape = (size * 3 + letters) * 3 + symbol
    words = (span_hashes(_VALUE[raw], starts, ends) % np.uint64(WORDS)).astype(np.int64)
    file = min(FILES - 1, int(50 * sums[-1, 0] / max(1, len(raw))))
    group = _GROUP[raw]
    turns = np.concatenate([[0, 0], np.cumsum(group[1:] != group[:-1])])[: len(raw) + 1]
    turns = np.minimum(turns[np.maximum(ends, 1)] - turns[np.minimum(starts + 1, len(raw))], 14)
    mix = length * 8 + (turns + 1) // 2
    quotes = np.concatenate([[0], np.cumsum(raw == ord('"'))])
    line = np.concatenate([[0], np.flatnonzero(raw == ord("\n")) + 1])
    line = quotes[line[np.searchsorted(line, starts, side="right") - 1]]
    quoted, still_quoted = (quotes[starts] - line) % 2, (quotes[ends] - line) % 2
    before = lambda x, k: np.concatenate([np.zeros(min(k, len(x)), dtype=np.int64), x[: max(0, len(x) - k)]])
    after = np.concatenate([shape[1:], np.zeros(min(1, len(shape)), dtype=np.int64)])
    kinds = [size, letters, symbol, before(shape, 1), after, before(words, 1), before(words, 2), np.full(len(n), file), quoted * 2 + still_quoted, mix]
    return starts, ends, np.stack(kinds, axis=1) + _OFFSETS


class SecretTagger:
    """Weights of features and transitions, with exact decoding by Viterbi."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves
        # Whatever its neighbours are, a word cannot gain more than this by not being outside.
        self.swing = 2 * float(moves.max() - moves.min())

    @classmethod
    def fit(cls, texts: Sequence[str], known: Sequence[Sequence[tuple[str, int, int]]], length: int = 40, passes: int = 80, seed: int = 5) -> SecretTagger:
        """Maximise the likelihood of the known spans' tags over windows of ``length`` words, the last of each text being shorter."""
        rows, tags, sizes = [], [], []
        random = np.random.default_rng(seed)
        for text, spans in zip(texts, known, strict=True):
            starts, ends, features = tokens_of(text)
            tag = np.zeros(len(starts), dtype=np.int64)
            for kind, a, b in sorted(spans, key=lambda s: s[2] - s[1]):  # a key block outdoes what looks like a secret in it
                last = int(np.searchsorted(starts, len(text[:b].encode()), side="left")) - 1
                # What an assignment's pattern covers starts with a name, and only its last word is secret.
                first = last if kind == "assign" else int(np.searchsorted(ends, len(text[:a].encode()), side="right"))
                tag[first] = BEGIN
                tag[first + 1 : last + 1] = INSIDE
            telling = (tag > 0) | (features[:, 0] % 4 > 0)  # secrets, and other words with digits
            for at in range(0, len(tag), length):
                if telling[at : at + length].any() or random.random() < 0.1:
                    size = min(length, len(tag) - at)
                    rows.append(np.pad(features[at : at + size], ((0, length - size), (0, 0))))
                    tags.append(np.pad(tag[at : at + size], (0, length - size)))
                    sizes.append(size)
        weights, moves = np.zeros((_FEATURES, 3)), np.zeros((3, 3))
        if not any(t.any() for t in tags):
            weights[:32, OUTSIDE] = 1.0
            return cls(weights, moves)
        x, y = np.array(rows), np.array(tags)
        real = np.arange(length) < np.array(sizes)[:, None]
        # Half of the time the words before are hidden, so that the shape alone must do.
        hidden = x.copy()
        hidden[:, :, 5] = _OFFSETS[5]
        hidden[:, :, 6] = _OFFSETS[6]
        x, y, real = np.concatenate([x, hidden]), np.concatenate([y, y]), np.concatenate([real, real])
        kinds = [np.ascontiguousarray(x[:, :, i]) for i in range(x.shape[2])]
        target = np.zeros_like(weights)
        np.add.at(target, (x[real], y[real][:, None]), 1.0)
        steps = np.zeros((3, 3))
        np.add.at(steps, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1.0)
        seen, seen_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
        for _ in range(passes):
            single, pairs = _marginals(sum(np.take(weights, kind, axis=0) for kind in kinds), moves, real)
            expected = np.zeros_like(weights)
            for tag in range(3):
                share = np.ascontiguousarray(single[:, :, tag]).ravel()
                expected[:, tag] = sum(np.bincount(kind.ravel(), share, _FEATURES) for kind in kinds)
            for w, g, s in ((weights, target - expected - 0.1 * weights, seen), (moves, steps - pairs - 0.1 * moves, seen_moves)):
                s += g * g
                w += 0.3 * g / np.sqrt(s)
        return cls(weights, moves)

    def tags(self, features: np.ndarray) -> np.ndarray:
        """The best sequence of tags.

        A word whose score for being outside leads by more than any transitions
        can make up for is outside in the best sequence, so only the stretches
        between such words are decoded.
        """
        scores = self.weights[features].sum(axis=1)
        out = np.zeros(len(scores), dtype=np.int64)
        open_words = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= self.swing)
        if len(open_words):
            for part in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
                out[part] = self._best(scores[part], part[0] > 0, part[-1] + 1 < len(scores))
        return out

    def _best(self, scores: np.ndarray, left: bool, right: bool) -> np.ndarray:
        """Viterbi over a stretch; ``left`` and ``right`` say if a word that is outside stands beside it."""
        best = scores[0] + (self.moves[OUTSIDE] if left else 0)
        back = []
        for s in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + s
        tag = int((best + (self.moves[:, OUTSIDE] if right else 0)).argmax())
        out = [tag]
        for b in reversed(back):
            tag = int(b[tag])
            out.append(tag)
        return np.array(out[::-1])

    def find(self, text: str) -> list[tuple[int, int]]:
        """Start and end, in code points, of what the tags mark, without quotes and stops around it."""
        starts, ends, features = tokens_of(text)
        tags = self.tags(features)
        marked = np.flatnonzero(tags != OUTSIDE)
        if not len(marked):
            return []
        raw, found = text.encode("utf-8", "surrogatepass"), []
        breaks = np.flatnonzero((np.diff(marked) > 1) | (tags[marked[1:]] == BEGIN)) + 1
        for part in np.split(marked, breaks):
            piece = raw[starts[part[0]] : ends[part[-1]]].decode("utf-8", "surrogatepass")
            kept = piece.strip("\"'`.,;:()[]{}<>|#*$%&!?")
            if kept:
                a = len(raw[: starts[part[0]]].decode("utf-8", "surrogatepass")) + piece.index(kept)
                found.append((a, a + len(kept)))
        return found


def _marginals(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of each word, and expected transitions, by forward and backward sums.

    Words that are not ``real`` fill up the ends of windows and count for nothing.
    """
    n, length, _ = scores.shape
    e, m = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(e), np.empty_like(e)
    forward[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        f = forward[:, t - 1] @ m * e[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    backward[:, -1] = 1.0
    pairs = np.zeros((3, 3))
    for t in range(length - 2, -1, -1):
        b = e[:, t + 1] * backward[:, t + 1]
        joint = forward[:, t, :, None] * m * b[:, None, :]
        follows = real[:, t + 1, None]
        pairs += (joint * (follows / joint.sum(axis=(1, 2))[:, None])[:, :, None]).sum(axis=0)
        b = b @ m.T
        backward[:, t] = np.where(follows, b / b.sum(axis=1, keepdims=True), 1.0)
    single = forward * backward
    return single * (real / single.sum(axis=2))[:, :, None], pairs
