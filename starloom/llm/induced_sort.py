"""Sorts the suffixes of a text by external induced sorting.

A few suffixes are sampled: those that begin a rise after a fall.  The substrings
between them are sorted and named, the names order the samples, and all other
suffixes are induced from them in two sweeps over the alphabet.  The sweeps keep
their suffixes in priority queues that move to disk beyond a memory limit, so a
text may need many times the memory that it gets.  Each suffix carries the length
of the prefix that it shares with the one before it.
"""

from __future__ import annotations

import tempfile

import numpy as np

END, GAP, SHIFT = 0, 1, 2  # the end of the text, the end of a passage, and what is added to the bytes between


class DiskQueue:
    """Suffixes by first byte; those of one byte leave in the order in which they came.

    Beyond ``memory`` bytes all waiting suffixes are written to a temporary file that
    vanishes with the queue.
    """

    def __init__(self, memory: int):
        self.memory, self.held, self.file = memory, 0, None
        self.waiting = [[] for _ in range(256)]

    def push(self, byte: int, positions: np.ndarray, common: np.ndarray) -> None:
        self.waiting[byte].append((positions, common))
        self.held += positions.nbytes + common.nbytes
        if self.held > self.memory:
            self._write()

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All suffixes that wait under ``byte``, or None."""
        parts, self.waiting[byte] = self.waiting[byte], []
        if not parts:
            return None
        parts = [self._read(*part) if isinstance(part[0], int) else self._release(part) for part in parts]
        return np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])

    def _release(self, part):
        self.held -= part[0].nbytes + part[1].nbytes
        return part

    def _write(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        for parts in self.waiting:
            for i, (positions, common) in enumerate(parts):
                if not isinstance(positions, int):
                    self.file.write(positions.tobytes())
                    self.file.write(common.tobytes())
                    parts[i] = (at, len(positions))
                    at += positions.nbytes + common.nbytes
        self.held = 0

    def _read(self, at: int, count: int):
        self.file.seek(at)
        return np.frombuffer(self.file.read(4 * count), np.int32), np.frombuffer(self.file.read(count), np.uint8)


def joined(passages: list[bytes]) -> np.ndarray:
    """Passages as one text for ``sorted_suffixes``: UTF-8 bytes moved up, with a mark after each passage."""
    text = np.frombuffer(b"\xff".join([*passages, b""]), np.uint8)
    return np.append(np.where(text == 0xFF, GAP, text + SHIFT).astype(np.uint8), np.uint8(END))


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = 64 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a ``joined`` text in the order of their first ``depth`` bytes, at most 254.

    Also returns how many bytes each shares with the position before it, up to ``depth``.
    """
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    samples = _samples(text)
    by_byte = samples[np.argsort(text[samples], kind="stable")]
    nothing = np.zeros(len(samples), np.uint8)
    order, _ = _induced(padded, by_byte, nothing, depth, memory)
    sampled = np.zeros(len(text), bool)
    sampled[samples] = True
    samples = _ordered_samples(padded, samples, order[sampled[order]], depth)
    common = np.append(np.uint8(0), _common(padded, samples[:-1], samples[1:], depth))
    return _induced(padded, samples, common, depth, memory)


def _samples(text: np.ndarray) -> np.ndarray:
    """Positions that are smaller than the suffix before and the suffix after them; the end is one."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.zeros(len(text), bool)
    runs = np.diff(np.append(-1, change))
    rises[: change[-1] + 1] = np.repeat(text[change] < text[change + 1], runs)
    rises[-1] = True
    return (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(np.int32)


def _ordered_samples(padded: np.ndarray, samples: np.ndarray, by_substring: np.ndarray, depth: int) -> np.ndarray:
    """Samples in the order of at least ``depth`` bytes, given the order of the substrings between them."""
    number = np.searchsorted(samples, by_substring)
    length = np.diff(np.append(samples, samples[-1])) + 1
    of = length[number]
    one, two = by_substring[:-1], by_substring[1:]
    differs = of[:-1] != of[1:]
    short = np.minimum(of[1:], 254)
    differs |= _common(padded, one, two, min(depth, 254)) < np.minimum(short, depth)
    name = np.empty(len(samples), np.int64)
    name[number] = np.append(0, np.cumsum(differs))
    span = 1
    while True:
        # Two samples are at least two bytes apart, so ``span`` names cover twice as many bytes.
        if name.max() == len(name) - 1 or 2 * span >= depth + 2:
            return samples[np.argsort(name, kind="stable")]
        following = np.zeros(len(name), np.int64)
        following[:-span] = name[span:] + 1
        pair = name * (len(name) + 1) + following
        order = np.argsort(pair)
        ranked = pair[order]
        name[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        span *= 2


def _common(padded: np.ndarray, one: np.ndarray, two: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of pairs of positions, up to ``depth``."""
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    common = np.full(len(one), depth, np.uint8)
    left = np.arange(len(one))
    for at in range(0, depth, 8):
        differing = eight[one[left] + at] ^ eight[two[left] + at]
        ends = differing != 0
        byte = (differing[ends].view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        common[left[ends]] = np.minimum(at + byte, depth)
        left = left[~ends]
    return common


def _induced(padded: np.ndarray, samples: np.ndarray, common: np.ndarray, depth: int, memory: int):
    """All suffixes in order, from samples in order."""
    first = padded[samples]
    cuts = np.searchsorted(first, np.arange(257))
    seeds = [(samples[a:b], common[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    falling = _sweep(padded, seeds, 1, depth, memory)
    backward = [(p[::-1], np.append(np.uint8(0), c[:0:-1])[: len(p)]) for p, c in falling]
    rising = _sweep(padded, backward, -1, depth, memory)
    order, shared = [], []
    for (low, low_common), (high, high_common) in zip(falling, rising):
        high, high_common = high[::-1], np.append(np.uint8(0), high_common[:0:-1])[: len(high)]
        if len(low) and len(high):
            high_common[0] = _common(padded, low[-1:], high[:1], depth)[0]
        order += [low, high]
        shared += [low_common, high_common]
    # The last position has none after it to be induced from.
    return np.append(samples[:1], np.concatenate(order)), np.append(np.uint8(0), np.concatenate(shared))


def _sweep(padded: np.ndarray, seeds: list, step: int, depth: int, memory: int) -> list:
    """Induce the suffixes that fall (``step`` 1) or rise (-1) from those after them, byte by byte."""
    queue = DiskQueue(memory)
    lowest = np.zeros(256, np.uint8)  # for each byte: the least common prefix since its last suffix was queued
    found = []
    for byte in range(256)[::step]:
        own, shared = [], []
        while (batch := queue.pop(byte)) is not None:
            positions, common = batch
            if not own:
                common = common.copy()
                common[0] = 0
            own.append(positions)
            shared.append(common)
            _queue_before(padded, positions, common, byte, step, True, queue, lowest, depth)
        found.append((np.concatenate(own), np.concatenate(shared)) if own else (np.empty(0, np.int32), np.empty(0, np.uint8)))
        positions, common = seeds[byte]
        if len(positions):
            common = common.copy()
            common[0] = _common(padded, own[-1][-1:], positions[:1], depth)[0] if own else 0
            _queue_before(padded, positions, common, byte, step, False, queue, lowest, depth)
    return found[::step]


def _queue_before(padded, positions, common, byte, step, same_too, queue, lowest, depth) -> None:
    """Queue the suffixes one position before the given ones that belong to this sweep."""
    before = padded[positions - 1]
    wanted = (before > byte) if step > 0 else (before < byte)
    if same_too:
        wanted |= before == byte
    wanted &= positions > 0
    source = np.flatnonzero(wanted)
    least = common.min()
    if not len(source):
        np.minimum(lowest, least, out=lowest)
        return
    source = source[np.argsort(before[source], kind="stable")]
    bytes_ = before[source]
    starts = np.flatnonzero(np.append(True, bytes_[1:] != bytes_[:-1]))
    ends = np.append(starts[1:], len(source))
    # The prefix shared with the suffix queued before: one more than the least between their sources.
    since = np.append(0, source[:-1] + 1)
    since[starts] = 0
    bounds = np.empty(2 * len(source), np.int64)
    bounds[::2], bounds[1::2] = since, source + 1
    shared = np.minimum.reduceat(np.append(common, np.uint8(255)), bounds)[::2]
    shared[starts] = np.minimum(shared[starts], lowest[bytes_[starts]])
    shared = np.minimum(shared, depth - 1) + np.uint8(1)
    np.minimum(lowest, least, out=lowest)
    after = source[ends - 1] + 1
    for start, end, rest in zip(starts.tolist(), ends.tolist(), after.tolist()):
        queue.push(int(bytes_[start]), positions[source[start:end]] - np.int32(1), shared[start:end])
        lowest[bytes_[start]] = common[rest:].min() if rest < len(common) else 255
