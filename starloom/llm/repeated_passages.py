"""Finds text that stands word for word earlier in the same corpus, byte by byte.

A byte is repeated when some ``length`` consecutive bytes around it also start earlier:
in a document with a smaller id, or earlier in the same one.

Sorting every suffix of a corpus would move many times its size between machines, so
only the text that can repeat at all is sorted.  Every window of ``length`` bytes holds
an anchor, the sixteen bytes in it with the smallest hash, and equal windows have equal
anchors.  Neighbouring windows with the same anchor form a passage.  Of equal passages the
first is kept; one whose anchor no different passage has can't repeat in part.  The
others are dealt out by anchor, and a suffix array, built by external induced
sorting, tells which of their windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.induced_sort import joined, sorted_suffixes
from starloom.llm.tables import saved

ANCHOR = 16  # bytes
BLOCK = 1 << 21  # bytes that are cut into passages at a time
SEEN = 500_000  # passages that a task remembers
SORTED = 1 << 22  # bytes in one suffix array, or one anchor's passages if they are more

PLACE = "doc_id long, text_key int, start int, windows int"
PLACE_ARROW = [("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32()), ("windows", pa.int32())]


def without_repeats(docs: DataFrame, length: int = 100, crowd: int = 100_000) -> DataFrame:
    """For every document: its size, and what is left without the bytes that repeat earlier text.

    Takes ``doc_id`` (long) and ``text``, compared as UTF-8; returns one row per document with
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``.  Other
    columns are ignored.  A NULL text is empty.  Texts shorter than ``length`` stay whole.  A NULL
    ``doc_id`` counts as smaller than any other.  Rows with the same id and text are one
    document, which doesn't repeat itself, and each gets its result; different texts under one id
    are ordered by a hash.  No documents give no rows.

    Anchors with more than ``crowd`` different passages have each window dealt out by its own content.
    """
    text = F.coalesce("text", F.lit(""))
    # Where every document has an id of its own, no hash needs to travel with each passage.
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    key = F.lit(0) if unique else F.hash(text)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"), text.alias("text"))
    earliest = Window.partitionBy("anchor", "digest").orderBy("doc_id", "text_key", "start")
    passages = texts.mapInArrow(partial(_passages, length=length), f"{PLACE}, anchor long, digest long")
    passages = passages.withColumns({"rank": F.rank().over(earliest), "row": F.row_number().over(earliest)})
    first = F.col("digest").isNotNull() & (F.col("rank") == 1)
    # Repeated rows bring the same passage from the same place; it counts once.
    passages = passages.where(~first | (F.col("row") == 1)).withColumn("anchor", F.when(first, F.col("anchor")))
    passages = saved(passages.select("doc_id", "text_key", "start", "windows", "anchor"), "passages")
    repeated = passages.where("anchor IS NULL").drop("anchor")
    shared = passages.where("anchor IS NOT NULL").groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    unsure = passages.join(shared.hint("merge"), "anchor").withColumn("crowded", F.col("different") > crowd)
    unsure = unsure.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "crowded", "start", "windows")).alias("places")
    )
    extracts = _beside(texts, unsure, "inner").select(
        "doc_id", "text_key", F.explode(F.transform("places", lambda place: _extract(place, length))).alias("extract")
    )
    dealt = extracts.select("doc_id", "text_key", "extract.*").mapInArrow(
        partial(_dealt, length=length), f"{PLACE}, route long, passage binary"
    )
    dealt = dealt.repartition("route").sortWithinPartitions("route", "doc_id", "text_key", "start")
    repeated = repeated.unionByName(dealt.mapInArrow(partial(_repeated, length=length), PLACE))
    spans = repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    return _beside(texts, spans, "left").select("doc_id", "text", "places").mapInArrow(
        partial(_kept, length=length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def _beside(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with the places found in them; both uses shuffle the texts alike, so Spark does it once."""
    places = places.withColumnsRenamed({"doc_id": "place_id", "text_key": "place_key"})
    same = F.col("doc_id").eqNullSafe(F.col("place_id")) & (F.col("text_key") == F.col("place_key"))
    return texts.join(places.hint("merge"), same, how)


def _extract(place: Column, length: int) -> Column:
    passage = F.substring(F.col("text").cast("binary"), place["start"] + 1, place["windows"] + length - 1)
    return F.struct(place["anchor"].alias("anchor"), place["crowded"].alias("crowded"), place["start"].alias("start"),
                    place["windows"].alias("windows"), passage.alias("passage"))


class _Earliest:
    """Tells which contents a task has met before, at an earlier place."""

    def __init__(self):
        self.places = {}

    def repeats(self, digest: int, place: tuple) -> bool:
        known = self.places.setdefault(digest, place)
        if known > place:
            self.places[digest] = place
        return known < place

    def trim(self) -> None:
        if len(self.places) > SEEN:
            self.places.clear()


def _order(doc_id: int | None, text_key: int) -> tuple:
    return (doc_id is not None, doc_id or 0, text_key)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[list[tuple]]:
    """Documents in blocks of bounded size: (id, key, offset, bytes); a longer text is cut without losing a window."""
    block, size = [], 0
    for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
        text = text.encode()
        for at in range(0, len(text) - length + 1, BLOCK):
            part = text[at : at + BLOCK + length - 1]
            block.append((doc_id, key, at, part))
            size += len(part)
            if size >= BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def _anchored(buffer: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of each window lies, and the hash of the sixteen bytes at each position."""
    count, span = len(buffer) - ANCHOR + 1, length - ANCHOR + 1
    hashes = np.ndarray((count,), "<u8", buffer, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += np.ndarray((count,), "<u8", buffer, 8, (1,))
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    # The low bits hold the position, so the smallest value also tells where it is, and ties go left.
    low = np.uint64((1 << 23) - 1)
    ranked = np.full(-(-count // span) * span, np.uint64(2**64 - 1))
    ranked[:count] = (hashes & ~low) | np.arange(count, dtype=np.uint64)
    rows = ranked.reshape(-1, span)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(after[: count - span + 1], before[span - 1 : count])
    return (smallest & low).astype(np.int64), hashes.view(np.int64)


def _passages(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut texts into passages; those that repeat an earlier one of the task come without a digest, in runs."""
    earliest = _Earliest()
    for batch in batches:
        for block in _blocks(batch, length):
            buffer = b"".join(part for *_, part in block)
            anchors, hashes = _anchored(buffer, length)
            sizes = np.array([len(part) for *_, part in block])
            begins = np.cumsum(sizes) - sizes
            edge = np.zeros(len(buffer) + 1, bool)
            edge[1 : len(anchors)] = anchors[1:] != anchors[:-1]
            edge[begins] = True
            ends = begins + sizes - length + 1  # windows from here on cross into the next document
            edge[ends] = True
            starts = np.flatnonzero(edge)
            number = np.searchsorted(begins, starts, side="right") - 1
            inside = starts < ends[number]
            windows = np.diff(np.append(starts, len(buffer)))[inside]
            starts, number = starts[inside], number[inside]
            digests = [
                xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in zip(starts.tolist(), (starts + windows + length - 1).tolist())
            ]
            orders = [_order(*part[:2]) for part in block]
            offsets = np.array([part[2] for part in block])
            local = starts - begins[number] + offsets[number]
            again = np.fromiter(
                (earliest.repeats(d, (orders[n], s)) for d, n, s in zip(digests, number.tolist(), local.tolist())), bool, len(starts)
            )
            # Repeated passages side by side in one document become one row.
            joins = np.append(False, again[1:] & again[:-1] & (number[1:] == number[:-1]))
            heads = np.flatnonzero(~joins)
            ids = pa.array([part[0] for part in block], pa.int64()).take(pa.array(number[heads]))
            keys = np.array([part[1] for part in block], np.int32)[number[heads]]
            yield pa.record_batch({
                "doc_id": ids, "text_key": keys, "start": local[heads].astype(np.int32),
                "windows": np.add.reduceat(windows, heads).astype(np.int32), "anchor": hashes[anchors[starts[heads]]],
                "digest": pa.array(np.array(digests, np.uint64).view(np.int64)[heads], mask=again[heads]),
            })
        earliest.trim()


def _dealt(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Route passages by anchor, and single windows of crowded anchors by content, equal ones once per task."""
    earliest = _Earliest()
    schema = pa.schema([*PLACE_ARROW, ("route", pa.int64()), ("passage", pa.binary())])
    for batch in batches:
        crowded = batch.column("crowded")
        plain = pa.Table.from_batches([batch]).filter(pc.invert(crowded)).rename_columns({"anchor": "route"})
        yield from plain.select(schema.names).cast(schema).to_batches()
        rows = []
        for row in pa.Table.from_batches([batch]).filter(crowded).to_pylist():
            order = _order(row["doc_id"], row["text_key"])
            for i in range(row["windows"]):
                window, start = row["passage"][i : i + length], row["start"] + i
                digest = xxhash.xxh3_64_intdigest(window)
                again = earliest.repeats(digest, (order, start))
                rows.append((row["doc_id"], row["text_key"], start, 1, start if again else digest - 2**63, None if again else window))
            if len(rows) > 20_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)
        earliest.trim()


def _repeated(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that are equal to an earlier one of the same route, in runs; rows arrive sorted by route and place."""
    held, size, last = [], 0, None
    for batch in batches:
        routes = batch.column("route").to_numpy()
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("passage")), 0).to_numpy())
        if held and size >= SORTED and routes[0] != last:
            yield _equal_windows(held, length)
            held, size = [], 0
        begin = 0
        for end in (np.flatnonzero(routes[1:] != routes[:-1]) + 1).tolist():
            if size + sizes[end - 1] - (sizes[begin - 1] if begin else 0) >= SORTED:
                yield _equal_windows([*held, batch.slice(begin, end - begin)], length)
                held, size, begin = [], 0, end
        held.append(batch.slice(begin))
        size += int(sizes[-1] - (sizes[begin - 1] if begin else 0))
        last = routes[-1]
    if held:
        yield _equal_windows(held, length)


def _equal_windows(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    passages = table.column("passage").to_pylist()
    text = joined([p or b"" for p in passages])
    order, common = sorted_suffixes(text, length)
    classes = np.flatnonzero(common < length)
    first = np.repeat(np.minimum.reduceat(order, classes), np.diff(np.append(classes, len(order))))
    sizes = np.array([len(p or b"") + 1 for p in passages])
    begins = np.cumsum(sizes) - sizes
    again = np.zeros(len(text) + 2, bool)  # with an unset place before and after
    again[1 + order[order != first]] = True
    windows = np.maximum(sizes - length, 0)  # later positions begin no window of their passage
    again[1:-2] &= np.arange(len(text) - 1) < np.repeat(begins + windows, sizes)
    starts, ends = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2).T
    row = np.searchsorted(begins, starts, side="right") - 1
    known = np.flatnonzero(pc.is_null(table.column("passage")).to_numpy())
    place = table.select(["doc_id", "text_key"]).take(pa.array(np.append(row, known)))
    offsets = table.column("start").to_numpy()
    return pa.record_batch({
        "doc_id": place.column(0).combine_chunks(), "text_key": place.column(1).combine_chunks(),
        "start": np.append(offsets[row] + starts - begins[row], offsets[known]).astype(np.int32),
        "windows": np.append(ends - starts, np.ones(len(known))).astype(np.int32),
    })


def _kept(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Measure each text without its repeated bytes."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept_sha256", pa.string())])
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
            text, runs = text.encode(), []
            for start, windows in sorted((p["start"], p["windows"]) for p in places or []):
                end = start + windows + length - 1
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            kept, done = hashlib.sha256(), 0
            for start, end in runs:
                kept.update(text[done:start])
                done = end
            kept.update(text[done:])
            rows.append((doc_id, len(text), sum(end - start for start, end in runs), len(runs), kept.hexdigest()))
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
