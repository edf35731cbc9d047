"""Writes tokenized documents as binary shards in a shuffled, resumable training order."""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.permutation import permuted
from starloom.llm.tables import saved, scratch_path
from starloom.llm.token_ids import word_tokens


def write_training_shards(
    documents: DataFrame,
    tokenizer_file: str,
    path: str | None = None,
    length: int = 2048,
    shard_sequences: int = 4096,
    end_id: int = 49407,
    key: int = 11,
) -> DataFrame:
    """Cut the token ids of ``documents`` (``text``) into sequences and write them in training order.

    Documents follow each other where they are read, each ended by ``end_id``;
    NULL and empty texts are skipped.  Each read task fills up its last sequence
    with ``end_id``.  A keyed permutation gives every sequence a slot from 0 on
    without gaps.  Shard ``s`` is the file ``s.bin`` below ``path`` (a new folder
    beside the checkpoints by default) and holds the slots from
    ``s * shard_sequences`` on, ``length`` little-endian unsigned 16-bit ids each, so
    that slot ``i`` starts at a known byte and a reader can resume anywhere.

    The result has a row per sequence: ``slot``, ``shard``, ``byte`` (in its file),
    ``ids_crc32``, ``tokens`` (without filling) and ``path``.  All shards are written
    before it is returned.  An id above 65,535 is an error.  A shard is written under
    a name of its own and then renamed, so a repeated task replaces it by the same bytes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = documents.sparkSession
    target = path or scratch_path(spark, "shards")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = word_tokens(definition), TaskContext.get().partitionId(), 0
        end, held, size = np.array([end_id], dtype="<u4").tobytes(), [], 0

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal held, size, number
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            if len(ids) and ids.max() > 0xFFFF:
                raise ValueError(f"token id {ids.max()} does not fit into the shards' 16 bits")
            ids = ids.astype("<u2")
            n = -(-len(ids) // length) if last else len(ids) // length
            tokens = [min(length, len(ids) - i * length) for i in range(n)]
            full = np.full(n * length, end_id, dtype="<u2")
            full[: min(len(ids), n * length)] = ids[: n * length]
            rows = [r.tobytes() for r in full.reshape(n, length)]
            held = [ids[n * length :].astype("<u4").tobytes()]
            size, number = len(held[0]), number + n
            columns = [pa.array([part] * n, pa.int32()), pa.array(range(number - n, number), pa.int64()), pa.array(tokens, pa.int64()), pa.array(rows, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "position", "tokens", "ids"])

        for batch in batches:
            for text in batch.column(0):
                if ids := words.encode(text.as_py() or ""):
                    held += [ids, end]
                    size += len(ids) + 4
                if size >= 4 * length * 256:
                    yield sequences(last=False)
        if size:
            yield sequences(last=True)

    cut_rows = saved(documents.select("text").mapInArrow(cut, "part int, position long, tokens long, ids binary"), "sequences")
    # One row per read task.
    parts = cut_rows.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = cut_rows.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permuted(batch.column("index").to_numpy(), total, key)
            packed = [pa.compress(ids, codec="zstd", asbytes=True) for ids in batch.column("ids").to_pylist()]
            columns = [pa.array(slot), pa.array(slot // shard_sequences), batch.column("tokens"), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "tokens", "ids"])

    indexed = cut_rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    indexed = indexed.select((F.col("before") + F.col("position")).alias("index"), "tokens", "ids")
    placed = indexed.mapInArrow(place, "slot long, shard long, tokens long, ids binary")
    shards = max(1, -(-total // shard_sequences))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _storage(target)
        files.create_dir(folder, recursive=True)
        shard, out, name = None, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                files.move(name, posixpath.join(folder, f"{shard}.bin"))

        for batch in batches:
            rows = []
            for slot, own, tokens, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    close()
                    shard, name = own, posixpath.join(folder, f".{own}-{uuid.uuid4().hex}")
                    out = files.open_output_stream(name)
                ids = pa.decompress(packed, decompressed_size=2 * length, codec="zstd", asbytes=True)
                out.write(ids)
                rows.append((slot, own, slot % shard_sequences * 2 * length, zlib.crc32(ids), tokens, posixpath.join(target, f"{own}.bin")))
            if rows:
                types = [pa.int64()] * 5 + [pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        close()

    names = ["slot", "shard", "byte", "ids_crc32", "tokens", "path"]
    ordered = placed.repartitionByRange(min(shards, 10_000), "shard").sortWithinPartitions("slot")
    written = ordered.mapInArrow(write, "slot long, shard long, byte long, ids_crc32 long, tokens long, path string")
    return saved(written, "shard-index")


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's access to a folder that Spark names; Hadoop's name for S3 differs from Arrow's."""
    return fs.FileSystem.from_uri("s3://" + path.removeprefix("s3a://") if path.startswith("s3a://") else path)


def read_sequences(path: str, slot: int, n: int, length: int = 2048, shard_sequences: int = 4096) -> np.ndarray:
    """Up to ``n`` sequences from ``slot`` on, within its shard: one row of ids each."""
    files, folder = _storage(path)
    with files.open_input_file(posixpath.join(folder, f"{slot // shard_sequences}.bin")) as f:
        first = slot % shard_sequences * 2 * length
        n = min(n, (f.size() - first) // (2 * length))
        return np.frombuffer(f.read_at(n * 2 * length, first), dtype="<u2").reshape(-1, length)
