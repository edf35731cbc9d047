"""Fingerprints of documents, checked against an edit of each and against its neighbour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.prefix_hashes import Fingerprint, PrefixHashes

_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, kept_prefix long"
)


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its last third overwritten.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    text's last ``n_chars // 3`` code points are replaced by the first as many
    (or all) of the next document in descending ``doc_id``; the first follows
    the last.  NULL texts read as empty.  A NULL ``doc_id`` comes last, and rows
    with the same ``doc_id`` follow each other by text.

    The result has one row per input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next`` (how
    alike the fingerprint is to that of the edited text and of the next
    document) and ``kept_prefix`` (how far the text and its edit agree, found
    from their prefix hashes).
    """
    return _with_borrowed_rows(documents).mapInArrow(_fingerprint_rows, _RESULT)


def _with_borrowed_rows(documents: DataFrame) -> DataFrame:
    """Documents sorted within ranges of ids; each range ends with the first rows of the next one.

    The texts are shuffled once.  Only the range bounds, one per shuffle
    partition, pass through the driver.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf"))))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = rows.where("doc_id is not null").agg(F.percentile_approx("place", shares, 10_000)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows).drop("place")

    firsts = rows.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    order = Window.orderBy("range")  # one row per range
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select(F.col("range").alias("of"), "first_id", before.alias("borrower"))
    same = (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("borrower").alias("range"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col("borrower").isNull(), F.array(own)).otherwise(F.array(own, lent))
    rows = rows.join(F.broadcast(firsts), same, "left").select("doc_id", "text", F.explode(copies).alias("copy"))
    return (
        rows.select("doc_id", "text", "copy.range", "copy.borrowed")
        .repartition(parts, "range")
        .sortWithinPartitions("range", "borrowed", F.col("doc_id").desc_nulls_last(), "text")
    )


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it, which may be in the next batch."""
    before = None
    for batch in batches:
        out = []
        for doc_id, text, place, borrowed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if borrowed and (before is None or before[2] != place):
                continue  # further rows of the same id as the neighbour
            hashes = PrefixHashes(text)
            mark = Fingerprint(hashes)
            if before is not None and before[2] == place:
                out.append(_compared(*before, text, mark))
            before = None if borrowed else (doc_id, text, place, hashes, mark)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)


def _compared(doc_id: int, text: str, _: float, hashes: PrefixHashes, mark: Fingerprint, after: str, after_mark: Fingerprint) -> dict:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + after[:cut]
    edited_hashes = PrefixHashes(edited)
    edited_mark = Fingerprint(edited_hashes)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": mark.text,
        "edited_fingerprint": edited_mark.text,
        "near_edited": mark.likeness(edited_mark),
        "near_next": mark.likeness(after_mark),
        "kept_prefix": hashes.common_extension(0, edited_hashes, 0),
    }


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [("near_edited", pa.float64()), ("near_next", pa.float64()), ("kept_prefix", pa.int64())]
)
