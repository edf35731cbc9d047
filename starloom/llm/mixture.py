"""Mixes sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.permutation import permuted

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that each source's documents are laid out in, so that no task has to order a whole source.
LAYOUT_GROUPS = 1024
_DRAWS = "source_number int, block long, words long, shard long, use int"


def source_targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Shares of all words by weight; a source gets ``most`` times its size at most.

    The excess of sources at their limit goes to the others by weight, until
    none is above its limit.
    """
    limits = most * sizes
    targets = np.zeros(len(sizes))
    free = sizes > 0
    while free.any():
        left = sizes.sum() - limits[(sizes > 0) & ~free].sum()
        targets[free] = left * weights[free] / weights[free].sum()
        above = free & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        free &= ~above
    return targets


def shard_counts(slots: np.ndarray, per_shard: int, seed: int) -> np.ndarray:
    """How many slots each output shard takes from each source: one row per shard.

    Every shard is a multinomial draw by what each source still has to give, so
    shards have the mix's proportions and the columns add up to ``slots``.
    """
    random, left, out = np.random.default_rng(seed), slots.astype(np.int64), []
    while total := int(left.sum()):
        n = min(per_shard, total)
        take = np.minimum(random.multinomial(n, left / total), left)
        while short := n - int(take.sum()):  # a source ran out: draw its part from the others
            rest = left - take
            take += np.minimum(random.multinomial(short, rest / rest.sum()), rest)
        out.append(take)
        left = left - take
    return np.array(out, dtype=np.int64).reshape(len(out), len(slots))


def laid_out(documents: DataFrame) -> DataFrame:
    """Add ``size`` (words of the text) and ``first_word`` (words of the source before the document).

    Documents lie in their source in an order given by their own values, so a
    rerun gives the same places.  Running totals are taken within groups; one
    row per group and source is summed up across groups.
    """
    rows = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    rows = rows.withColumn("layout_group", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(LAYOUT_GROUPS)))
    group = Window.partitionBy("source", "layout_group")
    inside = F.sum("size").over(group.orderBy("doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1))
    totals = rows.groupBy("source", "layout_group").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("layout_group").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("layout_group").alias("in"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    rows = rows.withColumn("inside", F.coalesce(inside, F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("layout_group") == F.col("in"))
    return rows.join(totals, same).withColumn("first_word", F.col("before") + F.col("inside")).drop("layout_group", "inside", "before", "of", "in")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    block_words: int = 128,
    shard_blocks: int = 65_536,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Draw blocks of words so that each source gets its share of the whole.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Sources in code point order, NULL
    last, get ``weights`` in turn.  Each source's words are packed into blocks of
    ``block_words``.  Slots of the output take blocks in the order of a keyed
    permutation, one per pass over the source; the last slot takes only the words
    that the target still lacks.  A document without words takes no part.

    Returns the documents with ``size``, ``text_hash``, ``first_word``, ``source_number``,
    ``source_size`` and ``target``, and the draws: ``source_number``, ``block``,
    ``words`` (from the block's start), ``shard`` and ``use`` (0 for the first
    pass over the source).  One row per source passes through the driver.
    """
    placed = laid_out(documents.select("doc_id", "text", "source"))
    spark = documents.sparkSession
    found = placed.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = np.array([r["source_size"] for r in found], dtype=np.int64)
    shares = np.resize(np.array(weights, dtype=float), len(found))
    targets = source_targets(sizes, shares, most)

    wanted = np.minimum(np.rint(targets).astype(np.int64), (most * sizes).astype(np.int64))
    blocks = -(-sizes // block_words)
    passes = wanted // np.maximum(sizes, 1)
    rest = wanted - passes * sizes
    partial = np.zeros(len(found), dtype=np.int64)
    for i in np.flatnonzero(rest):
        partial[i] = _slots_for(int(rest[i]), int(sizes[i]), int(blocks[i]), block_words, seed, int(i), int(passes[i]))
    counts = shard_counts(passes * blocks + partial, shard_blocks, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    ranges = [
        (i, shard, int(firsts[shard, i]), int(counts[shard, i]), int(blocks[i]), int(sizes[i]), int(passes[i]), int(rest[i]))
        for shard in range(len(counts)) for i in range(len(found)) if counts[shard, i]
    ]
    slots = spark.createDataFrame(ranges, "source_number int, shard long, first long, n long, blocks long, size long, passes int, rest long")

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                slot = np.arange(r.first, r.first + r.n)
                for p in np.unique(slot // r.blocks):
                    place = slot[slot // r.blocks == p] % r.blocks
                    block, words = _drawn(place, r.size, r.blocks, block_words, seed, r.source_number, int(p))
                    if p == r.passes:
                        before = place * block_words - (place > _short_place(r.blocks, seed, r.source_number, int(p))) * (r.blocks * block_words - r.size)
                        words = np.minimum(words, r.rest - before)
                    yield pd.DataFrame({"source_number": r.source_number, "block": block, "words": words, "shard": r.shard, "use": int(p)})

    draws = slots.repartition(max(1, min(len(ranges), 1000))).mapInPandas(draw, _DRAWS)
    sources = spark.createDataFrame(
        [(r["source"], i, int(sizes[i]), float(targets[i])) for i, r in enumerate(found)],
        "name string, source_number int, source_size long, target double",
    )
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return placed, draws


def drawn_pieces(placed: DataFrame, draws: DataFrame, block_words: int = 128) -> DataFrame:
    """The parts of documents that the draws take: document columns plus ``start``, ``words``, ``shard`` and ``use``.

    Documents are cut at block borders and joined to the draws by source and
    block.  ``start`` counts words from the document's first.
    """
    last = F.col("first_word") + F.col("size") - 1
    spans = placed.where("size > 0").withColumn("block", F.explode(F.sequence(_block(F.col("first_word"), block_words), _block(last, block_words))))
    # Spark takes the draws for small, since the ranges that they are drawn from are.
    taken = draws.withColumnRenamed("words", "block_taken").hint("merge")
    begin = F.greatest("first_word", F.col("block") * block_words)
    end = F.least(F.col("first_word") + F.col("size"), F.col("block") * block_words + F.col("block_taken"))
    pieces = spans.join(taken, ["source_number", "block"]).withColumn("start", begin - F.col("first_word")).withColumn("words", end - begin)
    return pieces.where("words > 0").drop("block", "block_taken")


def words_taken(placed: DataFrame, draws: DataFrame, block_words: int = 128) -> DataFrame:
    """The placed documents without their texts, and how many words the draws take of each (``taken``), repeats counted."""
    placed = placed.drop("text").withColumn("size_known", F.col("size") > 0)
    taken = drawn_pieces(placed, draws, block_words).groupBy("source_number", "first_word").agg(F.sum("words").alias("taken"))
    # A document without words begins where the next one does.
    taken = taken.withColumn("size_known", F.lit(True)).hint("merge")
    found = placed.join(taken, ["source_number", "first_word", "size_known"], "left").drop("size_known")
    return found.withColumn("taken", F.coalesce("taken", F.lit(0)))


def _block(word: Column, block_words: int) -> Column:
    return ((word - word % block_words) / block_words).cast("long")


def _key(seed: int, source: int, number: int) -> int:
    return (seed << 40) + (source << 8) + number


def _short_place(blocks: int, seed: int, source: int, number: int) -> int:
    """Where the source's last block, which may be short, comes in a pass."""
    return int(permuted(np.array([blocks - 1]), blocks, _key(seed, source, number), inverse=True)[0])


def _drawn(place: np.ndarray, size: int, blocks: int, block_words: int, seed: int, source: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks at the given places of a pass, and their lengths."""
    block = permuted(place, blocks, _key(seed, source, number))
    return block, np.where(block == blocks - 1, size - (blocks - 1) * block_words, block_words)


def _slots_for(rest: int, size: int, blocks: int, block_words: int, seed: int, source: int, number: int) -> int:
    """Slots of a source's last, partial pass until ``rest`` words are reached."""
    short = _short_place(blocks, seed, source, number)
    plain = -(-rest // block_words)
    return plain if plain <= short else min(blocks, -(-(rest + blocks * block_words - size) // block_words))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = 512, **options: float) -> DataFrame:
    """Documents as the mixture takes them: the columns of ``documents``, a row for each use of a text.

    A use has the text's words that lie in blocks drawn by that pass over the
    source, with the white space between them; parts that were not adjacent are
    joined by a line break.  A whole text stays as it is.  Texts without words
    are left out.  See ``mix_sources`` for the drawing and its options.
    """
    placed, draws = mix_sources(documents.select("doc_id", "text", "source"), weights, block_words=block_words, **options)
    pieces = drawn_pieces(placed.drop("text"), draws, block_words)
    keys = ["doc_id", "source", "text_hash"]
    uses = pieces.groupBy(*keys, "first_word", "use").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"))
    uses = uses.select(*keys, "parts")
    # Equal rows have uses of their own, which one copy of the text serves.
    names = documents.columns
    texts = documents.withColumn("_mix_hash", F.xxhash64("text"))
    alike = Window.partitionBy("doc_id", "source", "_mix_hash").orderBy(F.lit(1))
    texts = texts.withColumn("_mix_copy", F.row_number().over(alike)).where("_mix_copy = 1")
    uses = uses.toDF(*(f"_mix_{c}" for c in ("doc_id", "source", "text_hash", "parts")))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("doc_id", "_mix_doc_id"), ("source", "_mix_source"), ("_mix_hash", "_mix_text_hash"))]
    taken = texts.join(uses.hint("merge"), same).select(*names, "_mix_parts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t, p) for t, p in zip(batch.column("text").to_pylist(), batch.column("_mix_parts").to_pylist(), strict=True)]
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return taken.mapInArrow(cut, documents.schema)


def _cut(text: str, parts: list[dict]) -> str:
    """The words of ``parts``, which are in order, with what stands between them."""
    runs: list[list[int]] = []
    for p in parts:
        if runs and runs[-1][1] == p["start"]:
            runs[-1][1] += p["words"]
        else:
            runs.append([p["start"], p["start"] + p["words"]])
    spans = [m.span() for m in re.finditer(WORD, text)]
    if runs == [[0, len(spans)]]:
        return text
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in runs)
