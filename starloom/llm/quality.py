"""Scores the quality of texts with a small network over pooled word vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.word_vectors import pooled, word_vectors


class TwoLayerNetwork:
    """One hidden layer and a sigmoid, whose scores are calibrated by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 60, seed: int = 3) -> None:
        """Fit on four fifths of the rows; the rest set the temperature.  Both labels weigh the same."""
        random = np.random.default_rng(seed)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        order = random.permutation(len(x))
        fit, held = order[len(x) // 5 :], order[: len(x) // 5]
        width = x.shape[1]
        self.weights = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        share = np.clip(y[fit].mean(), 1e-3, 1 - 1e-3)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        z, step = (x - self.centre) / self.scale, 0
        for _ in range(passes):
            for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
                inner = np.tanh(z[rows] @ self.weights[0] + self.weights[1])
                p = _sigmoid(inner @ self.weights[2] + self.weights[3])
                error = (p - y[rows]) * np.where(y[rows] == 1, 0.5 / share, 0.5 / (1 - share)) / len(rows)
                back = error[:, None] * self.weights[2] * (1 - inner**2)
                gradients = [z[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
                step += 1
                for w, g, m, v in zip(self.weights, gradients, first, second, strict=True):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            raw, truth = self.raw(x[held]), y[held]
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Documents that never serve for training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Score every whole text of ``documents`` as the ``quality`` column of ``labels`` would.

    Word vectors come from all documents.  The network learns from up to
    ``sample`` labelled documents that are not held out, the same ones for the
    same tables, and sees nothing of a document but its text.  Labels that are
    NULL or repeat a ``doc_id`` with another value are not used.

    The result has the columns of ``documents`` with ``held_out``, ``score`` (the
    probability of label 1) and ``predicted``, which replace columns of that
    name.  NULL and empty texts score as a text without words.  When no label
    or only one value is known, every score is that value, or 0.5.
    """
    vectors = word_vectors(documents)
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    known = known.where((F.col("label") == F.col("other")) & ~is_held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    # At most ``sample`` pairs of id and label are broadcast.
    fitted = documents.select("doc_id", "text").join(F.broadcast(known.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    rows = fitted.select("label", "text").mapInArrow(features, "label int, features binary").collect()
    y = np.array([r["label"] for r in rows], dtype=np.float64)
    network = None
    if 0 < y.sum() < len(y):
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["features"], y[i]))  # tasks end in any order
        x = np.array([np.frombuffer(rows[i]["features"], dtype=np.float32) for i in order], dtype=np.float64)
        network = TwoLayerNetwork(x, y[order])
    constant = float(y[0]) if len(y) else 0.5

    kept = documents.drop("held_out", "score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column("text"), vectors)
            scores = network.scores(x) if network else np.full(len(x), constant)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    schema = type(kept.schema)([*kept.schema.fields]).add("score", "double")
    scored = kept.mapInArrow(score, schema)
    return scored.withColumn("held_out", is_held_out()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
