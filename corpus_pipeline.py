"""Turns a corpus of documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.  A stage that fails can be run again from what
the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.mixture import mixed_documents
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import without_personal_data
from starloom.llm.quality import score_quality
from starloom.llm.tables import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # The documents' own columns may have the names of the classifier's.
    plain = docs.toDF(*(c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns))
    return score_quality(plain, labels).where("predicted = 1").select(*plain.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Equal rows are one document.  Rows without an id all stay, but for equal ones.
    """
    groups = near_duplicate_groups(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")
    return kept.unionByName(docs.where("doc_id IS NULL")).dropDuplicates(["doc_id", "text"])


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _counted(without_personal_data(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's texts as often as the mixture's weights ask for."""
    return _counted(mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts in sequences of 4,096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", remove_personal_data),
    ("mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
