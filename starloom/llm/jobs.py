"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.edits import fingerprint_edits
from starloom.llm.lexical_search import rank_documents
from starloom.llm.mixture import mix_sources, words_taken
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import find_personal_data
from starloom.llm.quality import score_quality
from starloom.llm.repeated_passages import without_repeats
from starloom.llm.secrets import find_secrets
from starloom.llm.shards import write_training_shards
from starloom.llm.vector_search import top_inner_products


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprinted_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they respond to overwriting a third of each text."""
    return fingerprint_edits(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    scored = score_quality(_documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(_documents(spark, folder), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 4,096, with a checksum of each piece's ids."""
    pieces = pack_documents(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mixture of the sources takes, repeats counted."""
    taken = words_taken(*mix_sources(_documents(spark, folder).select("doc_id", "text", "source")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "first_word")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    return find_secrets(_documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, plain and disguised."""
    return find_personal_data(_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids in training order; one row per sequence written."""
    return write_training_shards(_documents(spark, folder), _tokenizer("word_bpe_49k.json"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier in the corpus."""
    return without_repeats(_documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
