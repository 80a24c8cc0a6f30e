"""Turns raw documents into token ids for language-model training, in stages.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railcast.llm import bpe, leaks, privacy, quality, simhash
from railcast.operators.stages import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and what gives it away, by its kind."""
    return privacy.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and decode them again: doc_id, ids and decoded."""
    return bpe.encode(docs, bpe.standing_vocabulary(), decoded=True)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("private data", redact_private_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
