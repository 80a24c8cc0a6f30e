"""Small tables that the tests build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """One document per text, with columns whose names operators also use inside."""
    rows = [(first + i, text, "en", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, row int")


def by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
