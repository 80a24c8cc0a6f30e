"""The arrival store and file round trips of published tables.

The store is Parquet partitioned by (event_date, line_id).  Writes are
upserts keyed on a series key: only partitions that receive rows are
rewritten, rows with a key already stored are replaced, and writing the same
rows twice leaves the store unchanged, so a failed job can simply rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Columns identifying one stored point: its tags and its time.
SERIES_KEY = ("line_id", "station", "predicted_time", "actual_time", "crowding",
              "status_severity")
STORE_PARTITIONS = ("event_date", "line_id")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def upsert_partitions(rows: DataFrame, path: str, key: Sequence[str],
                      partitions: Sequence[str] = STORE_PARTITIONS) -> None:
    """Write ``rows`` into a partitioned Parquet table, replacing equal keys.

    Keys compare null-safely.  Incoming rows repeating a key are stored once.
    Rows are gathered by partition before they are written, in pieces of the
    advisory partition size, so that a store partition has few files.
    The merged partitions are staged under the table folder first, because a
    job cannot overwrite files it is still reading.
    """
    spark = rows.sparkSession
    incoming = rows.dropDuplicates(list(key))
    if not path_exists(spark, path):
        (incoming.hint("rebalance", *partitions).write.mode("overwrite")
         .partitionBy(*partitions).parquet(path))
        return
    stored = spark.read.schema(incoming.schema).parquet(path)
    touched = incoming.select(*partitions).distinct()
    current = stored.join(touched, list(partitions), "left_semi")
    keys = incoming.select(*[F.col(k).alias(f"_n_{k}") for k in key])
    cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(keys[f"_n_{k}"]) for k in key])
    kept = current.join(keys, cond, "left_anti")
    merged = kept.unionByName(incoming)
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).select(*incoming.columns).hint("rebalance", *partitions)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
    remove_own_path(spark, staging)


def read_store(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Row-oriented JSON lines, one folder per partition value if given."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines back with the schema they were written with."""
    return spark.read.schema(schema).json(path)
