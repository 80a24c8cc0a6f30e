"""Stage boundaries for multi-step operators.

Operators such as the tracker reuse an intermediate table in several
branches.  Left lazy, each reuse copies the whole upstream plan, so the plan
grows geometrically with the number of steps.  ``materialize`` ends a stage:
with a checkpoint folder configured (the shared folder a cluster names in
``spark.checkpoint.dir``) it writes the rows there as a table, which also cuts
lineage so a lost executor recomputes only from that table; otherwise it
persists to memory and disk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from railcast.session import checkpoint_dir, shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """End a stage: write ``df`` once and continue from what was written.

    The rows go to a Parquet table in a fresh folder under the shared
    checkpoint folder.  Parquet is columnar and compressed, so later reads
    prune columns and split across tasks, and the plan restarts from a file
    scan.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = shared_dir(spark, "stage")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
