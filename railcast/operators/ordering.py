"""Exact global orderings and running aggregates without one-task windows.

A window partitioned only by a coarse key (a line, or nothing at all) sends
every row of that key to one task.  These helpers split the ordered key space
into chunks, compute the local result inside each chunk, and correct it with a
small per-chunk summary, so the work stays spread however hot one key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, by: Sequence[str], chunk: str | Column,
                order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n within ``by`` in the order (chunk, *order).

    ``chunk`` must be monotone with the order (for example the UTC day of a
    timestamp that is the first order column).  Rows are numbered inside each
    (by, chunk) group and shifted by the row count of the earlier chunks.
    """
    by = list(by)
    staged = df.withColumn("_chunk", _as_col(chunk))
    local_w = Window.partitionBy(*by, "_chunk").orderBy(*[_as_col(o) for o in order])
    local = staged.withColumn("_local", F.row_number().over(local_w))
    counts = staged.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*by, "_chunk"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_chunk", "_local", "_offset"))


def running_max(df: DataFrame, by: Sequence[str], chunk: str | Column,
                order: Sequence[str | Column], value: str, name: str,
                inclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` within ``by`` in the order (chunk, *order).

    With ``inclusive=False`` the current row is left out (maximum of the rows
    strictly before it).  Nulls are ignored; the result is null when no
    earlier value exists.
    """
    by = list(by)
    staged = df.withColumn("_chunk", _as_col(chunk))
    end = 0 if inclusive else -1
    local_w = Window.partitionBy(*by, "_chunk").orderBy(
        *[_as_col(o) for o in order]).rowsBetween(Window.unboundedPreceding, end)
    local = staged.withColumn("_local_max", F.max(value).over(local_w))
    totals = staged.groupBy(*by, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = totals.select(*by, "_chunk", F.max("_chunk_max").over(before).alias("_prev_max"))
    return (local.join(carried, [*by, "_chunk"])
            .withColumn(name, F.greatest("_local_max", "_prev_max"))
            .drop("_chunk", "_local_max", "_prev_max"))
