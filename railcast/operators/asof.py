"""As-of joins: the nearest right row before or after each left row.

Spark has no public DataFrame as-of join.  This one is a union of both sides
and a window, partitioned by the join keys *and a time bucket*, so a key with
a long or dense history is spread over many tasks.  Left rows whose own bucket
holds no match take the boundary row of the nearest bucket that does, looked
up in a per-bucket summary that is small (keys x buckets).  The window's
result is materialized once, so the left input is computed a single time
however many as-of joins are chained.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators.stages import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else None


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str],
              left_time: str | Column, right_time: str | Column,
              columns: Sequence[str], direction: str = "backward",
              inclusive: bool = True, tiebreak: Sequence[str] = (),
              bucket_width: int | None = 86400) -> DataFrame:
    """Attach ``columns`` of the matching right row to every left row.

    ``left_time`` and ``right_time`` are numeric (epoch seconds, microseconds
    or sequence numbers).  ``backward`` takes the right row with the greatest
    time <= the left time (< when not ``inclusive``); ``forward`` the smallest
    time >= (or >).  Right rows tied in time are ordered by ``tiebreak``: the
    largest wins backward, the smallest forward.  Keys compare null-safely.
    Left rows without a match get nulls.  ``bucket_width`` is in the unit of
    the time columns; ``None`` partitions by the keys alone.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    on = list(on)
    key_names = [f"_k{i}" for i in range(len(on))]
    backward = direction == "backward"
    # Which side sorts first among equal times.
    right_first = (backward and inclusive) or (not backward and not inclusive)
    right_side, left_side = (0, 1) if right_first else (1, 0)

    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    rt = F.col(right_time) if isinstance(right_time, str) else right_time

    def bucket(t: Column) -> Column:
        if bucket_width is None:
            return F.lit(0).cast("long")
        return F.floor(t / F.lit(bucket_width)).cast("long")

    right_payload = F.struct(*[F.col(c) for c in columns],
                             *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)])
    rrows = right.select(*[F.col(c).alias(k) for c, k in zip(on, key_names)],
                         rt.cast("double").alias("_t"), right_payload.alias("_r"))
    r_type = rrows.schema["_r"].dataType
    l_cols = left.columns
    # Keys stand beside the other columns already; a second copy would be shuffled too.
    own = {c: F.col(k).cast(left.schema[c].dataType) for c, k in zip(on, key_names)}
    if not set(l_cols) - set(own):
        own = {}
    lrows = left.select(*[F.col(c).alias(k) for c, k in zip(on, key_names)], lt.cast("double").alias("_t"),
                        F.struct(*[c for c in l_cols if c not in own]).alias("_l"))
    l_type = lrows.schema["_l"].dataType

    stacked = (lrows.select(*key_names, "_t", "_l", F.lit(None).cast(r_type).alias("_r"),
                            F.lit(left_side).alias("_side"))
               .unionByName(rrows.select(*key_names, "_t",
                                         F.lit(None).cast(l_type).alias("_l"), "_r",
                                         F.lit(right_side).alias("_side")))
               .withColumn("_b", bucket(F.col("_t"))))
    # Forward lookups scan the reversed order, so both directions use a
    # running frame (a frame reaching to the partition end is quadratic).
    order = [F.col("_t"), F.col("_side")] + [F.col(f"_r._tb{i}") for i in range(len(tiebreak))]
    if not backward:
        order = [o.desc() for o in order]
    w = Window.partitionBy(*key_names, "_b").orderBy(*order)
    pick = F.last("_r", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (stacked.withColumn("_m", pick)
               .filter(F.col("_side") == left_side)
               .select(*key_names, "_b", "_l", "_m"))

    if bucket_width is None:
        resolved = scanned
    else:
        # The scan feeds three branches (matched rows, missing rows, needed
        # buckets); each would otherwise recompute the whole left plan, and
        # chained as-of joins would multiply that.
        scanned = materialize(scanned)
        matched = scanned.filter(F.col("_m").isNotNull())
        missing = scanned.filter(F.col("_m").isNull()).drop("_m")
        rank_key = F.struct("_t", *[F.col(f"_r._tb{i}") for i in range(len(tiebreak))])
        edge = F.max_by("_r", rank_key) if backward else F.min_by("_r", rank_key)
        summary = (rrows.withColumn("_b", bucket(F.col("_t")))
                   .groupBy(*key_names, "_b").agg(edge.alias("_r")))
        needed = missing.select(*key_names, "_b").distinct()
        # Needed buckets look strictly past their own bucket.
        need_side, sum_side = (0, 1) if backward else (1, 0)
        chain = (needed.withColumn("_r", F.lit(None).cast(r_type))
                 .withColumn("_side", F.lit(need_side))
                 .unionByName(summary.withColumn("_side", F.lit(sum_side))))
        chain_order = [F.col("_b"), F.col("_side")]
        if not backward:
            chain_order = [o.desc() for o in chain_order]
        cw = Window.partitionBy(*key_names).orderBy(*chain_order)
        near = F.last("_r", ignorenulls=True).over(
            cw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        fallback = (chain.withColumn("_fb", near).filter(F.col("_side") == need_side)
                    .select(*[F.col(k).alias(f"_f{k}") for k in key_names],
                            F.col("_b").alias("_fb_b"), "_fb"))
        cond = reduce(lambda a, b: a & b,
                      [missing[k].eqNullSafe(fallback[f"_f{k}"]) for k in key_names]
                      + [missing["_b"] == fallback["_fb_b"]])
        filled = (missing.join(fallback, cond, "left")
                  .select(*key_names, "_b", "_l", F.col("_fb").alias("_m")))
        resolved = matched.unionByName(filled)

    return resolved.select(*[own.get(c, F.col(f"_l.{c}")).alias(c) for c in l_cols],
                           *[F.col(f"_m.{c}").alias(c) for c in columns])
