"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.stages import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (src, dst: long) the root of its component.

    Returns (node, root), one row per node that has an edge to another node.
    Each round moves every node to the neighbour, or itself, that comes first
    in an order drawn anew for the round, and then contracts the edges.  The
    number of nodes falls by a constant factor a round on average, whatever the
    shape of the graph, so long chains take no more rounds than stars.
    """
    live = materialize(edges.where("src <> dst").distinct())
    moves: list[DataFrame] = []
    while not live.isEmpty():
        order = F.xxhash64("near", F.lit(len(moves)))
        both = live.select(F.col("src").alias("node"), F.col("dst").alias("near")).union(
            live.select("dst", "src"))
        nearest = both.groupBy("node").agg(F.min(F.struct(order.alias("rank"), "near")).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(len(moves))).alias("rank"), F.col("node").alias("near"))
        moved = materialize(nearest.select("node", F.least("best", own)["near"].alias("root")))
        moves.append(moved)
        live = materialize(
            live.join(moved.toDF("src", "a"), "src").join(moved.toDF("dst", "b"), "dst")
            .where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    if not moves:
        return live.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.toDF("root", "final")
        roots = moves.pop().join(later, "root", "left").select(
            "node", F.coalesce("final", "root").alias("root"))
    return roots
