"""Stable placement of documents in a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.ordering import number_rows
from railcast.operators.stages import materialize

#: Parts into which each shard is cut to number its rows in parallel.
PARTS = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, the rack and region that hold it, and its share."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> list[Shard]:
    """A tree in which all shards weigh the same, numbered from 0."""
    return [Shard(f"region-{a}", f"rack-{a}-{b}", (a * racks + b) * shards + c)
            for a in range(regions) for b in range(racks) for c in range(shards)]


def _draw(key: Column, children: Column) -> Column:
    """The child with the shortest straw: an exponential draw from the hash of
    key and child, divided by the weight.  A child wins in proportion to its
    weight, and changing a weight moves keys only to or from that child."""
    def straw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("length"), child["name"].alias("name"))
    return F.array_min(F.transform(children, straw))["name"]


def _nodes(weights: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight"))
                     for n, w in sorted(weights.items())])


def place(docs: DataFrame, key: str, tree: list[Shard], name: str) -> DataFrame:
    """Add column ``name``: the shard of ``tree`` for each ``key``.

    One weighted draw picks the region, one the rack in it and one the shard.
    Only the key and the tree decide.  Keys leave or enter only the subtrees
    whose weights change.  So a shard that is added as a region of its own takes
    keys only into itself.  Null keys all go to one shard.
    """
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[str, dict[str, float]] = defaultdict(dict)
    for leaf in tree:
        regions[leaf.region] += leaf.weight
        racks[leaf.region][leaf.rack] += leaf.weight
        shards[leaf.rack][str(leaf.number)] = leaf.weight

    def below(level: dict[str, dict[str, float]], parent: str) -> Column:
        pairs = [x for node, children in sorted(level.items()) for x in (F.lit(node), _nodes(children))]
        return F.element_at(F.create_map(*pairs), F.col(parent))

    own = F.col(key)
    return (docs.withColumn("_region", _draw(own, _nodes(regions)))
            .withColumn("_rack", _draw(own, below(racks, "_region")))
            .withColumn(name, _draw(own, below(shards, "_rack")).cast("int"))
            .drop("_region", "_rack"))


def assign(docs: DataFrame, tree: list[Shard], added: Shard) -> DataFrame:
    """Put every document into a shard and number the rows of each shard.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id, size
    (UTF-8 bytes of the text plus 8), text_crc32, law (``key``: only doc_id and
    the tree decide), shard, slot (0, 1, ... in the shard) and grown_shard, the
    place once ``added`` has joined the tree.  A null text has no bytes.  Copies
    of a row share a shard and have slots of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = place(place(sized, "doc_id", tree, "shard"), "doc_id", [*tree, added], "grown_shard")
    mixed = materialize(placed.withColumn("mix", F.xxhash64("doc_id", "text_crc32")))
    numbered = number_rows(mixed, ["shard"], F.pmod("mix", F.lit(PARTS)), ["mix", "doc_id", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           (F.col("slot") - 1).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 even shards, and where they go with a 25th."""
    return assign(spark.read.parquet(f"{folder}/documents.parquet"), even_tree(),
                  Shard("region-2", "rack-2-0", 24))
