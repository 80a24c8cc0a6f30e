"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railcast.llm.components import connected_components
from railcast.operators.stages import materialize

#: Shingles hashed at a time, so that a very long text takes bounded memory.
BLOCK = 1 << 16
#: Table rows of one segment value above which links are found through shared neighbours.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, total, BLOCK):
        n = min(BLOCK, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, n), repeat(42)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, print) of every row of ``docs`` (doc_id, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, print long")


def _segments(prints: DataFrame) -> DataFrame:
    """Two rows per fingerprint: each 32-bit half as ``key``, the other as ``rest``."""
    high, low = F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(0xFFFFFFFF)
    return prints.select("print", F.inline(F.array(
        F.struct(F.lit(0).alias("part"), high.alias("key"), low.alias("rest")),
        F.struct(F.lit(1).alias("part"), low.alias("key"), high.alias("rest")))))


def _ball(value: str, radius: int) -> Column:
    """All 32-bit values at exactly ``radius`` bits (0 to 2) from ``value``."""
    bits = [1 << i for i in range(32)]
    masks = {0: [0], 1: bits, 2: [a | b for a in bits for b in bits if a < b]}[radius]
    return F.transform(F.lit(np.array(masks, dtype=np.int64)), lambda m: F.col(value).bitwiseXOR(m))


def _probes(table: DataFrame) -> DataFrame:
    """Keys one bit away.  Only zero bits are set: of two keys that differ in one
    bit, exactly one reaches the other this way."""
    return table.select("part", F.explode(F.filter(_ball("key", 1), lambda k: k > F.col("key"))).alias("key"),
                        "print", "rest")


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints (print) within ``max_bits``.

    Two fingerprints within 3 bits have a half that differs in at most one bit.
    So each fingerprint looks up both halves, and all values one bit from them,
    in a table of halves, and the full distance of every match is verified.

    A half shared by very many different fingerprints would give a quadratic
    number of matches.  There, fingerprints are tied through the values of the
    other half that lie between them, which gives the same components from a
    number of rows in proportion to the fingerprints.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: two halves guarantee no more")
    table = _segments(prints)
    crowded = materialize(table.groupBy("part", "key").count().where(F.col("count") > CROWDED).drop("count"))
    any_crowded = not crowded.isEmpty()
    sparse = table.join(crowded, ["part", "key"], "left_anti") if any_crowded else table
    asked = table.select("part", "key", "print").union(_probes(table).select("part", "key", "print"))
    found = (asked.join(sparse.select("part", "key", F.col("print").alias("other")), ["part", "key"])
             .where((F.col("print") != F.col("other"))
                    & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits))
             .select(F.least("print", "other").alias("src"), F.greatest("print", "other").alias("dst")))
    return found.union(_links_in_crowds(table, crowded, max_bits)) if any_crowded else found


def _links_in_crowds(table: DataFrame, crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links within ``max_bits`` for the crowded keys, without comparing pairs.

    ``middle`` is a value of the other half.  For 3 bits, holders of the key at
    most one bit from a middle are within 3 bits of each other, of holders two
    bits from it, and of fingerprints one key bit away at most one bit from it.
    Every link has such a middle, so tying all of them to one near holder loses
    none.  For fewer bits the same holds with shorter distances.
    """
    reach = max_bits // 2

    def middles(least: int, most: int) -> Column:
        balls = [_ball("rest", radius) for radius in range(least, most + 1)]
        return F.explode(F.concat(F.array().cast("array<bigint>"), *balls)).alias("middle")

    holders = table.join(crowded, ["part", "key"], "left_semi")
    callers = _probes(table).join(crowded, ["part", "key"], "left_semi")
    close = holders.select("part", "key", middles(0, reach), "print")
    centre = close.groupBy("part", "key", "middle").agg(F.min("print").alias("src"))
    around = close.union(holders.select("part", "key", middles(reach + 1, max_bits - reach), "print")).union(
        callers.select("part", "key", middles(0, max_bits - 1 - reach), "print"))
    return (around.join(centre, ["part", "key", "middle"]).where("src <> print")
            .select("src", F.col("print").alias("dst")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable over links.  Null, empty and blank texts have the
    fingerprint zero and link like any other.  Repeated rows give repeated rows.
    A null doc_id gets the component of its text, which is null if that has no
    other document.  An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle))
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(groups.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = materialize(groups.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(member, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs``, with all columns, without the near duplicates of a smaller doc_id.

    Rows that repeat a doc_id are one document and stay or go together.  Rows
    with a null doc_id stay.
    """
    later = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
