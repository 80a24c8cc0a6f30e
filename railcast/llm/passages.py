"""Removal of passages that were already seen, by compacting a de Bruijn graph of words."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railcast.operators.stages import materialize

#: Words of the runs that choose where a window belongs.
ANCHOR = 5
#: Different words whose hashes a task keeps; then it starts afresh.
KEPT_WORDS = 500_000
#: An odd factor and its inverse modulo 2**64, for hashes of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


class Runs:
    """Hashes of runs of words, equal for equal runs wherever they stand."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.up = self.down = np.ones(1, np.uint64)

    def read(self, text: str | None) -> int:
        """Take up a text; returns its number of words."""
        words = (text or "").encode().split()
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxh64_intdigest(word)
        n = len(words)
        if n >= len(self.up):
            size = 2 * n + 1
            self.up, self.down = (np.r_[np.uint64(1), np.full(size, f, np.uint64)].cumprod(dtype=np.uint64)
                                  for f in (FACTOR, INVERSE))
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, n)
        self.sums = np.r_[np.uint64(0), (hashes * self.up[:n]).cumsum(dtype=np.uint64)]
        return n

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def paths_of(runs: Runs, n_words: int, window: int) -> list[np.ndarray]:
    """Cut a text into paths: neighbouring windows that share their smallest anchor.

    Returns the anchor, the hash of all the words, the first window and the
    number of windows of each path.
    """
    if n_words < window:
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2
    at = np.arange(n_words - ANCHOR + 1)
    anchors = runs.hash(at, at + ANCHOR)
    order = (anchors ^ (anchors >> np.uint64(29))) * np.uint64(INVERSE)
    views = np.lib.stride_tricks.sliding_window_view(order, window - ANCHOR + 1)
    lowest = np.arange(len(views)) + views.argmin(axis=1)
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    count = np.diff(np.r_[first, len(lowest)])
    return [anchors[lowest[first]], runs.hash(first, first + count - 1 + window), first, count]


def _first_of_each(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Keep the key only of its first occurrence among these rows.

    The others are known to be repeats.  They get a null path and an anchor of
    their own, so that a passage that very many documents share reaches the
    shuffle once per batch.
    """
    anchor, path, doc, start, count = columns
    order = np.lexsort((start, doc, path))
    again = np.zeros(len(path), bool)
    again[order[1:]] = ((path[order[1:]] == path[order[:-1]])
                        & ((doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]])))
    anchor = np.where(again, (doc.astype(np.uint64) * np.uint64(FACTOR)) ^ start.astype(np.uint64), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64), mask=again), pa.array(doc),
         pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
        ["anchor", "path", "doc_id", "start", "n"])


PATHS = "anchor long, path long, doc_id long, start int, n int"


def _gather(rows: list[list[np.ndarray]], docs: list[int]) -> pa.RecordBatch:
    anchor, path, start, count = (np.concatenate(c) for c in zip(*rows))
    owner = np.repeat(np.array(docs, np.int64), [len(r[0]) for r in rows])
    return _first_of_each([anchor, path, owner, start, count])


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Find the windows of ``window`` words that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one.  Returns (doc_id, start, n): n neighbouring windows from word ``start``.

    Windows are the edges of a de Bruijn graph.  Neighbouring edges that share
    their smallest anchor are compacted to one path.  A path that occurs again
    repeats with all its edges.  Where different paths share an anchor the graph
    may branch inside them, so there the single edges are read from the texts
    and compared.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs()
        for batch in batches:
            rows = [paths_of(runs, runs.read(t.as_py()), window) for t in batch.column(1)]
            if rows:
                yield _gather(rows, batch.column(0).to_pylist())

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs()
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(1), batch.column(2)):
                runs.read(text.as_py())
                start = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in parts.as_py()])
                edge = runs.hash(start, start + window)
                rows.append([edge, edge, start, np.ones(len(start), np.int64)])
            if rows:
                yield _gather(rows, batch.column(0).to_pylist())

    same = Window.partitionBy("anchor")
    ordered = same.orderBy("path", "doc_id", "start")
    again = F.col("path").isNull() | F.coalesce(
        (F.lag("path").over(ordered) == F.col("path"))
        & (F.struct(F.lag("doc_id").over(ordered), F.lag("start").over(ordered)) != F.struct("doc_id", "start")),
        F.lit(False))
    branches = F.min("path").over(same) != F.max("path").over(same)
    paths = materialize(
        docs.mapInArrow(scan, PATHS).select("doc_id", "start", "n", again.alias("again"), branches.alias("branches"))
        .where("again or branches").select("doc_id", "start", "n", "again"))
    open_parts = paths.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    edges = (docs.join(open_parts, "doc_id").select("doc_id", "text", "parts").mapInArrow(expand, PATHS)
             .select("doc_id", "start", "n", again.alias("again")).where("again"))
    return paths.where("again").drop("again").union(edges.drop("again"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that a repeated window covers.

    ``docs`` needs doc_id and text.  Returns one row per input row: doc_id,
    n_words, n_removed and kept, the words that are left with single spaces
    between them.  Windows are judged on the input, not on what is left.  Null
    and empty texts give an empty text.  Rows that repeat a doc_id with its text
    are one document, so neither removes the other.  Documents with a null
    doc_id have no place in the order: they stay whole and repeat nothing.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                totals, removed, kept = [], [], []
                for text, parts in zip(batch.column(1), batch.column(2)):
                    words = (text.as_py() or "").encode().split()
                    change = np.zeros(len(words) + 1, np.int64)
                    if parts.is_valid:
                        start, n = (parts.values.field(i).to_numpy() for i in (0, 1))
                        np.add.at(change, start, 1)
                        np.add.at(change, start + n - 1 + window, -1)
                    covered = change.cumsum()[:-1] > 0
                    totals.append(len(words))
                    removed.append(int(covered.sum()))
                    kept.append(b" ".join(words[i] for i in np.flatnonzero(~covered)) if removed[-1]
                                else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    parts = find_repeats(docs, window).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "n")).alias("parts"))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(parts, "doc_id", "left").select("doc_id", "text", "parts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages seen before it."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
