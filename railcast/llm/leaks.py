"""Benchmark passages inside documents, found by pigeonhole pieces and edit distance."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+")
#: Benchmark items that are broadcast at a time.  Larger benchmarks take more passes.
BLOCK_ITEMS = 20_000
#: Slots of the table that rules out most positions before the exact lookup.
SLOTS = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some part of ``text``, and where that part ends.

    Myers' bit-parallel algorithm: the columns of the distance table are held as
    the bits of two integers, one for steps up and one for steps down.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        masks[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        best = min(best, (edits, end))
    return best


@dataclass
class Items:
    """Benchmark items cut into pieces, of which a near copy keeps at least one whole."""

    rate: float
    words: dict[str, int] = field(default_factory=dict)
    items: list[tuple[int, list[int], int]] = field(default_factory=list)

    def add(self, item_id: int, text: str | None) -> None:
        tokens = [self.words.setdefault(t, len(self.words) + 1) for t in _tokens(text)]
        if tokens:
            self.items.append((item_id, tokens, int(self.rate * len(tokens))))

    def index(self) -> Items:
        """Hash the pieces.  An item with a budget of k edits has k + 1 pieces."""
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, tokens, budget) in enumerate(self.items):
            size = len(tokens) // (budget + 1)
            for at in range(0, size * (budget + 1), size):
                key = int(_runs(np.array(tokens[at:at + size], np.uint64), size)[0])
                pieces[size][key].append((number, at))
        self.pieces = {size: dict(found) for size, found in pieces.items()}
        self.slots = {}
        for size, found in self.pieces.items():
            self.slots[size] = np.zeros(SLOTS, bool)
            self.slots[size][_slot(np.fromiter(found, np.uint64, len(found)))] = True
        return self

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, edits, end word, words of the item) of each item in ``text``."""
        words = _tokens(text)
        tokens = np.fromiter(map(self.words.get, words, (0,) * len(words)), np.uint64, len(words))
        near: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for size, found in self.pieces.items():
            if len(tokens) < size:
                continue
            keys = _runs(tokens, size)
            for at in np.flatnonzero(self.slots[size][_slot(keys)]).tolist():
                for number, offset in found.get(int(keys[at]), ()):
                    _, item, budget = self.items[number]
                    near[number].append((max(0, at - offset - budget), at - offset + len(item) + budget))
        result = []
        for number, spans in near.items():
            item_id, item, budget = self.items[number]
            best = (budget + 1, 0)
            for start, end in _joined(sorted(spans)):
                edits, stop = best_match(item, tokens[start:end].tolist())
                best = min(best, (edits, start + stop))
            if best[0] <= budget:
                result.append((item_id, best[0], best[1], len(item)))
        return result


def _runs(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive tokens."""
    n = len(tokens) - size + 1
    return reduce(lambda key, i: (key ^ tokens[i:i + n]) * FACTOR, range(size), np.zeros(n, np.uint64))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(44)).astype(np.int64)


def _joined(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Sorted spans with the overlapping ones made one."""
    start, end = spans[0]
    for a, b in spans[1:]:
        if a > end:
            yield start, end
            start = a
        end = max(end, b)
    yield start, end


def _item_blocks(benchmark: DataFrame, rate: float) -> Iterator[Broadcast[Items]]:
    """The benchmark as broadcasts of about ``BLOCK_ITEMS`` items at most."""
    known = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "text is not null").distinct()
    blocks = -(-known.count() // BLOCK_ITEMS)
    for block in range(blocks):
        items = Items(rate)
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        for row in known.where(mine).sort("item_id", "text").toLocalIterator():
            items.add(row["item_id"], row["text"])
        yield benchmark.sparkSession.sparkContext.broadcast(items.index())


LEAKS = "doc_id long, item_id long, edits int, end_word int, item_words int"


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2) -> DataFrame:
    """Find benchmark items that stand in documents, whole and with few changes.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Texts are
    compared word by word, without case and punctuation.  An item leaks if at
    most ``rate`` of its words must be inserted, deleted or replaced to find it
    in the document.  Such a copy keeps one of budget + 1 pieces unchanged, so
    exact hits of the pieces lose no copy, and the distance is verified around
    each hit.

    Returns one row per document row and leaked item: doc_id, item_id, edits,
    end_word (counted from 1) and item_words.  Null and empty texts leak
    nothing, on either side.  Equal benchmark rows count once.  The benchmark is
    broadcast in blocks of bounded size, with one pass over the documents each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(items: Broadcast[Items]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, *match) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for match in items.value.matches(text.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "item_id", "edits", "end_word", "item_words"])
        return docs.mapInArrow(scan, LEAKS)

    found = [search(items) for items in _item_blocks(benchmark, rate)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2) -> DataFrame:
    """The rows of ``docs``, with all columns, in which ``find_leaks`` finds nothing.

    Rows are dropped where they are read, so no text is shuffled.
    """
    at = docs.columns.index("text")

    def clean(docs: DataFrame, items: Broadcast[Items]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not items.value.matches(t.as_py()) for t in batch.column(at)], pa.bool_()))
        return docs.mapInArrow(scan, docs.schema)

    return reduce(clean, _item_blocks(benchmark, rate), docs)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
