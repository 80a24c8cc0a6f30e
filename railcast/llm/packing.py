"""Packing of documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.bpe import blocks, ragged
from railcast.llm.library_tokens import Numbers, read_shared

#: Token that ends every document.
END_ID = 1
CAPACITY = 2048
#: Windows that are filled together.
POOL_WINDOWS = 64
#: Different words whose tokens a Python worker keeps, which takes about 200 MB.
KEPT_WORDS = 1_000_000
#: Special token between words that are encoded together; no word holds it.
BREAK = "\n"
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of document number ``doc``."""

    doc: int
    start: int
    length: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, at), Piece(self.doc, self.start + at, self.length - at)


def difference(sizes: list[int], parts: int) -> list[list[int]]:
    """Partition items into ``parts`` lists of item numbers with nearly equal sums.

    Every item begins as a partial partition whose other parts are empty.  The
    two partial partitions with the largest spread are merged, the largest part
    of one with the smallest of the other, until one is left.  What all parts
    have in common is taken off, since only differences matter.
    """
    if parts == 1:
        return [list(range(len(sizes)))]
    order = count()
    # A partial partition lists its non-empty parts from the largest: (sum, tree of items).
    heap = [(-size, next(order), [(size, i)]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        left, right = heappop(heap)[2], heappop(heap)[2]
        alone = parts - len(right)  # parts of ``left`` that meet an empty one
        merged = left[:alone]
        merged += [(a + b, (x, y)) for (a, x), (b, y) in zip(left[alone:], reversed(right))]
        merged += right[:len(right) - max(len(left) - alone, 0)]
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0] if len(merged) == parts else 0
        if least:
            merged = [(size - least, items) for size, items in merged]
        heappush(heap, (-merged[0][0], next(order), merged))
    return [_leaves(items) for _, items in heap[0][2]]


def _leaves(tree: int | tuple) -> list[int]:
    found, open_ = [], [tree]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple):
            open_ += node
        else:
            found.append(node)
    return found


def _cut(window: list[Piece], capacity: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``capacity`` tokens of ``window``, and the rest."""
    for i, piece in enumerate(window):
        if piece.length >= capacity:
            head, tail = piece.cut(capacity)
            return [*window[:i], head], [*([tail] if tail.length else []), *window[i + 1:]]
        capacity -= piece.length
    return window, []


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly ``capacity`` tokens, and pieces that don't fill another one.

    The pieces are dealt to as many near-equal windows as they can fill.  A
    window that exceeds the capacity is closed where it is full.  Its excess and
    the windows that fell short are dealt again, to further windows.
    """
    done: list[list[Piece]] = []
    while (total := sum(p.length for p in pieces)) >= capacity:
        dealt = difference([p.length for p in pieces], total // capacity)
        again: list[Piece] = []
        for numbers in dealt:
            # Long pieces first, so that what is cut off is of a short one.
            window = sorted((pieces[i] for i in numbers), key=lambda p: -p.length)
            if sum(p.length for p in window) < capacity:
                again += window
            else:
                window, excess = _cut(window, capacity)
                done.append(window)
                again += excess
        pieces = again
    return done, pieces


def finish(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows whose lengths are different powers of two, which need no padding."""
    done = []
    while pieces:
        total = sum(p.length for p in pieces)
        window, pieces = _cut(pieces, 1 << (total.bit_length() - 1))
        done.append(window)
    return done


class WordTokens:
    """Encodes texts with a tokenizer that drops white space."""

    def __init__(self, spec: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(spec.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens([AddedToken(BREAK, normalized=False)])
        self.end = self.tokenizer.token_to_id(BREAK)
        self.numbers = Numbers(KEPT_WORDS)
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words that weren't known, many of them as one text."""
        found = [np.array(self.tokenizer.encode_batch_fast(
            [BREAK.join([*words[start:start + 100_000], ""])], add_special_tokens=False)[0].ids, np.uint32)
            for start in range(0, len(words), 100_000)]
        if found:
            ids = np.concatenate(found)
            ends = np.flatnonzero(ids == self.end)
            self.counts = np.r_[self.counts, np.diff(ends, prepend=-1) - 1]
            self.ids = np.r_[self.ids, ids[ids != self.end]]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text; each different word of them is looked up once."""
        kept = self.numbers.drop_rare()
        if kept is not None:
            self.ids, self.counts = ragged(self.ids, self.counts, kept), self.counts[kept]
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        (different,), fresh = self.numbers.of([coded.dictionary.to_numpy(zero_copy_only=False).tolist()])
        self.learn(fresh)
        words = different[coded.indices.to_numpy()]
        before = np.r_[0, np.cumsum(self.counts[words])][split.offsets.to_numpy()]
        return np.split(ragged(self.ids, self.counts, words), before[1:-1])


@lru_cache(maxsize=1)
def _word_tokens(spec: bytes) -> WordTokens:
    """The encoder of this Python worker, which later tasks go on using."""
    return WordTokens(spec)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every whole text of ``docs`` (doc_id, text) into pieces of full training sequences.

    ``tokenizer`` is a file of the tokenizers library whose tokenizer drops white
    space.  A document's tokens end with ``END_ID``; null and empty texts have
    only that one, and repeated rows are packed each by itself.  Other columns
    are ignored.  Returns one row per piece: doc_id, start and length in the
    document's tokens, ids (unsigned 32-bit little-endian numbers), doc_tokens,
    sequence_id and the piece's offset in that sequence.

    Sequences hold ``capacity`` tokens.  The last few of a task are shorter,
    with lengths that are powers of two.  Each task packs the texts it reads, a
    pool of ``POOL_WINDOWS`` windows at a time, so no text is shuffled; which
    documents share a sequence therefore depends on how the rows are partitioned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_shared(tokenizer))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokens(shared.value)
        sequence = count(TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[int, np.ndarray]] = {}
        pool: list[Piece] = []
        waiting, number = 0, count()

        def written(windows: list[list[Piece]]) -> pa.RecordBatch:
            rows = []
            for window in windows:
                name, offset = next(sequence), 0
                for doc, start, length in window:
                    key, ids = held[doc]
                    rows.append((key, start, length, ids[start:start + length].tobytes(), len(ids), name, offset))
                    offset += length
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for keys, texts in blocks(batches):
            for key, ids in zip(keys.to_pylist(), encoder.encode(texts)):
                doc, ids = next(number), np.append(ids, np.uint32(END_ID)).astype("<u4")
                held[doc] = key, ids
                whole = len(ids) // capacity * capacity
                full = [[Piece(doc, start, capacity)] for start in range(0, whole, capacity)]
                if full:
                    yield written(full)
                if whole < len(ids):
                    pool.append(Piece(doc, whole, len(ids) - whole))
                    waiting += len(ids) - whole
                if waiting >= POOL_WINDOWS * capacity:
                    done, pool = fill(pool, capacity)
                    yield written(done)
                    waiting = sum(p.length for p in pool)
                    held = {p.doc: held[p.doc] for p in pool}
        done, pool = fill(pool, capacity)
        yield written(done + finish(pool))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCHEMA)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
