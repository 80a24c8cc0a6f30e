"""Byte-pair encoding and decoding of whole texts with a given vocabulary."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space, which separate words.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[^{WHITE}]+")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Different words whose encodings a task keeps; then it starts afresh.
KEPT_WORDS = 150_000
#: Texts that a task takes together, by their total length in bytes.
BLOCK_BYTES = 4_000_000


def byte_glyphs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens and ranked merges of a word-level BPE file of the tokenizers library.

    The file must lower-case, split words as ``PIECE`` does, and mark word ends
    with ``</w>``, as the CLIP vocabulary does.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        codes = self.pairs[:, 0] * self.size + self.pairs[:, 1]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.inner = np.array([ids[g] for g in byte_glyphs()], np.int64)
        self.last = np.array([ids[g + end] for g in byte_glyphs()], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or -1."""
        code = left * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.order[at], -1)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode many different pieces at once; returns all token ids and the count per piece.

    An index maps each mergeable pair to all its positions in all pieces.  Active
    ranks are applied in ascending order, each to all of its positions together.
    A merge changes only the pairs to its left and right, and their positions
    join the lists of the ranks they now have.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), lengths
    token = vocabulary.inner[data]
    token[ends - 1] = vocabulary.last[data[ends - 1]]
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    after[ends - 1] = -1
    before[ends[:-1]] = -1
    before[0] = -1
    where: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def enter(at: np.ndarray) -> list[int]:
        """Put the positions of pairs that can merge on the lists of their ranks."""
        rank = vocabulary.ranks(token[at], token[after[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        if not len(at):
            return []
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        fresh = []
        for r, some in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts)):
            if r not in where:
                fresh.append(r)
            where[r].append(some)
        return fresh

    active = enter(np.flatnonzero(after >= 0))
    heapify(active)
    while active:
        rank = heappop(active)
        left, right, merged = vocabulary.pairs[rank]
        lists = where.pop(rank)
        at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.unique(lists[0])
        at = at[(token[at] == left) & (after[at] >= 0)]
        at = at[token[after[at]] == right]
        if left == right and len(at) > 1:  # of overlapping pairs, every other one from the left
            chained = np.r_[False, after[at[:-1]] == at[1:]]
            run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follow = after[gone]
        token[at], token[gone] = merged, -1
        after[at] = follow
        inside = follow >= 0
        before[follow[inside]] = at[inside]
        previous = before[at]
        for fresh in enter(np.concatenate([previous[previous >= 0], at[inside]])):
            heappush(active, fresh)
    kept = token >= 0
    return token[kept], np.add.reduceat(kept, ends - lengths, dtype=np.int64)


class Encoder:
    """Encodes texts, keeping the tokens of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")")
        self.forget()

    def forget(self) -> None:
        self.index: dict[str | int, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def words(self, text: str) -> np.ndarray:
        """Numbers of the words of ``text`` and of the special tokens in it."""
        keys: list[str | int] = []
        for i, part in enumerate(self.marks.split(text)):
            if i % 2:
                keys.append(self.vocabulary.special[part])
            else:  # each letter is lower-cased by itself, so a final sigma isn't special
                keys += WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return np.fromiter(map(self.index.__getitem__, keys), np.int32, len(keys))

    def learn(self) -> None:
        """Encode the words that were met since the last call."""
        new = list(self.index)[len(self.counts):]
        split = [PIECE.findall(word) if isinstance(word, str) else [word] for word in new]
        pieces = list(dict.fromkeys(p for some in split for p in some if isinstance(p, str)))
        ids, counts = merge_pieces([p.encode() for p in pieces], self.vocabulary)
        number = {p: i for i, p in enumerate(pieces)}
        # Special tokens follow the pieces as if they were pieces of one token.
        marks = [*self.vocabulary.special.values()]
        number |= {mark: len(pieces) + i for i, mark in enumerate(marks)}
        ids, counts = np.r_[ids, marks].astype(np.int32), np.r_[counts, np.ones(len(marks), np.int64)]
        flat = np.fromiter((number[p] for some in split for p in some), np.int64)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        tokens = ragged(ids, counts, flat)
        owner = np.repeat(np.arange(len(split)), sizes)
        self.ids = np.r_[self.ids, tokens]
        self.counts = np.r_[self.counts, np.bincount(owner, counts[flat], len(split)).astype(np.int64)]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.index) > KEPT_WORDS:
            self.forget()
        numbers = [self.words(text) for text in texts]
        self.learn()
        starts = np.cumsum(self.counts) - self.counts
        return [ragged(self.ids, self.counts, words, starts) for words in numbers]


def ragged(values: np.ndarray, counts: np.ndarray, rows: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Values of the given rows, one row after another; row i has counts[i] values."""
    starts = np.cumsum(counts) - counts if starts is None else starts
    n = counts[rows]
    first = np.cumsum(n) - n
    return values[np.repeat(starts[rows] - first, n) + np.arange(n.sum())]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts, at most ``BLOCK_BYTES`` of text at a time or one row."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + BLOCK_BYTES, "right")))
            part = batch.slice(start, stop - start)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]
            start = stop


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text).

    Returns doc_id and ids, an array that is empty for a null, empty or blank
    text, in one row per input row.  With ``decoded`` the text that ``decode``
    makes of the ids comes with them, from the same Python worker.  Other
    columns are ignored.  Special tokens are recognised where their exact
    strings stand.  The vocabulary, whose size is fixed, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for keys, texts in blocks(batches):
            ids = encoder.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = {"doc_id": keys, "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))}
            if decoded:
                columns["decoded"] = pa.array([written(some, shared.value.tokens) for some in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, ids array<int>" + (", decoded string" if decoded else ""))


def written(ids: np.ndarray, tokens: list[str]) -> str:
    return " ".join(map(tokens.__getitem__, ids.tolist()))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded`` to ``encoded`` (doc_id, ids): the tokens, with spaces between them."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [written(ids.values.to_numpy(), shared.value) if ids.is_valid else "" for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(scan, "doc_id long, ids array<int>, decoded string")


def standing_vocabulary() -> Vocabulary:
    """word_bpe_49k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids, and of the decoded text, of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode(docs, standing_vocabulary(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
