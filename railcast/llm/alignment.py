"""Alignment of the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.llm.bpe import blocks, byte_glyphs, ragged
from railcast.llm.library_tokens import Numbers, read_shared
from railcast.operators.stages import materialize

#: Break before a single space between two characters that aren't white space.
#: No token of either tokenizer reaches across it.
BREAK = re.compile(r"(?<=\S)(?= \S)")
#: A pair of ids is one number: the first id times this, plus the second.
SPAN = 1 << 20
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
          "links array<int>, times array<int>, pairs array<long>, totals array<long>")


class TokenSpans:
    """Where the tokens of both tokenizers end, in bytes, for many words at a time."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        byte = {glyph: b for b, glyph in enumerate(byte_glyphs())}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.a_size = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_size = np.fromiter(map(len, self.b_bytes), np.int64)

    def of_a(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, their number per word, and their ends in each word.

        Offsets in characters give the ends of tokens that end with a character.
        A token that ends inside one has the same offset as the next token; its
        end follows from its bytes.
        """
        found = self.a.encode_batch(words, add_special_tokens=False)
        counts = np.fromiter((len(e.ids) for e in found), np.int64, len(found))
        ids = np.array([i for e in found for i in e.ids], np.int64)
        ends = np.array([end for e in found for _, end in e.offsets], np.int64)
        wide = np.fromiter((not word.isascii() for word in words), bool, len(words))
        exact = _ends(self.a_size[ids], counts)
        return ids, counts, np.where(np.repeat(wide, counts), exact, ends)

    def of_b(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for the pieces, whose spans are in bytes.

        The pieces for single bytes of a character have no text but for the
        last; their ends, too, follow from their bytes.
        """
        found = [proto.pieces for proto in self.b.encode([word[1:] for word in words], return_type="proto", num_threads=1)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.array([p.id for pieces in found for p in pieces], np.int64)
        ends = np.array([p.end for pieces in found for p in pieces], np.int64) + 1  # for the space before each word
        single = self.b_size[ids] == 1
        return ids, counts, np.where(single, _ends(self.b_size[ids], counts), ends)

    def spelt(self, words: list[str], ids: np.ndarray, counts: np.ndarray, ends: np.ndarray, known: list[bytes]) -> np.ndarray:
        """For each word, whether its tokens' bytes are the word's, and the ends theirs."""
        stops = np.cumsum(counts)
        last = np.zeros(len(words), np.int64)
        last[counts > 0] = ends[stops[counts > 0] - 1]
        texts = [word.encode() for word in words]
        right = last == np.fromiter(map(len, texts), np.int64, len(texts))
        tokens = list(map(known.__getitem__, ids.tolist()))
        if right.all() and b"".join(tokens) == b"".join(texts):
            return right
        for i, (text, start, stop) in enumerate(zip(texts, (stops - counts).tolist(), stops.tolist())):
            right[i] &= b"".join(tokens[start:stop]) == text
        return right


def _ends(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Running sum of ``sizes`` within each word."""
    total = np.cumsum(sizes)
    before = np.r_[0, total][np.cumsum(counts) - counts]
    return total - np.repeat(before, counts)


class Aligner:
    """Aligns words, each once, and adds up what they give for texts."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.spans, self.numbers = TokenSpans(byte_level, pieces), Numbers()
        self.facts = np.zeros((0, 4), np.int64)  # tokens of a and b, groups, links
        self.right = np.zeros(0, bool)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words that weren't met before."""
        a, n_a, a_ends = self.spans.of_a(words)
        b, n_b, b_ends = self.spans.of_b(words)
        right = (self.spans.spelt(words, a, n_a, a_ends, self.spans.a_bytes)
                 & self.spans.spelt(words, b, n_b, b_ends, self.spans.b_bytes))
        keep_a, keep_b = np.repeat(right, n_a), np.repeat(right, n_b)
        a, a_ends, b, b_ends = a[keep_a], a_ends[keep_a], b[keep_b], b_ends[keep_b]
        n_a, n_b = n_a * right, n_b * right
        # One line of bytes through all words, so that every end is found by one search.
        size = np.zeros(len(words), np.int64)
        size[n_a > 0] = a_ends[np.cumsum(n_a)[n_a > 0] - 1]
        base = np.cumsum(size) - size
        a_ends, b_ends = a_ends + np.repeat(base, n_a), b_ends + np.repeat(base, n_b)
        a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
        first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
        met = last - first  # tokens of b that each token of a overlaps
        other = np.arange(met.sum()) + np.repeat(first - (np.cumsum(met) - met), met)
        links = np.repeat(a, met) * SPAN + b[other]
        cut_a, cut_b = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        owner = np.repeat(np.arange(len(words)), n_a)
        n_groups = np.bincount(owner, cut_a, len(words)).astype(np.int64)
        n_links = np.bincount(owner, met, len(words)).astype(np.int64)
        written = [f"{x}|{y}" for x, y in zip(_joined(a, cut_a), _joined(b, cut_b))]
        start = 0
        for n in n_groups.tolist():
            self.groups.append(";".join(written[start:start + n]))
            start += n
        self.facts = np.r_[self.facts, np.stack([n_a, n_b, n_groups, n_links], 1)]
        self.right, self.links = np.r_[self.right, right], np.r_[self.links, links]

    def align(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """For each text, its counts, groups and links; nothing if its bytes aren't the tokens'."""
        kept = self.numbers.drop_rare()
        if kept is not None:
            self.links = ragged(self.links, self.facts[:, 3], kept)
            self.facts, self.right = self.facts[kept], self.right[kept]
            self.groups = [self.groups[i] for i in kept.tolist()]
        words, fresh = self.numbers.of([BREAK.split(" " + text) if text else [] for text in texts])
        for start in range(0, len(fresh), 20_000):
            self.learn(fresh[start:start + 20_000])
        starts = np.cumsum(self.facts[:, 3]) - self.facts[:, 3]
        for some in words:
            if not len(some) or not self.right[some].all():
                yield np.zeros(4, np.int64), "", self.links[:0]
            else:
                yield (self.facts[some].sum(0), ";".join(map(self.groups.__getitem__, some.tolist())),
                       ragged(self.links, self.facts[:, 3], some, starts))


def _joined(ids: np.ndarray, last: np.ndarray) -> list[str]:
    """Ids as text: a comma between those of a group, whose end ``last`` marks."""
    marks = np.where(last, ";", ",").tolist()
    return "".join([f"{i}{mark}" for i, mark in zip(ids.tolist(), marks)]).split(";")[:-1]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks go on using."""
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (a) with those of a sentencepiece model (b).

    ``docs`` needs doc_id and text; other columns are ignored.  ``byte_level``
    is a file of the tokenizers library and ``pieces`` a model that puts a space
    before each text, as is done here for a.  Returns one row per input row:
    doc_id, the numbers of tokens, groups and links, and groups: the ids of a
    and b between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``.  A
    link is a token of a and one of b with a byte in common.  Texts that are
    null or empty, or that the tokens don't spell, have no tokens.

    The other columns are for ``rate_links``: each row's different links and how
    often they occur, as places in the list that the first row of a ``block``
    holds, with the block's totals.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((read_shared(byte_level), read_shared(pieces)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        block = count(TaskContext.get().partitionId() << 33)
        names = [field.split(" ")[0] for field in SCHEMA.split(", ")]
        for keys, texts in blocks(batches):
            facts, groups, links = zip(*aligner.align(texts))
            sizes = np.fromiter(map(len, links), np.int64, len(links))
            # Links of each row, then of the whole block, without repeats.
            pairs, place = np.unique(np.concatenate(links), return_inverse=True)
            row = np.repeat(np.arange(len(links)), sizes)
            found, times = np.unique(row * max(len(pairs), 1) + place, return_counts=True)
            row, place = np.divmod(found, max(len(pairs), 1))
            ends = np.searchsorted(row, np.arange(len(links) + 1)).astype(np.int32)
            totals = np.bincount(place, times, len(pairs)).astype(np.int64)
            only_first = lambda values: pa.array([values, *[None] * (len(links) - 1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(column) for column in np.stack(facts, 1)), pa.array(groups, pa.string()),
                 pa.array([next(block)] * len(links), pa.int64()),
                 pa.ListArray.from_arrays(ends, place.astype(np.int32)),
                 pa.ListArray.from_arrays(ends, times.astype(np.int32)), only_first(pairs), only_first(totals)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (a, b) is linked in the whole corpus, and whether no other a is linked to b more often."""
    pairs = aligned.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "totals")))
    total = materialize(pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("totals").alias("total")))
    b = F.col("pair") % SPAN
    most = Window.partitionBy("b")  # at most as many rows as a has ids
    return total.withColumn("b", b).select(
        "pair", F.floor(F.col("pair") / SPAN).alias("a"), "b", "total",
        (F.col("total") == F.max("total").over(most)).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace what ``align`` gives for this by n_best and count_sum.

    n_best is the number of links whose pair is the most frequent one of its b
    in the whole corpus, and count_sum the sum of the pairs' frequencies over
    all links.  ``aligned`` is read more than once and should be a written table.
    Only a block's different pairs are joined with their frequencies.
    """
    counts = materialize(count_links(aligned))
    wanted = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    rated = wanted.join(counts.select("pair", "total", "best"), "pair").select(
        F.col("block").alias("owner"), "place", "total", "best")
    kept = [c for c in aligned.columns if c not in ("block", "links", "times", "pairs", "totals")]
    rows = aligned.select("block", *kept, "links", "times")

    def add(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["place"].to_numpy())
        total, best = known["total"].to_numpy()[order], known["best"].to_numpy(zero_copy_only=False)[order]
        places, times = texts["links"].combine_chunks(), texts["times"].combine_chunks()
        sizes = np.diff(places.offsets.to_numpy())
        owner = np.repeat(np.arange(len(texts)), sizes)
        place, n = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = np.zeros((2, len(texts)), np.int64)
        np.add.at(sums[0], owner, n * best[place])
        np.add.at(sums[1], owner, n * total[place])
        return pa.table([*(texts[c] for c in kept), *sums], [*kept, "n_best", "count_sum"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.select(*kept).dtypes)
    return rows.groupBy("block").cogroup(rated.groupBy("owner")).applyInArrow(
        add, f"{kinds}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align(spark.read.parquet(f"{folder}/documents.parquet"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    written = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rate_links(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
