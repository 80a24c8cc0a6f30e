"""Packing and alignment against plain loops over whole texts."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from railcast.llm import alignment, packing
from tests.llm.rows import by_id, documents

#: Texts with special strings, odd white space, split characters and a character that pieces can't spell.
TEXTS = ["a b c", None, "", " ", "two  spaces\n\tand more ", "é日🙂 Σας don't", "x<|endoftext|>y <s> <0x41>",
         "a▁b", "\x1c\x85\xa0 é", "same words here", "same words here", "word " * 9000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def whole_ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for t in TEXTS]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_pieces_hold_every_token_once(spark, whole_ids, capacity):
    docs = documents(spark, TEXTS).repartition(2)
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), capacity).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.doc_tokens == len(whole_ids[p.doc_id])
        found[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, ids in enumerate(whole_ids):
        assert [i for _, some in sorted(found[doc]) for i in some] == ids
    lengths = Counter()
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *accumulate(n for _, n in parts)][:-1]
        lengths[sum(n for _, n in parts)] += 1
    assert max(lengths) <= capacity and all(n & (n - 1) == 0 for n in lengths)


def test_words_keep_their_tokens_when_rare_ones_are_dropped(monkeypatch, whole_ids):
    monkeypatch.setattr(packing, "KEPT_WORDS", 4)
    with open(vocabulary("word_bpe_49k.json"), "rb") as file:
        encoder = packing.WordTokens(file.read())
    for _ in range(2):
        found = [encoder.encode([text or ""])[0].tolist() for text in TEXTS]
        assert [[*ids, packing.END_ID] for ids in found] == whole_ids
        assert [ids.tolist() for ids in encoder.encode([t or "" for t in TEXTS])] == found


def test_differencing_gives_near_equal_parts():
    sizes = [(i * 7919) % 2047 + 1 for i in range(400)]
    parts = packing.difference(sizes, 20)
    assert sorted(i for part in parts for i in part) == list(range(400))
    sums = [sum(sizes[i] for i in part) for part in parts]
    assert max(sums) - min(sums) <= 0.01 * sum(sums) / 20


def test_nothing_to_pack_or_align(spark):
    none = documents(spark, ["x"]).where("false")
    assert packing.pack(none, vocabulary("word_bpe_49k.json")).count() == 0
    aligned = alignment.align(none, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    assert alignment.rate_links(aligned).count() == 0


def overlaps(ends_a: list[int], ends_b: list[int], a: list[int], b: list[int]):
    starts_a, starts_b = [0, *ends_a[:-1]], [0, *ends_b[:-1]]
    return [(x, y) for x, s, e in zip(a, starts_a, ends_a)
            for y in b[bisect_right(ends_b, s):bisect_left(starts_b, e)]]


def test_alignment_equals_a_search_over_whole_texts(spark):
    a_tokens = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    spans = alignment.TokenSpans(*(open(vocabulary(n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    wanted, links = [], []
    for text in TEXTS:
        a, b = (a_tokens.encode(" " + text).ids, b_tokens.encode(text)) if text else ([], [])
        if any(b"".join(map(known.__getitem__, ids)) != f" {text}".encode()
               for ids, known in ((a, spans.a_bytes), (b, spans.b_bytes))):
            a, b = [], []
        ends_a, ends_b = (list(accumulate(len(known[i]) for i in ids)) for ids, known in ((a, spans.a_bytes), (b, spans.b_bytes)))
        groups, last = [], (0, 0)
        for end in sorted({*ends_a} & {*ends_b}):
            now = bisect_right(ends_a, end), bisect_right(ends_b, end)
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), last, now)))
            last = now
        links.append(overlaps(ends_a, ends_b, a, b))
        wanted.append((len(a), len(b), len(groups), len(links[-1]), ";".join(groups)))
    total = Counter(pair for some in links for pair in some)
    most = {}
    for (_, y), n in total.items():
        most[y] = max(most.get(y, 0), n)
    docs = documents(spark, TEXTS).repartition(3)
    aligned = alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    rows = by_id(alignment.rate_links(aligned))
    assert len(rows) == len(TEXTS) and wanted[7][0] == 0 < wanted[6][0]
    for doc, row in rows.items():
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == wanted[doc]
        assert row.count_sum == sum(total[pair] for pair in links[doc])
        assert row.n_best == sum(total[pair] == most[pair[1]] for pair in links[doc])
