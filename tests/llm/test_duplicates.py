"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from railcast.llm import passages, simhash
from railcast.llm.components import connected_components
from tests.llm.rows import by_id, documents


def components(values: list[int], most: int = 3) -> list[int]:
    """Index of the first value that each value is connected with."""
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= most and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded, most", [(0, 3), (64, 3), (0, 2), (0, 1), (0, 0)])
def test_fingerprint_links_match_brute_force(spark, monkeypatch, crowded, most):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(12)})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "print long"), most)
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    expected = components(values, most)
    groups = {}
    for value, root in zip(signed, expected):
        groups.setdefault(root, set()).add(roots.get(value, value))
    assert all(len(found) == 1 for found in groups.values())
    assert len({next(iter(found)) for found in groups.values()}) == len(groups)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(4000))
    texts = [None, "", " \n", "One two", "one TWO", long, long + " more", "alone in the dark", "One two"]
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == components(prints)
    kept = simhash.keep_first(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "words", "row"]
    assert {r["doc_id"] for r in kept.collect()} == set(components(prints))


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).collect() == []


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    stock = [[rng.choice("abcdefgh") for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randrange(1, 5)) for w in rng.choice(stock)) for _ in range(60)]
    texts += [None, "", "x " * 300, "x\ty" * 30, texts[0]]
    expected, seen = [], set()
    for text in texts:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                covered[i:i + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, c in zip(words, covered) if not c).decode()
        expected.append((len(words), sum(covered), sha256(kept.encode()).hexdigest()))
    found = by_id(passages.remove_repeats(documents(spark, texts).repartition(5)))
    assert [(r["n_words"], r["n_removed"], sha256(r["kept"].encode()).hexdigest())
            for r in (found[i] for i in range(len(texts)))] == expected


def test_equal_rows_are_one_document(spark):
    text = " ".join(map(str, range(50)))
    twice = documents(spark, [text]).union(documents(spark, [text]))
    assert [r["n_removed"] for r in passages.remove_repeats(twice).collect()] == [0, 0]
