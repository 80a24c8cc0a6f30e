"""Token ids, benchmark leaks, quality, toxicity and personal data."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from railcast.llm import bpe, leaks, privacy, quality, toxicity
from tests.llm.rows import by_id, documents


def test_tokens_equal_those_of_the_library(spark):
    texts = ["Hello  World's <|endoftext|> it's 123 été\xa0x İSTANBUL ﬁ", "<|startoftext|>a<|ENDOFTEXT|>", None, "", " \n",
             "a\x00b\x1cc\x85d\ufeff", "ΑΣ Σ", "漢字123abc 👍🏽!!?##", "a" * 999 + " aaaa", "e\u0301 x"]
    rng = random.Random(1)
    texts += ["".join(rng.choice("thneraio '.") for _ in range(200)) for _ in range(100)]
    vocabulary = bpe.standing_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    together = bpe.encode(documents(spark, texts), vocabulary, decoded=True)
    found = by_id(bpe.decode(together.drop("decoded"), vocabulary))
    assert found == by_id(together)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_the_last_stage_gives_ids_and_decoded_texts(spark):
    row = corpus_pipeline.tokenize(spark, documents(spark, ["hello world"]), "").first()
    assert row.asDict().keys() == {"doc_id", "ids", "decoded"}
    assert row["decoded"] == "hello</w> world</w>" and len(row["ids"]) == 2


def test_edit_distance_matches_the_table():
    rng = random.Random(3)
    for _ in range(300):
        pattern, text = ([rng.randrange(4) for _ in range(rng.randrange(low, 80))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert leaks.best_match(pattern, text) == min((edits, end) for end, edits in enumerate(row))


@pytest.mark.parametrize("block", [1, 20_000])
def test_changed_benchmark_items_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(leaks, "BLOCK_ITEMS", block)
    item = [f"w{i}" for i in range(40)]
    near, far = item.copy(), item.copy()
    near[3], near[17], near[30] = "A", "B", "C"
    del near[9]
    far[::3] = ["z"] * 14
    texts = ["so " + " ".join(item).upper() + ".", "x y " + " ".join(near) + " z", " ".join(far), None, "", "clean words"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 7, 0), (1, 7, 4)}
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}
    assert leaks.find_leaks(docs, benchmark.limit(0)).collect() == []


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    line = prose(rng, 12)
    texts = [None, "", prose(rng, 40), f"{line}\n{line}\n\n \n{line} #$ x", "a b " * 30, "ab\x0bcd\x1cef", prose(rng, 3000)]
    found = by_id(quality.measure(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if i < 6 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)]


def test_rules_are_learnt_and_applied(spark):
    rng = random.Random(6)
    good = [prose(rng, 40) for _ in range(60)]
    bad = [prose(rng, 40).replace(" ", " ## ") for _ in range(40)]  # made-up junk
    docs = documents(spark, good + bad + ["short"])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 100)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert quality.keep_good(docs, labels.limit(0)).count() == 100
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_rules_find_few_bad_texts_among_many_good_ones(spark):
    rng = random.Random(7)
    good = [prose(rng, 40) for _ in range(1000)]
    bad = [prose(rng, 40).replace(" ", "# ") for _ in range(15)]  # made-up junk
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(1015)], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} == set(range(1000))


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(8)

    def text(toxic: bool) -> str:  # the insult "zorkel" is made up for the test
        words = prose(rng, 30).split()
        for word in ("idiot", "zorkelei", "zorkelum")[:3 * toxic]:
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    toxic = [rng.random() < 0.3 for _ in range(400)]
    docs = documents(spark, [text(t) for t in toxic] + [None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, toxic int")
    scores = by_id(toxicity.score_documents(docs, labels))
    right = sum((scores[i]["score"] >= 0.7) == toxic[i] for i in range(300, 400))
    assert right >= 95 and scores[400]["score"] < 0.5 and scores[401]["score"] < 0.5
    assert {r["score"] for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


def test_private_data_is_found_and_replaced(spark):
    # All addresses and numbers are made up for the test.
    texts = ["Mail a.b+c@x-y.example.org, or d@e.f_g@h.ij now", "ip 10.0.0.255 not 10.0.0.256 nor 1.2.3", None, "",
             "card 4111 1111 1111 1111, bad 4111 1111 1111 1112", "é call +44 (0)20-7946 0000 or +1 2", "1" * 5000, "clean text"]
    found = by_id(privacy.find_private(documents(spark, texts)))
    values = [[(privacy.KINDS[s["kind"]], s["value"], texts[i][s["start"]:s["end"]]) for s in found[i]["spans"]]
              for i in range(len(texts))]
    assert [[v[:2] for v in some] for some in values] == [
        [("email", "a.b+c@x-y.example.org"), ("email", "d@e.f"), ("email", "_g@h.ij")],
        [("ip", "10.0.0.255")], [], [], [("card", "4111 1111 1111 1111")], [("phone", "+44 (0)20-7946 0000")], [], []]
    assert all(value == there for some in values for _, value, there in some)
    clean = privacy.redact(documents(spark, texts))
    assert clean.columns == ["doc_id", "text", "words", "row"]
    assert by_id(clean)[5]["text"] == "é call [PHONE] or +1 2" and by_id(clean)[2]["text"] is None


def test_terms_that_give_an_address_away_are_personal(spark):
    # The name and the address are made up for the test.
    texts = [f"write to Quillon at q@example.org about {w}" for w in ("tea", "rain", "maps", "salt", "ink", "wax")]
    texts += ["write to someone about the weather at noon"] * 60
    found = by_id(privacy.find_private(documents(spark, texts)))
    assert [s["value"] for s in found[0]["spans"]] == ["Quillon", "q@example.org"]
    assert found[10]["spans"] == []


def test_telling_terms_are_personal_in_every_text(spark):
    # The names and addresses are made up for the test.
    far = "and then nothing of note was said for a long while " * 4
    texts = [f"Quillon {far} {w} q@example.org then {w} {far} quillon" for w in ("tea", "rain", "maps", "salt", "ink", "wax")]
    texts += ["Quillon was here", "ask Marrowby or marrowby.7@example.org about lunch"] + [f"{far} said"] * 200
    found = by_id(privacy.find_private(documents(spark, texts)))
    assert [s["value"] for s in found[0]["spans"]] == ["Quillon", "q@example.org", "quillon"]
    assert [s["value"] for s in found[6]["spans"]] == ["Quillon"]
    assert [s["value"] for s in found[7]["spans"]] == ["Marrowby", "marrowby.7@example.org"]
    assert by_id(privacy.redact(documents(spark, texts)))[6]["text"] == "[TERM] was here"
    assert found[8]["spans"] == []
