"""URL rules, shards and licence notices."""

from __future__ import annotations

import zlib

import duckdb

from railcast.llm import licenses, shards, urls
from tests.llm.rows import by_id, documents


def test_url_verdicts_match_the_sql(spark):
    pages = [None, "", "no scheme", "https://", "http://A.Example.org/es/x", "http://example.org/es", "http://example.org?x=/es/",
             "http://b.example.org/en/12#t", "http://notexample.org/en/1", "http://x.com/de/", "http://x.com/fr/?a", "http://org/",
             "http://com/DE/", "http://x.net/de/", "a://b.org/c://d", "http://x.com/de/", "http://...com/de/"]
    rows = [(i, url) for i, url in enumerate(pages)]
    found = {tuple(r) for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"),
                                          urls.rule_table(spark)).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE pages(page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", rows)
    assert found == set(con.execute(urls.PAGE_VERDICTS_SQL).fetchall())


def test_shards_are_gapless_and_a_new_one_only_takes(spark):
    texts = [None, "", "é"] + [f"text {i}" for i in range(997)]
    rows = shards.assign(documents(spark, texts), shards.even_tree(), shards.Shard("new", "new", 24)).collect()
    assert len(rows) == 1000
    slots: dict[int, list[int]] = {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 24)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert 10 < sum(r["grown_shard"] == 24 for r in rows) < 90


def test_heavier_shards_get_more(spark):
    tree = [shards.Shard("a", "a", 0, 3.0), shards.Shard("b", "b", 1, 1.0)]
    placed = shards.place(spark.range(4000), "id", tree, "shard").where("shard = 0").count()
    assert 2850 < placed < 3150


def test_licence_notices_are_found_with_small_changes(spark):
    filler = " ".join(f"w{i}" for i in range(200))
    long = dict(enumerate(text for _, text in licenses.NOTICES))[7].split()
    long[2] = "usage"
    texts = [f"{filler}\nLICENSED under the Apache License -- version 2.0 {filler}", " ".join(long), None, "", filler,
             "released under the terms", "Licensed under CC BY 4.0."]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_notices(
        documents(spark, texts), licenses.notice_table(spark)).collect()}
    assert found == {(0, "Apache-2.0"), (1, "BSD-3-Clause"), (6, "CC-BY-4.0")}


def test_notices_of_few_words_are_found(spark):
    texts = ["one two. ALL rights\nreserved, all rights reserved", "All rights reserved.", "all rights are reserved", "free"]
    known = [("None", "All rights reserved."), ("Free", "Free")]
    found = {(r["doc_id"], r["license"], r["word"], r["containment"]) for r in licenses.find_notices(
        documents(spark, texts), licenses.notice_table(spark, known)).collect()}
    assert found == {(0, "None", 2, 1.0), (1, "None", 0, 1.0), (3, "Free", 0, 1.0)}
    found = licenses.find_notices(documents(spark, texts), licenses.notice_table(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(0, "All-Rights-Reserved"), (1, "All-Rights-Reserved")]
