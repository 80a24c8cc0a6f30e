"""Single texts that hold very many addresses or licence notices."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from railcast.llm import licenses, privacy
from railcast.llm.words import running


def test_running_totals(spark):
    values = [(i * 37) % 101 for i in range(1000)]
    for some in ([], [5], values):
        row = spark.range(1).select(
            running(F.lit(some).cast("array<int>"), lambda a, b: a + b).alias("sum"),
            running(F.lit(some).cast("array<int>"), F.greatest).alias("max")).first()
        assert row["sum"] == [0, *accumulate(some)][:-1]
        assert row["max"] == [0, *accumulate(some, max)][:-1]


def test_a_text_with_very_many_addresses(spark):
    # Addresses that are made up for the test.
    addresses = F.transform(F.sequence(F.lit(10_000), F.lit(39_999)), lambda i: F.concat(F.lit("é user"), i.cast("string"), F.lit("@mail.example ")))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(addresses, "").alias("text"))
    found = privacy.find_private(docs).select(
        F.size("spans").alias("n"), F.element_at("spans", -1)["start"].alias("last")).first()
    assert (found.n, found["last"]) == (30_000, 29_999 * 25 + 2)
    assert privacy.redact(docs).first()["text"] == "é [EMAIL] " * 30_000


def test_a_text_with_very_many_notices(spark):
    notices = " ".join(text for _, text in licenses.NOTICES) + " "
    docs = spark.range(1, 3).select(F.col("id").alias("doc_id"), F.expr(f"repeat('{notices}', int(if(id = 1, 1, 60)))").alias("text"))
    found = licenses.find_notices(docs, licenses.notice_table(spark)).collect()
    places = {i: {(r.notice_id, r.word, r.containment) for r in found if r.doc_id == i} for i in (1, 2)}
    assert len(places[1]) == len(licenses.NOTICES) and places[1] == places[2]
