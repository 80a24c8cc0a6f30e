"""Licence notices inside documents, found by MinHash bands and shingle containment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.words import with_window_hashes

#: Public licences and the notices that put a work under them, and the notice that grants none.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("All-Rights-Reserved", "All rights reserved."),
)
SHINGLE = 5
#: Bands of one MinHash each.  A window that holds 80 % of a notice has a
#: similarity of at least 0.5 to it, and so misses all bands once in 4,096 times.
BANDS = 12
#: Shingles that are cut into windows together.
PART = 256
WINDOWS = "array<struct<word:int,own:array<bigint>,near:array<bigint>>>"


def notice_table(spark: SparkSession, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Notices as a table (notice_id, license, text)."""
    rows = [F.struct(F.lit(i).alias("notice_id"), F.lit(name).alias("license"), F.lit(text).alias("text"))
            for i, (name, text) in enumerate(notices)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, without case and punctuation."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return texts.withColumn("words", F.array_remove(F.split(plain, " "), "")).drop("text")


def _with_notice_shingles(notices: DataFrame) -> DataFrame:
    """Replace ``text`` by its different ``shingles`` and their ``length`` in words.

    A notice of fewer than five words is one shingle of its own length.
    """
    split = _with_words(notices).withColumn("length", F.least(F.size("words"), F.lit(SHINGLE)))
    for n in range(1, SHINGLE + 1):
        split = with_window_hashes(split, "words", n, f"of_{n}")
    of_length = F.get(F.array(*[f"of_{n}" for n in range(1, SHINGLE + 1)]), F.col("length") - 1)
    return split.where("length > 0").select("notice_id", "license", "length", F.array_distinct(of_length).alias("shingles"))


def _hashed(shingles: Column, band: int) -> Column:
    return F.transform(shingles, lambda shingle: F.xxhash64(shingle, F.lit(band)))


def _bands(shingles: str) -> Column:
    """For each band, the shingle hash that comes first in the order of that band."""
    return F.inline(F.array(*[
        F.struct(F.lit(band).alias("band"), F.array_min(_hashed(F.col(shingles), band)).alias("low"))
        for band in range(BANDS)]))


def _step(size: Column) -> Column:
    return F.greatest(F.floor(size / 4), F.lit(1)).cast("int")


def _windows_at(place: Column, sizes: list[int]) -> Column:
    """Windows of each size over ``place``, a quarter of their size apart; each is size * 2^32 + start."""
    def of_size(size: Column) -> Column:
        first = F.floor(F.greatest(place - size + 1, F.lit(0)) / _step(size))
        return F.transform(F.sequence(first, F.floor(place / _step(size))),
                           lambda k: size.cast("long") * (1 << 32) + k * _step(size))
    return F.flatten(F.transform(F.lit(sizes), of_size))


def _cut_windows(marked: DataFrame, sizes: list[int]) -> DataFrame:
    """Windows over all places with a ``shared`` shingle.

    A text is first cut into parts that overlap by more than a window, since
    taking a slice costs as much as the array is long.
    """
    margin = 2 * max(sizes)
    last = F.floor((F.size("shingles") - 1) / PART).cast("int")
    parts = marked.select("row", "doc_id", "shared", F.explode(F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        (k * PART).alias("base"), F.greatest(k * PART - margin, F.lit(0)).alias("first"),
        F.slice("shingles", F.greatest(k * PART - margin, F.lit(0)) + 1, F.lit(PART + 2 * margin)).alias("shingles")))).alias("part")
    ).select("row", "doc_id", "shared", "part.*")
    places = F.array_compact(F.transform("shingles", lambda s, i: F.when(
        F.array_contains("shared", s) & (i + F.col("first")).between(F.col("base"), F.col("base") + PART - 1), i + F.col("first"))))
    numbered = parts.withColumn("places", places).withColumn(
        "windows", F.array_distinct(F.flatten(F.transform("places", lambda p: _windows_at(p, sizes)))))

    def cut(window: Column) -> Column:
        size, start = F.shiftright(window, 32).cast("int"), (window % (1 << 32)).cast("int")
        inside = start - F.col("first")
        return F.struct(start.alias("word"), F.slice("shingles", inside + 1, size).alias("own"),
                        F.slice("shingles", F.greatest(inside - _step(size), F.lit(0)) + 1, size + 2 * _step(size)).alias("near"))

    return numbered.select("row", "doc_id", F.inline(F.transform("windows", cut)))


def _first_places(hashes: str, wanted: list[int]) -> Column:
    """A window of one shingle at the first place of each of the ``wanted`` hashes that is there."""
    return F.transform(F.array_intersect(hashes, F.lit(wanted)), lambda h: F.struct(
        (F.array_position(hashes, h) - 1).cast("int").alias("word"), F.array(h).alias("own"), F.array(h).alias("near")))


def find_notices(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the licence notices that documents hold, whole or with few changes.

    ``docs`` needs doc_id and text; ``notices`` has notice_id, license and text,
    and is small.  Windows as long as a notice, each a quarter of a notice on
    from the last, are cut wherever a document has a shingle of any notice.
    Their MinHash bands retrieve notices, and a notice counts if at least
    ``least`` of its shingles stand in the window or a quarter beside it.

    Returns one row per document row and notice found: doc_id, license,
    notice_id, word (where the first such window starts, from 0) and
    containment.  Null and empty texts hold no notice.  A notice of fewer than
    five words is found where all its words stand in order.
    """
    known = _with_notice_shingles(notices)
    facts = {r["length"]: r for r in known.groupBy("length").agg(
        F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("all"),
        F.array_sort(F.collect_set(F.size("shingles"))).alias("sizes")).collect()}
    long = facts.pop(SHINGLE, None)
    # The row number is computed here, so that the filters below, which read the
    # shingles, stay above and don't make Spark compute the shingles once more.
    split = with_window_hashes(_with_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")),
                               "words", SHINGLE, "shingles")
    whole = [F.array().cast(WINDOWS)]
    for n, short in sorted(facts.items()):
        split = with_window_hashes(split, "words", n, f"of_{n}")
        whole.append(_first_places(f"of_{n}", short["all"]))
    marked = split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "shingles", F.concat(*whole).alias("whole"),
        F.array_intersect("shingles", F.lit(long["all"] if long else [0])).alias("shared")
    ).where("size(shared) > 0 or size(whole) > 0")
    sizes = long["sizes"] if long else [1]
    windows = marked.select("row", "doc_id", F.inline("whole")).union(
        _cut_windows(marked.where("size(shared) > 0"), sizes))
    found = windows.select("row", "doc_id", "word", "near", _bands("own")).join(
        known.select("notice_id", "license", "shingles", _bands("shingles")), ["band", "low"])
    held = F.size(F.array_intersect("near", "shingles")) / F.size("shingles")
    return (found.withColumn("containment", held).where(F.col("containment") >= least)
            .groupBy("row", "doc_id", "license", "notice_id")
            .agg(F.min_by("word", F.struct(-F.col("containment"), "word")).alias("word"),
                 F.max("containment").alias("containment")).drop("row"))


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"), notice_table(spark))
