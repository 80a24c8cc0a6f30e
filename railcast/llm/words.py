"""Words of a text and hashes of runs of words, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as the inside of a regular-expression class.
SPACE = r"\x20\x09-\x0D"


def words_of(text: str | Column) -> Column:
    """Array of the runs of ``text`` without ASCII white space; empty for null.

    Splitting at one plain character is much faster than at a pattern.
    """
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], group: int = 256) -> Column:
    """For each element of an array of integers, what ``combine`` makes of 0 and all elements before it.

    ``combine`` is associative, as a sum or a maximum is.  Appending to an array
    copies it, so elements are combined in groups, and then the groups.
    """
    def scan(items: Column, first: Column) -> Column:
        begin = F.struct(first.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(items, begin, lambda done, item: F.struct(
            combine(done["at"], item).cast("int").alias("at"), F.array_append(done["before"], done["at"]).alias("before")))["before"]

    def in_groups(items: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / group).cast("int")),
                             lambda g: F.slice(items, g * group + 1, F.lit(group)))
        return let(groups, lambda parts: F.flatten(F.zip_with(
            parts, scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: combine(a, b).cast("int"))),
                        F.lit(0)), scan)))

    return let(values, lambda items: F.when(F.size(items) > 0, in_groups(items)).otherwise(F.array().cast("array<int>")))


def with_window_hashes(df: DataFrame, words: str, size: int, name: str) -> DataFrame:
    """Add array ``name``: a hash for every ``size`` consecutive ``words``.

    Hashes of one word are joined to hashes of two, four and so on; two
    overlapping runs make up the rest.  Each step is a column of its own, so
    that it is computed once.
    """
    df = df.withColumn(name, F.transform(words, lambda word: F.xxhash64(word)))
    span = 1
    while span < size:
        step = min(span, size - span)
        df = df.withColumn(name, F.zip_with(
            name, F.slice(name, F.lit(step + 1), F.size(name)), lambda a, b: F.xxhash64(a, b)))
        span += step
    return df.withColumn(name, F.slice(name, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0))))
