"""Quality rules for documents: fixed base checks and a learned decision list."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.words import SPACE, with_window_hashes, words_of
from railcast.operators.stages import materialize

#: Words in a window whose repetition counts against a text.
REPEAT = 8

#: What the learned rules may test, as expressions over the measured columns.
FEATURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "n_words": "cast(n_words as double)",
}


def _covered(starts: Column) -> Column:
    """Words inside the windows that begin at the ascending ``starts``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, zero, lambda acc, i: F.struct(
        (i + REPEAT).alias("end"), (acc["n"] + i + REPEAT - F.greatest(i, acc["end"])).alias("n")))["n"]


def measure(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Measure every whole text of ``docs`` (doc_id, text).

    Returns doc_id, the measures as long columns, base_failed, and ``row``, a
    struct of the columns in ``carry`` (for callers that go on with the rows).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in carry or ["doc_id"]]).alias("row")
    split = docs.select(row, F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = with_window_hashes(split, "words", REPEAT, "hashes").select(
        "row", "doc_id", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?]")).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        lines.alias("lines"), "hashes")
    # Equal windows lie side by side once sorted; most texts have none and skip the sort.
    ordered = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.array_sort(
        F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))
    repeated = F.filter("ordered", lambda w, i: (
        (F.get("ordered", i + 1)["hash"] == w["hash"]) | ((i > 0) & (F.get("ordered", i - 1)["hash"] == w["hash"]))))
    measured = (
        counted.withColumn("ordered", ordered)
        .withColumn("starts", F.array_sort(F.transform(repeated, lambda w: w["start"])))
        .select("row", "doc_id", *[F.col(c).cast("long").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_distinct_words")],
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_covered(F.col("starts")), F.lit(0)).cast("long").alias("n_repeat_words")))
    return measured.withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


@dataclass(frozen=True)
class Test:
    """One threshold test: a feature at most, or above, a value."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"

    def column(self) -> Column:
        feature = F.expr(FEATURES[self.feature])
        return feature > self.value if self.above else feature <= self.value


Rule = list[Test]


def matches(rules: list[Rule]) -> Column:
    """Whether any rule's tests all hold, as one ordered conditional expression."""
    hits = [reduce(Column.__and__, [test.column() for test in rule]) for rule in rules]
    if not hits:
        return F.lit(False)
    return reduce(lambda chain, hit: chain.when(hit, True), hits[1:], F.when(hits[0], True)).otherwise(False)


def _cuts_below(feature: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < feature))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most_tests: int) -> Rule:
    """Add the test with the highest information gain until no good text is left."""
    rule: Rule = []
    while len(rule) < most_tests:
        bins = F.explode(F.array(*[F.struct(
            F.lit(name).alias("feature"), _cuts_below(F.expr(FEATURES[name]), values).alias("bin"))
            for name, values in cuts.items()])).alias("b")
        counts = rows.select("bad", bins).groupBy("b.feature", "b.bin").agg(
            F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
        total_bad = sum(r["bad"] for r in counts) / len(cuts)
        total_good = sum(r["good"] for r in counts) / len(cuts)
        if not total_bad or not total_good:
            break
        before = log2(total_bad / (total_bad + total_good))
        best, gain = None, 0.0
        for name, values in cuts.items():
            for k, value in enumerate(values):
                low_bad = sum(r["bad"] for r in counts if r["feature"] == name and r["bin"] <= k)
                low_good = sum(r["good"] for r in counts if r["feature"] == name and r["bin"] <= k)
                for above, bad, good in ((False, low_bad, low_good),
                                         (True, total_bad - low_bad, total_good - low_good)):
                    if bad and (g := bad * (log2(bad / (bad + good)) - before)) > gain + 1e-9:
                        best, gain = Test(name, above, value), g
        if best is None:
            break
        rule.append(best)
        rows = rows.where(best.column())
    return rule


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_tests: int = 3, cuts: int = 40,
                least_precision: float = 0.75, least_bad: int = 2) -> list[Rule]:
    """Learn an ordered list of rules that find bad texts.

    ``labelled`` has the measured columns and ``bad`` (1 or 0).  Sequential
    covering: grow a conjunction on two thirds of the rows that no earlier rule
    covers, cut it back to the prefix that is most precise on the other third,
    and keep it if enough of what it rejects there is bad.  Thresholds come from
    ``cuts`` quantiles of each feature, over all rows and over the bad ones that
    are left, so that few bad texts among many good ones get thresholds too.
    Only counts per feature and quantile reach the driver; all labelled rows are
    used.
    """
    rows = materialize(labelled.withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0))
    steps = [i / cuts for i in range(1, cuts)]
    spread = rows.agg(*[F.percentile_approx(F.expr(e), steps, 10_000).alias(n) for n, e in FEATURES.items()]).first()
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.where(~matches(rules))
        found = left.agg(*[F.concat(
            F.array(F.min(F.expr(e)), F.max(F.expr(e))),
            F.coalesce(F.percentile_approx(F.when(F.col("bad") == 1, F.expr(e)), steps, 10_000), F.array().cast("array<double>"))
        ).alias(n) for n, e in FEATURES.items()]).first()
        points = {n: sorted({v for v in [*(spread[n] or []), *found[n]] if v is not None}) for n in FEATURES}
        # Cut halfway between values, so that a rule doesn't reject what lies just beside the good texts.
        values = {n: [(a + b) / 2 for a, b in pairwise(p)] for n, p in points.items() if len(p) > 1}
        if not values:
            break
        rule = _grow(left.where("not held"), values, most_tests)
        if not rule:
            break
        sizes = range(1, len(rule) + 1)
        hit = left.where("held").agg(*[
            F.sum(F.when(matches([rule[:n]]), value)).alias(f"{name}{n}")
            for n in sizes for name, value in (("bad", F.col("bad")), ("all", F.lit(1)))]).first()
        score = {n: (hit[f"bad{n}"] or 0) / max(hit[f"all{n}"] or 0, 1) for n in sizes}
        size = max(sizes, key=lambda n: (score[n], -n))
        if score[size] < least_precision or (hit[f"bad{size}"] or 0) < least_bad:
            break
        rules.append(rule[:size])
    return rules


def judge(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Decide which documents to keep.

    ``docs`` needs doc_id and text; ``labels`` needs doc_id and quality (1 good,
    0 bad) for some of them.  Rows that fail a base check (fewer than 20 words,
    or over 30 % of the words in repeated 8-word windows) go; the rest go if a
    learned rule matches.  Returns one row per input row: doc_id, the measures,
    base_failed, kept and ``row`` with the columns in ``carry``.

    A null text counts as empty and so fails.  Repeated rows get the same
    verdict.  Without usable labels there are no learned rules, and only the
    base checks decide.  Null labels are ignored.
    """
    measured = materialize(measure(docs, carry))
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") < 0.5).cast("int").alias("bad"))
    rules = learn_rules(measured.where("not base_failed").drop("row", "base_failed").join(known, "doc_id"))
    return measured.withColumn("kept", ~F.col("base_failed") & ~matches(rules))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    return judge(docs, labels, docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"),
                 spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
