"""Toxicity scores from boosted trees over a few dense features, with isotonic calibration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.stages import materialize

#: Words that insult or degrade.
INSULTS = (
    "ass", "asshole", "bastard", "bitch", "bullshit", "clown", "coward", "creep", "cretin", "crap",
    "damn", "degenerate", "dimwit", "disgusting", "dumb", "dumbass", "failure", "fool", "freak", "fuck",
    "fucking", "garbage", "hate", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "lunatic",
    "maggot", "moron", "moronic", "pathetic", "pig", "rat", "retard", "rubbish", "scum", "scumbag", "shit",
    "shut up", "sick", "stupid", "sucker", "trash", "ugly", "useless", "vermin", "worthless",
)
#: Words that address the reader.
YOU = ("you", "your", "yours", "yourself", "youre", "u", "ur", "du", "dich", "dein", "tu", "te", "ton", "vous", "votre", "usted")
#: Signs put in place of letters, and the letters.
DISGUISE = str.maketrans("01345@$!", "oieasasi")
WORD = re.compile(r"\w+")

FEATURES = ("insults", "learned", "insult_density", "learned_density", "near_you", "disguised",
            "capitals", "marks", "mixed_words", "length")
#: Letters of the word beginnings that can be learnt, which cover inflected forms.
BEGINNINGS = (4, 5, 6)
#: Different words that a task keeps with their kinds; then it starts afresh.
KEPT_WORDS = 500_000
#: Kinds of words: 1 is listed, 2 learnt, 3 both, 4 addresses the reader.
NEAR_YOU = re.compile(rb"\x04.{0,3}[\x01-\x03]|[\x01-\x03].{0,3}\x04", re.DOTALL)


def _terms(word: str) -> list[str]:
    """A word stands for itself and for its beginnings, which end with ``-``."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class Kinds(dict):
    """Kind of each word, worked out when it is first met."""

    def __init__(self, learned: set[str]):
        self.learned = learned

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        kind = 4 if word in YOU else (word in INSULTS or word.removesuffix("s") in INSULTS) + 2 * any(
            term in self.learned for term in _terms(word))
        self[word] = kind
        return kind


def features(docs: DataFrame, learned: set[str]) -> DataFrame:
    """Dense features of every whole text of ``docs`` (doc_id, text).

    Counts, and rates per 1,000 characters: listed insults, learnt toxic terms,
    either of them within four words of an address to the reader, insults spelt
    with signs, capitals, exclamation and question marks, and words with signs
    between their letters.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rate = 1000 / F.greatest(F.length("text"), F.lit(1))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", (F.regexp_count("text", F.lit(r"\p{Lu}")) * rate).alias("capitals"),
        (F.regexp_count("text", F.lit("[!?]")) * rate).alias("marks"),
        (F.regexp_count("text", F.lit(r"\p{L}[0-9@$!*]+\p{L}")) * rate).alias("mixed_words"),
        F.length("text").cast("double").alias("length"))
    names = ["doc_id", *FEATURES]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = Kinds(learned)
        for batch in batches:
            rows = []
            for text, mixed, length in zip(batch["text"], batch["mixed_words"].to_pylist(), batch["length"].to_pylist()):
                low = text.as_py().lower()
                found = bytes(map(kinds.__getitem__, WORD.findall(low)))
                listed, known = found.count(1) + found.count(3), found.count(2) + found.count(3)
                hidden = 0
                if mixed:
                    plain = bytes(map(kinds.__getitem__, WORD.findall(low.translate(DISGUISE))))
                    hidden = max(0, plain.count(1) + plain.count(3) - listed)
                per = 1000 / max(length, 1)
                near = len(NEAR_YOU.findall(found)) if listed or known else 0
                rows.append((listed, known, listed * per, known * per, near, hidden))
            columns = [pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, *(batch[n] for n in names[7:])], names)

    return counted.mapInArrow(scan, "doc_id long, " + ", ".join(f"{n} double" for n in FEATURES))


def learn_terms(labelled: DataFrame, least_share: float = 0.6, least_evidence: float = 27.0) -> set[str]:
    """Words and word beginnings that mark toxic texts in ``labelled`` (text, toxic).

    A term counts if most of the texts with it are toxic, and if that is far
    from chance by the log-likelihood ratio.  A term that ends with ``-`` is a
    beginning.  ``labelled`` is a sample of bounded size, and so are its terms.
    """
    total, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return set()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    terms = F.array_distinct(F.concat("words", *[_beginnings("words", n) for n in BEGINNINGS]))
    counts = (labelled.select("toxic", words.alias("words")).select("toxic", F.explode(terms).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")))
    share = F.col("bad") / F.col("all")
    prior = toxic / total
    evidence = 2 * (F.col("bad") * F.log(share / prior)
                    + F.when(share < 1, (F.col("all") - F.col("bad")) * F.log((1 - share) / (1 - prior))).otherwise(0))
    strong = (counts.where((share >= least_share) & (share > prior)).withColumn("evidence", evidence)
              .where(F.col("evidence") >= least_evidence))
    return {row["term"] for row in strong.select("term").collect()}


def _beginnings(words: str, size: int) -> Column:
    longer = F.filter(words, lambda word: F.length(word) > size)
    return F.transform(longer, lambda word: F.concat(F.left(word, F.lit(size)), F.lit("-")))


@dataclass(frozen=True)
class Scorer:
    """Fitted trees with their calibration, or one constant where labels taught nothing."""

    trees: PipelineModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def score(self, measured: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1."""
        if self.trees is None:
            return measured.withColumn("score", F.lit(self.constant))
        return self.calibration.transform(_raw(self.trees, measured)).withColumn(
            "score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).drop("raw")


def _raw(trees: PipelineModel, measured: DataFrame) -> DataFrame:
    return trees.transform(measured).withColumn("raw", vector_to_array("probability")[1]).drop(
        "vector", "rawPrediction", "probability", "prediction")


def fit(labelled: DataFrame, rounds: int = 12, depth: int = 3) -> Scorer:
    """Fit a scorer to ``labelled``: doc_id, the features, ``toxic`` (1 or 0) and
    ``calibrates``, which marks the rows that set the calibration and not the trees.
    """
    rows = materialize(labelled.withColumn("label", F.col("toxic").cast("double")))
    counts = {r["calibrates"]: (r["n"], r["toxic"]) for r in rows.groupBy("calibrates").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect()}
    n, toxic = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if len(counts) < 2 or counts[False][1] in (0, counts[False][0]):
        return Scorer(constant=toxic / max(n, 1))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    trees = GBTClassifier(featuresCol="vector", maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7).fit(
        assembler.transform(rows.where("not calibrates")))
    model = PipelineModel([assembler, trees])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        _raw(model, rows.where("calibrates")))
    return Scorer(model, calibration)


def score_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 30_000) -> DataFrame:
    """Add up what ``labels`` (doc_id, toxic) teach, and score every document.

    Labelled rows are chosen by a hash of doc_id, at most about ``most_rows``.
    Half of them teach the toxic terms, these and a quarter more train the trees,
    and the last quarter, new to both, sets the calibration.

    Returns doc_id and score (0 to 1) in one row per input row.  A null text is
    scored as an empty one.  Without labels of both kinds, every score is the
    toxic share of the labels, or 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = most_rows / max(labels.count(), 1)
    # Its size is bounded by most_rows, so the sample can be broadcast and no text is shuffled.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))))
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = learn_terms(known.join(sample.where("part < 2"), "doc_id"))
    measured = materialize(features(known, terms))
    return fit(measured.join(sample.withColumn("calibrates", F.col("part") == 3), "doc_id")).score(measured).select("doc_id", "score")


def held_out() -> Column:
    """Whether a document's label is kept for measuring: crc32(doc_id) leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs, labels.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
