"""Personal data in documents, and the words that would give it away."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.words import let, running
from railcast.operators.stages import materialize

#: Pattern of each kind, and a cheap test that a text may hold one.  The patterns
#: never give back characters, so that long runs take linear time.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
KINDS = (*PATTERNS, "term")
TERM = r"\p{L}{3,}"
#: Characters on each side of personal data by which copies of a text are known.
REACH = 60
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` that are ``wanted`` with their places, from the lengths of what lies between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.filter(F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))),
                     lambda step: step["match"].isNotNull())

    def span(step: Column, before: Column) -> Column:
        start = before + step["gap"]
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.length(step["match"])).alias("end"), step["match"].alias("value"))

    def place(steps: Column) -> Column:
        widths = F.transform(steps, lambda step: step["gap"] + F.length(step["match"]))
        spans = F.zip_with(steps, running(widths, lambda a, b: a + b), span)
        return F.filter(spans, lambda s: wanted(s["value"])) if wanted else spans

    return let(steps, place)


def _valid(span: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(span["kind"] == KINDS.index("ip"), span["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
            .when(span["kind"] == KINDS.index("card"),
                  F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == KINDS.index("phone"), F.length(digits).between(9, 15))
            .otherwise(True))


def _without_emails(text: Column) -> Column:
    """``text`` with spaces in place of email addresses, so that all else keeps its place."""
    pattern, hint = PATTERNS["email"]
    blanks = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.repeat(F.lit(" "), F.length(m)))
    parts = F.zip_with(F.split(text, pattern, -1), blanks, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(hint), F.array_join(parts, "")).otherwise(text)


def _owners(span: Column) -> Column:
    """Hashes of a value and of what it shares with others of the same owner.

    That is each name in an email address, the network of an IP address, and a
    phone number without its last two digits.
    """
    value = F.lower(span["value"])
    names = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit(TERM), F.lit(0))
    digits = F.regexp_replace(value, "[^0-9]", "")
    shared = (F.when(span["kind"] == KINDS.index("email"), names)
              .when(span["kind"] == KINDS.index("ip"), F.array(F.concat(F.substring_index(value, ".", 3), F.lit("."))))
              .when(span["kind"] == KINDS.index("phone"), F.array(F.concat(
                  F.lit("+"), F.substring(digits, F.lit(1), F.length(digits) - 2))))
              .otherwise(F.array().cast("array<string>")))
    return F.transform(F.concat(F.array(value), shared), lambda v: F.xxhash64(v))


def _scan(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Find the personal data of each row, its owners, and the ``rest`` of the text."""
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                        F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    empty = F.array().cast(SPANS)
    found = F.concat(*[F.when(F.col("text").rlike(hint), _located(F.col("text"), pattern, kind)).otherwise(empty)
                       for kind, (pattern, hint) in PATTERNS.items()])
    spans = texts.select(F.monotonically_increasing_id().alias("number"), "row", "doc_id", "text", found.alias("found")
                         ).withColumn("spans", F.array_sort(F.filter("found", _valid)))
    first = F.get("spans", F.lit(0))
    start = F.greatest(first["start"] - REACH, F.lit(0))
    return spans.select(
        "number", "row", "doc_id", "spans", _without_emails(F.col("text")).alias("rest"),
        F.array_distinct(F.flatten(F.transform("spans", _owners))).alias("owners"),
        F.xxhash64(F.substring(F.col("text"), start + 1, first["end"] + REACH - start)).alias("place"))


def _telling(scanned: DataFrame, words: Column, disclosure: float, chance: float) -> DataFrame:
    """Hashes of the terms that give personal data away (column ``word``).

    Owners that stand in the same rows have the same figures, so each word of a
    row is paired with its groups of such owners, not with every owner.
    """
    held = scanned.where(F.size("owners") > 0)
    by_owner = held.select("number", "place", F.explode("owners").alias("owner"))
    owners = materialize(by_owner.groupBy("owner", "place").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("number")).alias("a"), F.bit_xor(F.xxhash64("number", F.lit(1))).alias("b"))
        .groupBy("owner").agg(F.count(F.lit(1)).alias("with_owner"),
                              F.xxhash64(F.sum("n"), F.bit_xor("a"), F.bit_xor("b")).alias("group")))
    groups = owners.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.first("with_owner").alias("with_owner"))
    in_row = by_owner.join(owners, "owner").groupBy("number").agg(F.collect_set("group").alias("groups"))
    pairs = (held.select("number", "place", words.alias("words")).join(in_row, "number")
             .select("place", "groups", F.explode("words").alias("word")).select("place", "word", F.explode("groups").alias("group")))
    together = materialize(pairs.groupBy("group", "word", "place").agg(F.count(F.lit(1)).alias("rows"))
                           .groupBy("group", "word").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("both"))
                           .join(groups, "group"))
    terms = scanned.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    total, n_owners = scanned.count(), owners.count()
    n_pairs = together.agg(F.sum("members")).first()[0] or 0
    own = owners.select("group", F.col("owner").alias("word"), F.lit(True).alias("own"))
    # Copies of a text count once, here as in ``both``.
    joined = together.where(F.col("with_owner") < total).join(terms, "word").join(own, ["group", "word"], "left").withColumn(
        "with_word", F.col("with_word") - F.col("rows") + F.col("both"))
    share, expected = F.col("both") / F.col("with_word"), F.col("with_owner") / F.lit(float(total))
    # Chernoff's bound on the chance of so many common rows, against the number of pairs that are
    # tried.  Whether an address holds the very term is tried once per address only.
    surprise = F.col("with_word") * (share * F.log(share / expected) + F.when(
        share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0))
    tried = F.when(F.col("own"), log(max(n_owners, 1) / chance)).otherwise(log(max(n_pairs, 1) / chance))
    return joined.where((F.log(share / expected) >= -disclosure * F.log(expected)) & (surprise >= tried)
                        ).select("word").distinct()


def find_private(docs: DataFrame, carry: list[str] | None = None, disclosure: float = 0.9,
                 chance: float = 0.05) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (doc_id, text).

    Emails, IP addresses, payment cards and phone numbers are found by their
    patterns.  A term is personal too, wherever it stands in any text, if it
    gives one of them away: the pointwise mutual information between the term
    and the value, from the rows of the whole corpus that hold either and both,
    is at least ``disclosure`` of the information in the value.  Rare values are
    also judged together with others of the same owner (see ``_owners``).  Pairs
    count only if it is less likely than ``chance`` that any such pair comes
    about by accident, so clean words beside a single address stay.

    Returns one row per input row: doc_id, ``spans`` (start, kind, end, value in
    code points, ordered, with ``kind`` an index into ``KINDS``) and ``row``, a
    struct of the columns in ``carry``.  A null text counts as empty.  Rows with
    the same text around their first personal data count as one row.
    """
    scanned = materialize(_scan(docs, carry or ["doc_id"]))
    words = F.transform(F.array_distinct(F.regexp_extract_all(F.lower("rest"), F.lit(TERM), F.lit(0))),
                        lambda w: F.xxhash64(w))
    telling = materialize(_telling(scanned, words, disclosure, chance))
    # Written out, so that its size is known and the texts aren't shuffled to join a few rows.
    held = materialize(scanned.select("number", F.explode(words).alias("word")).join(telling, "word")
                       .groupBy("number").agg(F.collect_set("word").alias("held")))
    terms = _located(F.col("rest"), TERM, "term", lambda term: F.array_contains("held", F.xxhash64(F.lower(term))))
    return scanned.join(held, "number", "left").select("doc_id", F.when(
        F.col("held").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", terms))).alias("spans"), "row")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each personal span in ``text`` replaced by its kind in brackets.

    Spans that overlap are replaced together, under the kind of the first.
    """
    text, names = F.col("row.text").cast("string"), F.lit([f"[{k.upper()}]" for k in KINDS])

    def cut(characters: Column) -> Column:
        """What lies before each span and its kind, and what follows the last one."""
        part = lambda start, end: F.array_join(F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), "")
        before = running(F.transform("spans", lambda s: s["end"]), F.greatest)
        parts = F.zip_with("spans", before, lambda s, done: F.when(
            s["start"] >= done, F.concat(part(done, s["start"]), F.get(names, s["kind"]))).otherwise(""))
        return F.concat(F.array_join(parts, ""), part(F.array_max(F.transform("spans", lambda s: s["end"])), F.size(characters)))

    clean = let(F.split(text, ""), cut)
    found = find_private(docs, docs.columns)
    return found.select(F.col("row").withField("text", F.when(F.size("spans") > 0, clean).otherwise(text)).alias("row")
                        ).select("row.*")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.lit(list(KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return found.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
