"""Allow and block rules for page addresses, matched by hashed host and path expressions."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of each rule.  A rule fits its host with all
#: subdomains, and every path that starts with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a table (verdict, host, path)."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), rule)])
            for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _digest(expression: Column) -> list[Column]:
    """A short prefix to join on and the full digest to confirm with."""
    digest = F.sha2(expression, 256)
    return [F.left(digest, F.lit(8)).alias("short"), digest.alias("digest")]


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its url.

    ``pages`` needs page_id and url; ``rules`` has verdict, host and path.  The
    host is what follows the first ``://``, with A-Z lower-cased, and the path
    goes on to a ``?``, ``#`` or the end.  Each distinct address is expanded to
    the host suffixes and path prefixes whose sizes occur among the rules, and
    those are looked up by hash.

    Returns one row per page: page_id, host, path, rule (host and path of the
    rule, or null) and verdict (``otherwise`` if no rule fits).  A null url, or
    one without ``://``, has an empty host and path and fits no rule.  Of rules
    that are equally long, the one with the longer host wins, then ``block``.
    Repeated rows and null page ids are returned as they come.
    """
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    split = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))

    sizes = rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                         F.length("path").alias("chars")).distinct().collect()
    suffixes = F.array_distinct(F.array(*[
        F.substring_index("host", ".", -n) for n in sorted({s["labels"] for s in sizes})]))
    prefixes = F.array_distinct(F.array(*[
        F.left("path", F.lit(n)) for n in sorted({s["chars"] for s in sizes})]))
    tried = (split.select("host", "path").where("host <> ''").distinct()
             .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
             .select("host", "path", F.explode(F.transform(
                 "prefixes", lambda p: F.concat("suffix", p))).alias("expression"))
             .select("host", "path", *_digest(F.col("expression"))))
    known = rules.select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.struct(F.length(F.concat("host", "path")), F.length("host"), F.col("verdict") == "block").alias("rank"),
        *_digest(F.concat("host", "path")))
    best = (tried.join(known, ["short", "digest"]).groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best")))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing rules on every page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark))


#: The same verdicts in plain SQL, by comparing every page with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES
  ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
  ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
rest AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
split AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rest)
SELECT page_id, host, path,
       (SELECT r.host || r.path FROM rules r
        WHERE (split.host = r.host OR ends_with(split.host, '.' || r.host)) AND starts_with(split.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE (split.host = r.host OR ends_with(split.host, '.' || r.host)) AND starts_with(split.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM split
"""
