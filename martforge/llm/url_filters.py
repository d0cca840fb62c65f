"""Allow and block lists of hosts and path prefixes, applied to URLs.

A rule names a host and a path prefix.  It fits a URL whose host is the rule's
host or a subdomain of it and whose path starts with the rule's path.  Testing
every rule against every URL would grow with the product of the two, so each
URL is expanded into the host suffixes and path prefixes that could be a rule,
and these meet the rules in an equi-join on a short hash prefix.  The full
digest then confirms the match, and the most specific rule decides.

Only the shapes that occur among the rules (number of host labels, length of
path) are expanded, so a URL never yields more candidates than there are
shapes, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After the first "://": the host up to "/", "?" or "#", then the path up to "?" or "#".
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8

PAGE_RULES_SQL = """
SELECT * FROM VALUES
  ('org',         '/',     'allow'),
  ('example.org', '/es/',  'block'),
  ('example.org', '/en/1', 'block'),
  ('com',         '/fr/',  'allow'),
  ('com',         '/de/',  'block')
AS rules(host, path, verdict)
"""


def host_of(url: Column) -> Column:
    """The host in lower-case ASCII; empty if the URL is NULL or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty if the URL is NULL or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # The length in front keeps "ab" + "c" apart from "a" + "bc".
    return F.sha2(F.concat_ws(":", F.length(host).cast("string"), F.concat(host, path)), 256)


def _prepared(rules: DataFrame) -> DataFrame:
    host, path = F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))
    digest = _digest(host, path)
    return rules.where("host <> '' AND verdict IS NOT NULL").select(
        F.substring(digest, 1, PREFIX_DIGITS).alias("rule_prefix"),
        digest.alias("rule_digest"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        F.length(host).alias("host_length"),
        F.concat(host, path).alias("rule"),
        "verdict",
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    wins; of equally long ones the rule with the longer host, then ``block``
    before ``allow``.  A URL that no rule fits gets a NULL ``rule`` and the
    ``default`` verdict, and so do NULL URLs and text without ``://``, whose
    host and path are empty.  Rules without host or verdict are ignored.  Every
    row of ``pages`` is returned once, repeated rows and NULL ids included; its
    own columns named like an added one are replaced.
    """
    prepared = _prepared(rules)
    shapes = [(r.labels, r.path_length) for r in prepared.select("labels", "path_length").distinct().collect()]
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.size(F.split("host", r"\."))
    known = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("length")) for n, m in sorted(shapes)])
    fitting = F.filter(known, lambda s: (s["labels"] <= labels) & (s["length"] <= F.length("path")))
    candidates = F.transform(
        fitting,
        lambda s: _digest(
            F.array_join(F.slice(F.split("host", r"\."), -s["labels"], s["labels"]), "."),
            F.col("path").substr(F.lit(1), s["length"]),
        ),
    )
    # The verdict depends on host and path alone, so each pair is looked up once.
    expanded = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(candidates).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    best = (
        expanded.join(prepared, F.col("prefix") == F.col("rule_prefix"))
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Judge the URL of every page by the crawl's host and path rules."""
    pages = table(spark, location, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
