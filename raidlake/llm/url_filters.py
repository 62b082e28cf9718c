"""Allowing and blocking pages by rules on host and path.

A rule names a host, which stands for its subdomains too, and the beginning of a path.
Each distinct place (host and path) is expanded into the host suffixes and path
prefixes that rules of the list could name. The expressions meet the rules in an
equi-join on a short hash prefix, which keeps the join key small for lists of any
length, and the full digest confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.llm.corpus import table

# Host, beginning of the path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"
# Hexadecimal digits of the digest that form the join key.
SHORT_HASH = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def place_of(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    return F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url).

    ``rules`` has host, path and verdict. The longest fitting rule wins; of equally
    long ones that with the longer host, then a block. Where none fits, ``rule`` is null
    and ``default`` the verdict. Columns of the four names are replaced. Rules with a
    null are ignored.
    """
    host, path = place_of(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        digest(F.translate("host", UPPER, LOWER), F.col("path")).alias("digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("prefix"),
    )
    # As many rows as there are combinations of label count and path length.
    shapes = rules.select("labels", "prefix").distinct().collect()
    expressions = [
        digest(F.substring_index("host", ".", -labels), F.substring("path", 1, prefix)) for labels, prefix in shapes
    ]
    short = F.substring("digest", 1, SHORT_HASH).alias("short")
    places = pages.select("host", "path").distinct()
    asked = places.select("host", "path", F.explode(F.array(*expressions) if shapes else F.array().cast("array<string>")).alias("digest"))
    asked, rules = asked.select("*", short), rules.select(F.col("digest").alias("full"), "found", short)
    # The short hash alone brings expressions and rules together; the digest confirms them.
    confirmed = F.when(F.col("digest") == F.col("full"), F.col("found"))
    judged = asked.join(rules, "short").groupBy("host", "path").agg(F.max(confirmed).alias("found"))
    return pages.join(judged, ["host", "path"], "left").select(
        *[pages[name] for name in pages.columns],
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
