"""Allow and block rules for URLs, looked up by hashed host suffixes and path prefixes.

A URL is expanded into the expressions ``host suffix + path prefix`` that a rule could be
written as.  Expressions meet rules in an equi-join on the first bytes of their SHA-256; full
digests then confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rules that are small enough for every task to hold; more are joined by a shuffle.
BROADCAST_RULES = 200_000

DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty for null or without ``://``."""
    found = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, found, 1), F.lit(""))
    return F.translate(host, UPPER, UPPER.lower()), F.coalesce(F.regexp_extract(url, found, 2),
                                                               F.lit(""))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, action string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the winning rule or null, and the verdict.

    A rule fits its host and every subdomain where the path starts with the rule's path; the
    longest rule (host plus path, then host) wins, and among equal rules the smaller action.
    A URL that no rule fits gets ``default``.  Null URLs fit nothing.
    """
    rules = (rules.filter("host is not null and path is not null and action is not null")
             .groupBy("host", "path").agg(F.min("action").alias("action")))
    expression = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    hashed = rules.select(F.sha2(expression, 256).alias("_digest"), "action",
                          F.concat("host", "path").alias("rule"),
                          F.length("host").alias("_host_length"))
    hashed = hashed.withColumn("_prefix", F.substring("_digest", 1, 8))
    small = hashed.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES
    # Path prefixes are cut only at lengths that some rule has.
    lengths = rules.select(F.length("path").alias("n")).distinct().agg(
        F.collect_set("n").alias("_lengths"))

    host, path = url_parts(F.col("url"))
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("_lengths", lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    digests = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: F.sha2(F.concat(h, F.lit("\n"), p), 256))))
    asked = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("_row", F.monotonically_increasing_id())
             .crossJoin(F.broadcast(lengths))  # one row
             .select("_row", "page_id", "host", "path", F.explode_outer(digests).alias("_asked"))
             .withColumn("_prefix", F.substring("_asked", 1, 8)))
    met = asked.join(F.broadcast(hashed) if small else hashed, "_prefix", "left")
    best = F.max(F.when(F.col("_asked") == F.col("_digest"), F.struct(
        F.length("rule").alias("length"), "_host_length", "rule", "action")))
    return (met.groupBy("_row").agg(F.first("page_id").alias("page_id"),
                                    F.first("host").alias("host"), F.first("path").alias("path"),
                                    best.alias("_best"))
            .select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.action", F.lit(default)).alias("verdict")))
