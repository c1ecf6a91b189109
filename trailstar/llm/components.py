"""Connected components of a graph whose links stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Every round points each node's larger neighbours, then its smaller ones, at the smallest
    node next to it, until each component is a star.  That takes a number of rounds that grows
    with the logarithm of the longest chain.  Links to itself and repeated links do not matter.
    """
    spark = links.sparkSession

    def store(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        rows.distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast(
            "decimal(38,0)"))).first())

    # a > b from here on: each node points to a smaller one.
    links, state = store(links.filter("a <> b").select(
        F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")))
    while state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
        lowest = lowest.select("a", F.least("a", "_low").alias("_low"))
        links = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"),
                                                              F.col("_low").alias("b"))
        links = links.distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("_low"))
        joined = links.join(lowest, "a")
        links, after = store(joined.select(F.explode(F.array(
            F.struct("a", F.col("_low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("_low").alias("b")))).alias("l"))
            .select("l.*").filter("a <> b"))
        if after == state:
            break
        state = after
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
