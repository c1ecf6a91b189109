"""Approximate aggregates that merge map-side, so a hot key is summarised in every task before
anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` with a mergeable HyperLogLog sketch.

    The DataSketches HLL sketch keeps a list of hashed coupons while a group is small, so
    small counts come out exact, and switches to 2^lg_k registers only for large groups
    (relative error about 1.04 / sqrt(2^lg_k), under 1% at lg_k 14).  Sketches merge
    map-side, so a hot key is summarised in every task before the shuffle.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and quantiles of ``value``; each returned quantile is a value
    of the group whose rank is within ``1/accuracy`` of the target rank."""
    q = F.percentile_approx(value, probabilities, accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def heavy_hitters(df: DataFrame, key: str, share_floor: float, k: int) -> DataFrame:
    """Keys whose share of rows is at least ``share_floor``, the ``k`` largest, with counts.

    Counting is one partial aggregate per key (combined in every task), so the shuffle carries
    at most one row per key per task; the total N is a second tiny aggregate of the counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    j = counts.crossJoin(F.broadcast(total))  # one row
    return (j.filter(F.col("n") >= F.col("_total") * share_floor)
            .orderBy(F.desc("n"), F.asc(key)).limit(k)
            .select(key, F.col("n").cast("double").alias("estimate")))
