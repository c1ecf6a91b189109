"""Row selection per key.  All are aggregates, so Spark combines map-side before the shuffle and
a hot key never sends all of its rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last_key(cols: list[str]) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_val_{c}")]
    return out


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str],
                  descending: bool = False) -> DataFrame:
    """One row per key: the smallest (or largest) by ``order_cols``, NULLs last."""
    payload = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*_nulls_last_key(order_cols)) if not descending else \
        F.struct(*[x for c in order_cols for x in (F.col(c).isNotNull().alias(f"_nn_{c}"),
                                                   F.col(c).alias(f"_val_{c}"))])
    pick = F.min_by if not descending else F.max_by
    return (df.groupBy(*keys)
            .agg(pick(F.struct(*payload), sort_key).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
            .select(*df.columns))


def one_version_per_key(df: DataFrame, keys: list[str], error: str) -> DataFrame:
    """One row per key where rows with equal keys must be equal; a conflict fails the job.

    The check rides inside the same aggregate (min and max of the row), so it costs no extra
    pass over the data.
    """
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*payload)
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = agg.withColumn(
        "_row",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.raise_error(F.concat(F.lit(error + ": "), F.hex(F.col(keys[0]).cast("binary"))
                                          if dict(df.dtypes)[keys[0]] == "binary"
                                          else F.col(keys[0]).cast("string")))),
    )
    return checked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    return first_per_key(df, keys, [order_col], descending=True)
