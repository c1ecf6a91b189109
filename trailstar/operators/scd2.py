"""Type-2 slowly changing dimension merge.

A dimension row carries ``scd_start``, ``scd_end``, ``scd_version`` and ``scd_active``.  A merge
compares a snapshot with the active rows: new keys get version 1, keys whose tracked columns
changed get their active row closed and a new version, everything else (including keys absent
from the snapshot) is kept.  Each merge is one join of the snapshot with the active rows plus
one join of the dimension with the closed keys; nothing is updated in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.functions.expressions import differs, open_end
from trailstar.operators.keys import assign_dense_keys, max_key

SCD_COLUMNS = ["scd_start", "scd_end", "scd_version", "scd_active"]


def _ts(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value).cast("timestamp_ntz")


def initial_load(snapshot: DataFrame, key: str, values: list[str], sk_col: str,
                 scd_start, overrides: dict | None = None) -> DataFrame:
    """First load: one version-1, active row per snapshot row, keys 1..n by ``key``."""
    overrides = overrides or {}
    rows = snapshot.select(
        F.col(key),
        *[(overrides[c] if c in overrides else F.col(c)).alias(c) for c in values],
        _ts(scd_start).alias("scd_start"),
        open_end().alias("scd_end"),
        F.lit(1).alias("scd_version"),
        F.lit(True).alias("scd_active"),
    )
    keyed = assign_dense_keys(rows, [key], sk_col, start=0)
    return keyed.select(sk_col, key, *values, *SCD_COLUMNS)


def merge(dim: DataFrame, snapshot: DataFrame, key: str, values: list[str], tracked: list[str],
          load_ts, sk_col: str) -> DataFrame:
    """Merge one snapshot into a type-2 dimension at ``load_ts``; returns the whole new dimension.

    ``snapshot`` has one row per key.  New keys continue after the dimension's largest
    surrogate key, numbered in key order.  A ``load_ts`` earlier than the start of a row it
    would close fails the job.
    """
    t = _ts(load_ts)
    active = (dim.filter("scd_active")
              .select(F.col(key), F.col("scd_version").alias("_a_version"),
                      F.col("scd_start").alias("_a_start"),
                      *[F.col(c).alias(f"_a_{c}") for c in tracked]))
    joined = snapshot.join(active, key, "left")
    is_new = F.col("_a_version").isNull()
    changed = ~is_new & differs(tracked, [f"_a_{c}" for c in tracked])
    moving = joined.filter(is_new | changed).withColumn(
        "_guard",
        F.when(~is_new & (t < F.col("_a_start")),
               F.raise_error(F.lit("load time is earlier than the start of the row it closes"))),
    )
    new_rows = moving.select(
        F.col(key), *[F.col(c) for c in values],
        t.alias("scd_start"), open_end().alias("scd_end"),
        F.coalesce(F.col("_a_version") + 1, F.lit(1)).cast("int").alias("scd_version"),
        F.lit(True).alias("scd_active"),
        F.col("_a_version").alias("_closes"), F.col("_guard"),
    )
    staged = new_rows.checkpoint(eager=True)
    closes = (staged.filter(F.col("_closes").isNotNull())
              .select(F.col(key), F.col("_closes").alias("scd_version"), F.lit(True).alias("_close")))
    kept = (dim.join(closes, [key, "scd_version"], "left")
            .withColumn("scd_end", F.when(F.col("_close"), t).otherwise(F.col("scd_end")))
            .withColumn("scd_active", F.when(F.col("_close"), F.lit(False))
                        .otherwise(F.col("scd_active")))
            .select(sk_col, key, *values, *SCD_COLUMNS))
    keyed = assign_dense_keys(staged.drop("_closes", "_guard"), [key], sk_col,
                              start=max_key(dim, sk_col))
    return kept.unionByName(keyed.select(sk_col, key, *values, *SCD_COLUMNS))
