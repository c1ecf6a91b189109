"""Type-2 history of all extracts in one pass.

A version starts where a tracked column differs from the extract in which the key was seen last,
so all versions follow from comparing each row with the one before it.  That is one shuffle by key,
with at most one row per extract in each group, however many extracts there are; merging extract by
extract rewrites the whole dimension each time.  Both give the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstar.functions.expressions import differs, open_end

_STEPS = ["_extract", "_next_extract", "_next_start"]


def versions(snapshots: DataFrame, key: str, values: list[str], tracked: list[str],
             start: Column) -> DataFrame:
    """Every version of every key from ``snapshots``, which has one row per ``extract_date`` and key.

    A key that an extract lacks keeps its version.  ``start`` says when a version that begins with
    a row starts.  Besides key, values, scd_start and scd_version the result says in which extract
    the version begins and in which it ends; ``current``, ``by_extract`` make dimensions of it.
    """
    seen = Window.partitionBy(key).orderBy("extract_date")
    before = [F.lag(c).over(seen).alias(f"_was_{c}") for c in tracked]
    rows = snapshots.select("extract_date", key, *values, start.alias("scd_start"),
                            F.row_number().over(seen).alias("_nth"), *before)
    begun = rows.filter((F.col("_nth") == 1) | differs(tracked, [f"_was_{c}" for c in tracked]))
    return begun.select(
        key, *values, "scd_start", F.row_number().over(seen).cast("int").alias("scd_version"),
        F.col("extract_date").alias("_extract"), F.lead("extract_date").over(seen).alias("_next_extract"),
        F.lead("scd_start").over(seen).alias("_next_start"))


def _closed(rows: DataFrame, ended: Column) -> DataFrame:
    return (rows.withColumn("scd_end", F.when(ended, F.col("_next_start")).otherwise(open_end()))
            .withColumn("scd_active", ~ended))


def current(history: DataFrame) -> DataFrame:
    """The dimension after the last extract."""
    return _closed(history, F.col("_next_extract").isNotNull()).drop(*_STEPS)


def by_extract(history: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """The dimension after each extract, told apart by ``extract_date``."""
    later = F.filter(F.array(*map(F.lit, dates)), lambda e: e >= F.col("_extract"))
    rows = history.withColumn("extract_date", F.explode(later))
    ended = F.coalesce(F.col("_next_extract") <= F.col("extract_date"), F.lit(False))
    return _closed(rows, ended).drop(*_STEPS)
