"""Calendar dimensions: one row per day, generated from the data's first day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.functions import expressions as X


def calendar_days(start_df: DataFrame, start_col: str, end: str, key_col: str) -> DataFrame:
    """One row per date from the single-row ``start_df[start_col]`` to ``end``, both inclusive.

    Empty when the start is NULL or after the end (``sequence`` would otherwise count down).
    The calendar's size is bounded by the date range, not by the data.
    """
    end_d = F.lit(end).cast("date")
    bounds = start_df.select(F.col(start_col).cast("date").alias("_s")).filter(
        F.col("_s").isNotNull() & (F.col("_s") <= end_d))
    days = bounds.select("_s", F.explode(F.sequence(F.col("_s"), end_d)).alias("date"))
    return days.select(
        (F.datediff("date", "_s") + 1).cast("int").alias(key_col),
        "date",
        F.dayofmonth("date").alias("day_of_month"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        X.monday_based_weekday("date").alias("day_of_week"),
        F.dayofyear("date").alias("day_of_year"),
        X.weekday_name("date").alias("weekday"),
        X.month_name("date").alias("month_name"),
    )


def dim_day(treasure_log: DataFrame, end: str = "2100-01-01") -> DataFrame:
    """Geocaching calendar: from the date of the earliest found log (log_type 2) to ``end``."""
    start = (treasure_log.filter((F.col("log_type") == 2) & F.col("log_time").isNotNull())
             .agg(F.min("log_time").alias("start")))
    days = calendar_days(start, "start", end, "day_sk")
    return days.withColumn("season", X.season("month"))


def dim_day_quarter(rep_orders: DataFrame, end: str = "2040-01-01") -> DataFrame:
    """Sales calendar: from the earliest order date to ``end``, with quarter."""
    start = rep_orders.agg(F.min("order_date").alias("start"))
    days = calendar_days(start, "start", end, "date_sk")
    return days.withColumn("quarter", X.quarter_of_month("month"))
