"""The found-treasure fact: key lookups, rejects and the load itself.

All lookups run in one plan over the distinct found logs.  Each is a left join, so a failed
lookup leaves a NULL key rather than dropping the row; the resolved rows are staged once and
split into facts (every key found) and rejects (first failed lookup).  Facts plus rejects
always equal the eligible logs.

Join strategy: the calendar is bounded by its date range and broadcast explicitly.  The user
dimension, treasure attributes and rain per month grow with the data.  They are counted and broadcast
while they are small, so that the logs, which are many more, stay where they are.  Beyond that
adaptive execution splits the hot hunter or treasure across tasks (skew join).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.functions import expressions as X
from trailstar.operators.keys import assign_dense_keys_to_ids
from trailstar.plans.weather import code_at, codes_by_month, rain_by_city_hour

FACT_COLUMNS = ["treasure_found_id", "log_id", "hunter_id", "dim_day_sk", "dim_treasure_type_sk",
                "dim_user_sk", "rain_id", "duration", "creation_date", "constant"]
REJECT_REASONS = ["unknown_user", "unknown_treasure_type", "unknown_day"]

#: Lookup tables of up to so many rows (about 50 MB in memory) are sent to every executor.
SMALL_ROWS = 300_000


def sent_if_small(lookup: DataFrame) -> DataFrame:
    """``lookup`` marked for a broadcast join, unless it has more than SMALL_ROWS rows."""
    return F.broadcast(lookup) if lookup.count() <= SMALL_ROWS else lookup


def treasure_attributes(treasures: DataFrame, profile: DataFrame, cities: DataFrame) -> DataFrame:
    """Per treasure: its type key and the trimmed name of its city (one row per treasure)."""
    c = cities.select(F.col("city_id").alias("city_city_id"), F.trim("city_name").alias("city_key"))
    return (treasures.select(F.col("id").alias("treasure_id"), "city_city_id")
            .join(profile.select("treasure_id", "treasure_type_sk"), "treasure_id", "left")
            .join(c, "city_city_id", "left")
            .select("treasure_id", "treasure_type_sk", "city_key"))


def resolve_found_logs(logs: DataFrame, dim_user: DataFrame, attributes: DataFrame,
                       dim_day: DataFrame, weather: DataFrame, load_ts: _dt.datetime,
                       logs_are_distinct: bool = False) -> DataFrame:
    """Every distinct found log with its looked-up keys (NULL where a lookup failed)."""
    found = logs if logs_are_distinct else logs.dropDuplicates(["id"])
    found = found.filter(F.col("log_type") == 2)
    u = dim_user.select(F.col("user_id").alias("_uid"), "user_sk", "scd_start", "scd_end",
                        "scd_version")
    in_version = ((F.col("hunter_id") == F.col("_uid")) & (F.col("log_time") < F.col("scd_end"))
                  & ((F.col("log_time") >= F.col("scd_start")) | (F.col("scd_version") == 1)))
    with_user = found.join(sent_if_small(u), in_version, "left")
    days = F.broadcast(dim_day.select(F.col("date").alias("_day"), "day_sk"))
    resolved = (with_user
                .join(sent_if_small(attributes), "treasure_id", "left")
                .withColumn("_day", F.to_date("session_start"))
                .join(days, "_day", "left")
                .withColumn("hour_ts", X.hour_of("log_time"))
                .withColumn("month", F.trunc("log_time", "month"))
                .join(sent_if_small(codes_by_month(rain_by_city_hour(weather), F.col("rain_id"))),
                      ["city_key", "month"], "left")
                .withColumn("rain_id", code_at("log_time")))
    return resolved.select(
        F.col("id").alias("log_id"), "hunter_id", "treasure_id",
        F.col("day_sk").alias("dim_day_sk"),
        F.col("treasure_type_sk").alias("dim_treasure_type_sk"),
        F.col("user_sk").alias("dim_user_sk"),
        F.coalesce(F.col("rain_id"), F.lit(3)).alias("rain_id"),
        X.elapsed_seconds("session_start", "log_time").alias("duration"),
        F.lit(load_ts).cast("timestamp_ntz").alias("creation_date"),
        F.lit(1).alias("constant"),
        "log_time", "session_start", "city_key", "hour_ts",
    )


def changed_values(before: DataFrame, now: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """Distinct ``key`` values of the rows that only one of two tables has, judged by ``columns``."""
    both = before.select(*columns, F.lit(-1).alias("_n")).unionByName(
        now.select(*columns, F.lit(1).alias("_n")))
    return (both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
            .select(*key).distinct())


def outdated(resolved: DataFrame, users: DataFrame, treasures: DataFrame,
             hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolved logs with a lookup in one of the changed ``users`` (user_id), ``treasures``
    (treasure_id) or ``hours`` of weather (city_key, hour_ts), and all other resolved logs."""
    users = users.select(F.col("user_id").alias("hunter_id"), F.lit(True).alias("_u"))
    flagged = (resolved
               .join(sent_if_small(users), "hunter_id", "left")
               .join(sent_if_small(treasures.withColumn("_t", F.lit(True))), "treasure_id", "left")
               .withColumn("month", F.trunc("hour_ts", "month"))
               .join(sent_if_small(codes_by_month(hours, F.lit(1))), ["city_key", "month"], "left"))
    changed = F.coalesce(F.col("_u"), F.col("_t"), code_at("hour_ts") == 1).isNotNull()
    return (flagged.filter(changed).select(*resolved.columns),
            flagged.filter(~changed).select(*resolved.columns))


def as_logs(resolved: DataFrame) -> DataFrame:
    """The visit logs that were resolved."""
    return resolved.select(F.col("log_id").alias("id"), "hunter_id", "treasure_id",
                           F.lit(2).alias("log_type"), "log_time", "session_start")


def find_totals(came: DataFrame, went: DataFrame | None = None,
                totals: DataFrame | None = None) -> DataFrame:
    """Finds and their duration per month, treasure type and rain, carried on from ``totals``.

    ``came`` and ``went`` are resolved logs; rejected ones do not count.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return accepted(rows).select(
            F.year("session_start").alias("year"), F.month("session_start").alias("month"),
            F.col("dim_treasure_type_sk").alias("treasure_type_sk"), "rain_id",
            F.lit(sign).cast("long").alias("finds"), (sign * F.col("duration")).alias("total_duration"))

    rows = signed(came, 1)
    if went is not None:
        rows = rows.unionByName(signed(went, -1)).unionByName(totals)
    return (rows.groupBy("year", "month", "treasure_type_sk", "rain_id")
            .agg(F.sum("finds").alias("finds"), F.sum("total_duration").alias("total_duration"))
            .filter("finds != 0"))


def accepted(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("dim_user_sk").isNotNull()
                           & F.col("dim_treasure_type_sk").isNotNull()
                           & F.col("dim_day_sk").isNotNull())


def rejects(resolved: DataFrame, *others: str) -> DataFrame:
    """Logs the fact drops, with the first failed lookup and ``others`` of their columns."""
    reason = (F.when(F.col("dim_user_sk").isNull(), "unknown_user")
              .when(F.col("dim_treasure_type_sk").isNull(), "unknown_treasure_type")
              .when(F.col("dim_day_sk").isNull(), "unknown_day"))
    return resolved.select("log_id", reason.alias("reason"), *others).filter(F.col("reason").isNotNull())


def number_facts(facts: DataFrame) -> DataFrame:
    """treasure_found_id = 1..n in ascending (unsigned byte) order of log id."""
    columns = [c for c in FACT_COLUMNS if c != "treasure_found_id"]
    keyed = assign_dense_keys_to_ids(facts.select(*columns), "log_id", "treasure_found_id")
    return keyed.select(*FACT_COLUMNS)
