"""Streaming loads: facts, hourly find counts, weather rows, sales facts and the user dimension.

Late and repeated rows need no watermark here: each micro-batch is checked against the
stored table (anti-join on its key), so a row is added once however late it arrives, and the
state is the stored table itself rather than an in-memory store that would grow forever.
Only stored rows in the batch's own range of dates or ids are read: Parquet's statistics let Spark
skip the files of all other batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.functions import expressions as X
from trailstar.operators.dedupe import first_per_key
from trailstar.plans import facts, sales, users, weather
from trailstar.store import TableStore
from trailstar.streaming.runner import run_until_caught_up

STREAM_FACT_COLUMNS = ["log_id", "hunter_id", "dim_day_sk", "dim_treasure_type_sk", "dim_user_sk",
                       "rain_id", "duration", "constant", "creation_date"]


def _seen(store: TableStore, table: str, batch: DataFrame, column: str) -> DataFrame | None:
    """Stored rows whose ``column`` lies between its smallest and largest value in ``batch``.

    Rows without a value are always read.
    """
    stored = store.read_appended(table)
    if stored is None:
        return None
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return stored.filter(F.col(column).between(low, high) | F.col(column).isNull())


def _unseen(batch: DataFrame, seen: DataFrame | None, key: str) -> DataFrame:
    return batch if seen is None else batch.join(seen.select(key), key, "left_anti")


def stream_fact_treasure_found(logs: DataFrame, star, treasures: DataFrame, cities: DataFrame,
                               store: TableStore, checkpoint: str) -> DataFrame:
    """Append facts per micro-batch of visit logs; ids already appended (or rejected) are
    dropped, so the final table has one row per found log id."""
    attributes = facts.treasure_attributes(treasures, star.treasure_profile, cities)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags("fact_stream"):
            return
        # Copies of a log share its time, so they share this date.
        found = (batch.filter(F.col("log_type") == 2).dropDuplicates(["id"])
                 .withColumnRenamed("id", "log_id").withColumn("log_date", F.to_date("log_time")))
        new = _unseen(found, _seen(store, "fact_stream", found, "log_date"), "log_id")
        new = _unseen(new, _seen(store, "fact_stream_rejects", found, "log_date"), "log_id")
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        resolved = facts.resolve_found_logs(new.withColumnRenamed("log_id", "id"), star.dim_user,
                                            attributes, star.dim_day, star.weather_history, now,
                                            logs_are_distinct=True)
        # Only what is stored is staged, so that a batch takes little room.
        resolved = resolved.withColumn("log_date", F.to_date("log_time")).select(
            *STREAM_FACT_COLUMNS, "log_date").checkpoint(eager=True)
        store.append("fact_stream_rejects", facts.rejects(resolved, "log_date"), tag)
        store.append("fact_stream",
                     facts.accepted(resolved).select(*STREAM_FACT_COLUMNS, "log_date"), tag)

    run_until_caught_up(logs, batch_fn, checkpoint)
    out = store.read_appended("fact_stream")
    return out.drop("log_date") if out is not None else logs.sparkSession.createDataFrame(
        [], "log_id binary, hunter_id binary, dim_day_sk int, dim_treasure_type_sk int, "
            "dim_user_sk long, rain_id int, duration long, constant int, creation_date timestamp_ntz")


def stream_hourly_finds(logs: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep a stored table of (window_start, finds, finders) up to date per micro-batch.

    New found logs (ids not seen before) are appended to a seen-log table; only the windows
    they touch are recounted from it and swapped into a new snapshot of the window table.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags("hourly_finds"):
            return
        found = (batch.filter(F.col("log_type") == 2).dropDuplicates(["id"])
               .select(X.hour_of("log_time").alias("window_start"), "id", "hunter_id",
                       F.to_date("log_time").alias("log_date")))
        new = _unseen(found, _seen(store, "hourly_seen", found, "log_date"), "id")
        store.append("hourly_seen", new, tag)
        seen = _seen(store, "hourly_seen", found, "log_date")
        # All windows of the batch: after a stop its logs may be stored, but not their counts.
        touched = found.select("window_start").distinct()
        recounted = (seen.join(touched, "window_start").groupBy("window_start")
                     .agg(F.count(F.lit(1)).alias("finds"),
                          F.count_distinct("hunter_id").alias("finders")))
        if store.has("hourly_finds"):
            kept = store.read("hourly_finds").join(touched, "window_start", "left_anti")
            recounted = kept.unionByName(recounted)
        store.write_snapshot("hourly_finds", recounted, tag)

    run_until_caught_up(logs, batch_fn, checkpoint)
    if not store.has("hourly_finds"):
        return logs.sparkSession.createDataFrame([], "window_start timestamp_ntz, finds long, "
                                                     "finders long")
    return store.read("hourly_finds")


def stream_weather_history(responses: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Parse each micro-batch of landed responses into hourly rows; each request id once."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags("weather_stream"):
            return
        new = _unseen(batch.dropDuplicates(["request_id"]),
                      _seen(store, "weather_stream", batch, "request_id"), "request_id")
        store.append("weather_stream", weather.weather_history(new), tag)

    run_until_caught_up(responses, batch_fn, checkpoint)
    out = store.read_appended("weather_stream")
    return out if out is not None else responses.sparkSession.createDataFrame(
        [], "request_id long, date timestamp_ntz, day int, hour int, city string, "
            "weather_code int, weather_type string")


def stream_sales_fact_append(orders: DataFrame, dim_date: DataFrame, dim_rep: DataFrame,
                             store: TableStore, checkpoint: str) -> DataFrame:
    """Insert-only sales fact whose result does not depend on how orders fall into batches.

    Of all deliveries of an order the smallest (order_date, amount, customer_name) counts.  A batch adds
    its smallest row of each order unless a row at most as small is stored.  Stored rows never
    change; the result shows the smallest of each order, if its lookups succeed.
    """
    order = ["order_date", "amount", "customer_name"]

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in store.committed_tags("sales_stream"):
            return
        rows = sales.resolve_orders(sales.candidate_orders(batch, None), dim_date, dim_rep)
        stored = _seen(store, "sales_stream", rows, "order_id")
        if stored is not None:
            both = rows.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0)))
            rows = first_per_key(both, ["order_id"], [*order, "_new"]).filter("_new = 1").drop("_new")
        store.append("sales_stream", rows, tag)

    run_until_caught_up(orders, batch_fn, checkpoint)
    stored = store.read_appended("sales_stream")
    if stored is None:
        return orders.sparkSession.createDataFrame(
            [], "sales_id long, dim_date_sk int, dim_salesrep_sk long, revenue_mv decimal(18,2), "
                "count_mv int")
    return sales.sales_facts(first_per_key(stored, ["order_id"], order))


def stream_user_dimension(spark: SparkSession, hunters: DataFrame, raw, store: TableStore,
                          checkpoint: str) -> DataFrame:
    """Merge each hunter extract into the type-2 user dimension as it arrives.

    Extracts are applied in ascending date order; one already applied (or older than the
    last applied) changes nothing.  Each applied extract is a committed snapshot.
    """
    logs = users.distinct_logs(raw.treasure_log)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        dates = users.extract_dates(batch)
        for e in dates:
            tag = f"extract={e.isoformat()}"
            applied = sorted(t for t in store.committed_tags("dim_user") if t.startswith("extract="))
            if tag in applied or (applied and tag < applied[-1]):
                continue
            profile = users.profiles(batch.filter(F.col("extract_date") == F.lit(e)), raw.cities,
                                     raw.countries, raw.treasures, logs, dates=[e],
                                     strict=True).drop("extract_date")
            if store.has("dim_user"):
                dim = users.dim_user_merge(store.read("dim_user"), profile, e)
            else:
                dim = users.dim_user_initial(profile)
            store.write_snapshot("dim_user", dim, tag)

    run_until_caught_up(hunters, batch_fn, checkpoint)
    return store.read("dim_user")
