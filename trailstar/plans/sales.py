"""The sales star: calendar, type-2 rep dimension, incremental fact and its rejects."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.operators import history, scd2
from trailstar.operators.dedupe import first_per_key, latest_per_key, one_version_per_key
from trailstar.operators.keys import assign_dense_keys

REP_VALUES = ["name", "office"]
REP_TRACKED = ["office"]
REP_COLUMNS = ["sales_rep_sk", "sales_rep_id", *REP_VALUES, *scd2.SCD_COLUMNS]
DEFAULT_LOADED_BEFORE = _dt.date(2025, 1, 1)
SALES_FACT_COLUMNS = ["sales_id", "dim_date_sk", "dim_salesrep_sk", "revenue_mv", "count_mv"]


def rep_extract_dates(sales_reps: DataFrame) -> list[_dt.date]:
    return sorted(r[0] for r in sales_reps.select("extract_date").distinct().collect())


def rep_versions(sales_reps: DataFrame, upto: _dt.date | None = None) -> DataFrame:
    """All versions from the extracts up to ``upto`` (default all); only the office is tracked.

    Exact repeats count once; two different rows for one rep in an extract fail.
    """
    rows = one_version_per_key(
        sales_reps.select("extract_date", "sales_rep_id", *REP_VALUES), ["extract_date", "sales_rep_id"],
        "extract holds two different rows for one rep")
    if upto is not None:
        rows = rows.filter(F.col("extract_date") <= F.lit(upto))
    return history.versions(rows, "sales_rep_id", REP_VALUES, REP_TRACKED,
                            F.date_add("extract_date", 1).cast("timestamp_ntz"))


def _numbered(versions: DataFrame) -> DataFrame:
    """Keys 1..n by first appearance, so that no later extract changes one."""
    return assign_dense_keys(versions, ["_extract", "sales_rep_id"], "sales_rep_sk")


def dim_sales_rep(sales_reps: DataFrame, upto: _dt.date | None = None) -> DataFrame:
    """The rep dimension after the extract ``upto`` (default the latest)."""
    return history.current(_numbered(rep_versions(sales_reps, upto))).select(*REP_COLUMNS)


def dim_sales_rep_by_extract(sales_reps: DataFrame) -> DataFrame:
    """The rep dimension after each extract, told apart by ``extract_date``."""
    rows = _numbered(rep_versions(sales_reps))
    return history.by_extract(rows, rep_extract_dates(sales_reps)).select("extract_date", *REP_COLUMNS)


def latest_rep_extract(sales_reps: DataFrame) -> DataFrame:
    """The row with the greatest extract date per rep."""
    return latest_per_key(sales_reps.dropDuplicates(), ["sales_rep_id"], "extract_date")


def candidate_orders(rep_orders: DataFrame, loaded_before: _dt.date | None) -> DataFrame:
    """Orders not loaded yet, one row each: the smallest (order_date, amount, customer_name),
    NULLs last.  Orders with any row dated before ``loaded_before`` count as loaded."""
    orders = rep_orders
    if loaded_before is not None:
        loaded = (rep_orders.filter(F.col("order_date") < F.lit(loaded_before))
                  .select("order_id").distinct())
        orders = rep_orders.join(loaded, "order_id", "left_anti")
    return first_per_key(orders, ["order_id"], ["order_date", "amount", "customer_name"])


def resolve_orders(orders: DataFrame, dim_date: DataFrame, dim_rep: DataFrame) -> DataFrame:
    """Orders with their date key and the key of the rep's active row (NULL when missing)."""
    days = F.broadcast(dim_date.select(F.col("date").alias("order_date"), "date_sk"))
    reps = dim_rep.filter("scd_active").select("sales_rep_id", "sales_rep_sk")
    return (orders.join(days, "order_date", "left").join(reps, "sales_rep_id", "left")
            .select("order_id", "order_date", "sales_rep_id", "amount", "customer_name",
                    F.col("date_sk").alias("dim_date_sk"),
                    F.col("sales_rep_sk").alias("dim_salesrep_sk")))


def sales_facts(resolved: DataFrame) -> DataFrame:
    ok = resolved.filter(F.col("dim_date_sk").isNotNull() & F.col("dim_salesrep_sk").isNotNull())
    return ok.select(F.col("order_id").alias("sales_id"), "dim_date_sk", "dim_salesrep_sk",
                     F.col("amount").alias("revenue_mv"), F.lit(1).alias("count_mv"))


def sales_rejects(resolved: DataFrame) -> DataFrame:
    reason = (F.when(F.col("dim_date_sk").isNull(), "unknown_date")
              .when(F.col("dim_salesrep_sk").isNull(), "unknown_rep"))
    return resolved.select("order_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def new_facts(facts: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Facts whose sales_id is not in ``existing``: an append of these never duplicates."""
    if existing is None:
        return facts
    return facts.join(existing.select("sales_id"), "sales_id", "left_anti")


def revenue_by_office_quarter(facts: DataFrame, dim_date: DataFrame, dim_rep: DataFrame) -> DataFrame:
    d = F.broadcast(dim_date.select(F.col("date_sk").alias("dim_date_sk"), "year", "quarter"))
    r = dim_rep.select(F.col("sales_rep_sk").alias("dim_salesrep_sk"), "office")
    return (facts.join(d, "dim_date_sk").join(r, "dim_salesrep_sk")
            .groupBy("year", "quarter", "office")
            .agg(F.sum("revenue_mv").cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))
