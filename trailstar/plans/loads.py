"""Entry points for the two warehouse loads, with per-table row counts."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from trailstar.plans import calendar, sales
from trailstar.plans.geocaching import GeocachingLoad
from trailstar.sources.tables import RawTables
from trailstar.store import TableStore

# Stored table of each step and the name the load reports it under.
GEOCACHING_TABLES = [
    ("dim_day", "dim_day"), ("dim_treasure_type", "dim_treasure_type"), ("dim_rain", "dim_rain"),
    ("treasure_type_summary", "treasure_type_summary"), ("dim_user_history", "dim_user"),
    ("weather_history", "weather_history"), ("fact_treasure_found", "fact_treasure_found"),
    ("fact_rejects", "fact_rejects"),
]


def run_geocaching_load(spark: SparkSession, raw: RawTables, store: TableStore,
                        run_id: str = "run", load_ts: _dt.datetime | None = None) -> DataFrame:
    """Load every table in dependency order (resuming a stopped run) and report row counts."""
    GeocachingLoad(spark, raw, store, run_id=run_id, load_ts=load_ts).run()
    return spark.createDataFrame(list(table_rows(store, run_id).items()), "table_name string, rows long")


def table_rows(store: TableStore, run_id: str) -> dict[str, int]:
    """Rows of every reported table that a run wrote."""
    return {reported: int(store.entry(stored, run_id)["rows"]) for stored, reported in GEOCACHING_TABLES}


def run_sales_load(spark: SparkSession, raw: RawTables, store: TableStore,
                   loaded_before: _dt.date | None = sales.DEFAULT_LOADED_BEFORE,
                   run_id: str = "run") -> DataFrame:
    """Calendar, rep history, then the incremental fact and its rejects.

    The fact is append-only: new rows are anti-joined against every committed batch before
    they are written, so a rerun, or a restart after a stop, adds nothing twice.
    """
    if not store.entry("dim_date", run_id):
        store.write_snapshot("dim_date", calendar.dim_day_quarter(raw.rep_orders), run_id)
    dim_date = store.read("dim_date")
    if not store.entry("dim_sales_rep", run_id):
        store.write_snapshot("dim_sales_rep", sales.dim_sales_rep(raw.sales_reps), run_id)
    reps = store.read("dim_sales_rep")
    resolved = sales.resolve_orders(sales.candidate_orders(raw.rep_orders, loaded_before),
                                    dim_date, reps).checkpoint(eager=True)
    existing = store.read_appended("fact_sales")
    added = sales.new_facts(sales.sales_facts(resolved), existing)
    new_rows = store.append("fact_sales", added, tag=f"{run_id}-{uuid.uuid4().hex[:8]}")
    store.write_snapshot("fact_sales_rejects", sales.sales_rejects(resolved), run_id)
    rows = [("dim_date", store.entry("dim_date", run_id)["rows"]),
            ("dim_sales_rep", store.entry("dim_sales_rep", run_id)["rows"]),
            ("fact_sales_new", new_rows),
            ("fact_sales_rejects", store.entry("fact_sales_rejects", run_id)["rows"])]
    return spark.createDataFrame([(n, int(r)) for n, r in rows], "table_name string, rows long")
