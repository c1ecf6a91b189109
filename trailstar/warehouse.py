"""The lasting warehouse of a folder of raw tables, and the runs that load it.

Tables are stored below ``spark.trailstar.warehouse``, or below the shared working folder if that
is not set, in a folder that belongs to the source.  So the next run, also one in a new session,
finds what the last one wrote.  Each start is a run of its own, unless the last run over the
same input stopped half way: then the new start takes it up.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.session import checkpoint_root
from trailstar.sources.tables import table_path
from trailstar.store import TableStore

_RUNS = "_runs"


def warehouse_path(spark: SparkSession, source: str, name: str) -> str:
    root = spark.conf.get("spark.trailstar.warehouse", None) or checkpoint_root(spark)
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/trailstar-warehouse/{key}/{name}"


def warehouse(spark: SparkSession, source: str, name: str) -> TableStore:
    """The store called ``name`` for the raw tables in ``source``."""
    return TableStore(spark, warehouse_path(spark, source, name))


def replace_table(spark: SparkSession, source: str, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the new version of a warehouse table and return what was written."""
    store = warehouse(spark, source, "tables")
    store.write_snapshot(name, rows)
    return store.read(name)


def input_state(spark: SparkSession, source: str, tables: list[str]) -> str:
    """A name for the current files of ``tables``; it changes when files are added or rewritten."""
    # Without the column "content" this source lists files and reads none.
    files = spark.read.format("binaryFile").load([table_path(source, t) for t in tables]).select(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("f"))
    total = files.agg(F.sum("f"), F.count("*")).first()
    return hashlib.sha256(f"{total[0]}/{total[1]}".encode()).hexdigest()[:12]


def open_run(store: TableStore, state: str) -> str:
    """Id of a new run, or of the last one if it had the same input and did not finish."""
    started = [r["tag"] for r in store._entries(_RUNS, "started")]
    finished = {r["tag"] for r in store._entries(_RUNS, "finished")}
    if started and started[-1] not in finished and started[-1].startswith(state):
        return started[-1]
    run_id = f"{state}-{uuid.uuid4().hex[:8]}"
    store._commit(_RUNS, "started", "", run_id, 0)
    return run_id


def close_run(store: TableStore, run_id: str) -> None:
    store._commit(_RUNS, "finished", "", run_id, 0)


def finished_run(store: TableStore, state: str) -> str | None:
    """The last finished run over the same input."""
    runs = [r["tag"] for r in store._entries(_RUNS, "finished") if r["tag"].startswith(state)]
    return runs[-1] if runs else None
