"""Literal rows appended to lookup tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.store import TableStore


def append_literal_rows(table: DataFrame, literals: list[tuple], key: str) -> dict[str, DataFrame]:
    """``table`` plus each literal whose key is new and not repeated earlier in the list.

    Returns ``table`` (the appended result), ``added`` and ``rejected`` (with a reason).
    """
    spark = table.sparkSession
    cols = table.columns
    schema = ", ".join(f"{c} {t}" for c, t in table.dtypes)
    lit = spark.createDataFrame([(*row, i) for i, row in enumerate(literals)],
                                f"{schema}, _pos int")
    first = lit.groupBy(key).agg(F.min("_pos").alias("_first"))
    lit = lit.join(first, key)
    exists = table.select(key).distinct().withColumn("_exists", F.lit(True))
    lit = lit.join(exists, key, "left")
    reason = (F.when(F.col("_exists"), "code exists")
              .when(F.col("_pos") != F.col("_first"), "repeated in list"))
    judged = lit.withColumn("reason", reason)
    added = judged.filter(F.col("reason").isNull()).select(*cols)
    rejected = judged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return {"table": table.select(*cols).unionByName(added), "added": added, "rejected": rejected}


def append_to_stored(store: TableStore, name: str, source: DataFrame, literals: list[tuple],
                     key: str) -> DataFrame:
    """Append literals to the stored table ``name``, which also takes over new keys of ``source``.

    Rows appended earlier stay.  Rejected literals are appended to ``<name>_rejected``.
    """
    stored = store.read_appended(name)
    new = source if stored is None else source.join(stored.select(key), key, "left_anti")
    store.append(name, new.select(*source.columns), uuid.uuid4().hex)
    parts = append_literal_rows(store.read_appended(name), literals, key)
    store.append(f"{name}_rejected", parts["rejected"], uuid.uuid4().hex)
    store.append(name, parts["added"], uuid.uuid4().hex)
    return store.read_appended(name)
