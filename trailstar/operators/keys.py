"""Dense, stable surrogate keys.

A global ``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` alone depends on how the input is split.  Here rows are
range-partitioned and sorted on a unique order key, checkpointed once so the split is fixed,
counted per partition, and numbered as partition offset plus position.  The result equals the
global rank by the order key, so it does not depend on file or task layout, and no step holds
more than one partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstar.session import checkpoint_root


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, start: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start+1 .. start+n in ascending order of ``order_cols``.

    ``order_cols`` must be unique per row for the numbering to be reproducible.  Binary
    columns order by unsigned bytes.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    staged = (ordered.checkpoint(eager=True)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["count"]) for r in staged.groupBy("_pid").count().collect())
    offsets, running = [], int(start)
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    # One row per partition: the size of this broadcast is bounded by the partition count.
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    keyed = staged.join(F.broadcast(offset_df), "_pid")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (keyed.withColumn(key_col, F.col("_offset") + local + F.lit(1))
            .drop("_pid", "_pos", "_offset"))


#: Ids that begin with the same two bytes are numbered in one task, up to so many of them.
LARGEST_GROUP = 1_000_000


def assign_dense_keys_to_ids(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Add ``key_col`` = 1 .. n in ascending order of the binary column ``id_col``.

    Ids are counted by their first two bytes, so a row's key is the number of ids in earlier groups plus
    its place in its own.  Rows are shuffled once and not staged, but ``df`` is read twice, so it must be
    a stored table.  If too many ids begin alike, ``assign_dense_keys`` splits them by range instead.
    """
    grouped = df.withColumn("_group", F.coalesce(F.substring(id_col, 1, 2), F.lit(b"")))
    counts = grouped.groupBy("_group").agg(F.count("*").alias("_n")).checkpoint(eager=True)
    if (counts.agg(F.max("_n")).first()[0] or 0) > LARGEST_GROUP:
        return assign_dense_keys(df, [id_col], key_col)
    # At most 65,537 rows, whatever the size of the table.
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(id_col))
    return (grouped.withColumn("_place", place).join(F.broadcast(offsets), "_group")
            .withColumn(key_col, F.col("_offset") + F.col("_place")).drop("_group", "_place", "_offset"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def assign_lasting_keys(store, table_name: str, df: DataFrame, identity: list[str],
                        key_col: str) -> DataFrame:
    """Add ``key_col``: the key that a row's ``identity`` has for good.

    Keys lie in the appended table ``table_name`` of ``store``.  Identities without a key get new ones
    above all others, which are stored before anyone can use them; so neither a rebuild nor a stop
    half way gives a key twice or changes one.
    """
    known = store.read_appended(table_name)
    new = df.select(*identity).distinct()
    if known is not None:
        new = new.join(known, identity, "left_anti")
    start = 0 if known is None else max_key(known, key_col)
    store.append(table_name, assign_dense_keys(new, identity, key_col, start), uuid.uuid4().hex)
    return df.join(store.read_appended(table_name), identity)
