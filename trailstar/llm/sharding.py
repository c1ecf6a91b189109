"""Shards of near-equal size whose groups stay together, by longest processing time first.

The largest group goes to the least loaded shard, then the next largest, and so on, with the
loads in a heap.  Only items that matter one by one reach the heap: a group larger than a
small share of the whole is an item of its own, and all smaller groups are first packed into
bundles of about that share.  So the heap sees a bounded number of items however many groups
there are, and the shards differ by no more than about one bundle, unless a single group is
larger than a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trailstar.session import scratch_path

#: Items per shard that the heap handles: a bundle is this part of a mean shard.
ITEMS_PER_SHARD = 500


def assign_least_loaded(sizes: list[tuple], shards: int) -> list[tuple]:
    """(item, shard) for (item, size) pairs: largest first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_groups(rows: DataFrame, size: str, group: str, shards: int) -> DataFrame:
    """``rows`` with a ``shard`` column; rows with equal ``group`` (null is a value) share one.

    ``size`` is a column of positive whole numbers.  An empty table stays empty.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_size"))
    path = scratch_path(spark, "shard-groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    total = groups.agg(F.sum("_size")).first()[0] or 0
    share = max(1, total // (shards * ITEMS_PER_SHARD))
    # Small groups are dealt to buckets of about one share by hash; the hash also names them.
    buckets = max(1, min(shards * ITEMS_PER_SHARD, total // share))
    item = F.when(F.col("_size") > share, F.struct(
        F.lit(True).alias("alone"), F.xxhash64("_group").alias("key"))).otherwise(F.struct(
            F.lit(False).alias("alone"), F.pmod(F.xxhash64("_group"), F.lit(buckets)).alias("key")))
    items = groups.withColumn("_item", item)
    # At most total/share groups are larger than a share, and there are as many buckets.
    sizes = [((r[0]["alone"], r[0]["key"]), r[1])
             for r in items.groupBy("_item").agg(F.sum("_size")).collect()]
    placed = spark.createDataFrame([(*i, s) for i, s in assign_least_loaded(sizes, shards)],
                                   "_alone boolean, _key long, shard int")
    where = (items.select("_group", F.col("_item.alone").alias("_alone"),
                          F.col("_item.key").alias("_key"))
             .join(F.broadcast(placed), ["_alone", "_key"]).select("_group", "shard"))
    return (rows.join(where, rows[group].eqNullSafe(where["_group"]), "left").drop("_group"))


def number_within_shards(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps in each ``shard``, in the given order.

    Rows are dealt by ranges of (shard, order), written once so that their places are fixed,
    and numbered from counts per range, so a large shard is spread over many tasks.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "shard-slots")
    (rows.repartitionByRange(parts, "shard", *order).sortWithinPartitions("shard", *order)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path)
    counts = placed.groupBy("shard", "_part").agg(F.min("_at").alias("_first"),
                                                  F.count("*").alias("_n"))
    # One row per range and shard: its size is bounded by the number of partitions.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (placed.join(F.broadcast(starts.drop("_n")), ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_part", "_at", "_first", "_before"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in a shard: near-equal bytes, equal texts together.

    A document's size is the UTF-8 length of its text plus one, so null and empty texts count
    one; null and empty texts are different texts.  Repeated rows get a slot each.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        # A text's 128-bit name; if two texts ever shared one they would only stay together.
        F.md5(F.col("text").cast("binary")).alias("_text"))
    placed = shard_groups(sized, "size", "_text", shards).drop("_text")
    return number_within_shards(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
