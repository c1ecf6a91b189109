"""Treasure-side dimensions: treasure types, rain, the type summary and per-treasure profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Domains of the treasure-type dimension.
DIFFICULTIES = (0, 4)
TERRAINS = (0, 4)
SIZES = (1, 3)
VISIBILITIES = (0, 2)

# The three members of the rain dimension.
RAIN_MEMBERS = [(1, "No Rain"), (2, "With Rain"), (3, "Unknown")]


def treasure_type_key(difficulty, terrain, size, visibility) -> F.Column:
    """45*difficulty + 9*terrain + 3*(size-1) + visibility + 1 inside the domains, else NULL."""
    d, t, s, v = (F.col(c) if isinstance(c, str) else c for c in (difficulty, terrain, size, visibility))
    inside = (d.between(*DIFFICULTIES) & t.between(*TERRAINS) & s.between(*SIZES)
              & v.between(*VISIBILITIES))
    return F.when(inside, (d * 45 + t * 9 + (s - 1) * 3 + v + 1).cast("int"))


def dim_treasure_type(spark: SparkSession) -> DataFrame:
    """All 225 combinations, keys 1..225 in nesting order difficulty, terrain, size, visibility.

    Generated from one range with integer arithmetic, so it needs no join.
    """
    n_v = VISIBILITIES[1] - VISIBILITIES[0] + 1
    n_s = SIZES[1] - SIZES[0] + 1
    n_t = TERRAINS[1] - TERRAINS[0] + 1
    n_d = DIFFICULTIES[1] - DIFFICULTIES[0] + 1
    i = F.col("id")
    rows = spark.range(n_d * n_t * n_s * n_v, numPartitions=1).select(
        (i / (n_t * n_s * n_v)).cast("int").alias("difficulty_i"),
        ((i / (n_s * n_v)).cast("int") % n_t).alias("terrain_i"),
        ((i / n_v).cast("int") % n_s).alias("size_i"),
        (i % n_v).cast("int").alias("visibility_i"),
    )
    out = rows.select(
        (F.col("difficulty_i") + DIFFICULTIES[0]).cast("int").alias("difficulty"),
        (F.col("terrain_i") + TERRAINS[0]).cast("int").alias("terrain"),
        (F.col("size_i") + SIZES[0]).cast("int").alias("size"),
        (F.col("visibility_i") + VISIBILITIES[0]).cast("int").alias("visibility"),
    )
    return out.select(treasure_type_key("difficulty", "terrain", "size", "visibility")
                      .alias("treasure_type_sk"), "difficulty", "terrain", "size", "visibility")


def treasure_type_filter(dim: DataFrame, difficulty: int = 0, terrain: int = 0) -> DataFrame:
    """Types with the given difficulty and terrain."""
    return dim.filter((F.col("difficulty") == difficulty) & (F.col("terrain") == terrain))


def dim_rain(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RAIN_MEMBERS, "rain_id int, rain_category string")


def treasure_type_summary(dim: DataFrame) -> DataFrame:
    """Per (difficulty, terrain): number of types and total visibility, NULL counted as 0."""
    return dim.groupBy("difficulty", "terrain").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum(F.coalesce(F.col("visibility").cast("double"), F.lit(0.0))).alias("total_visibility"),
    )


def treasure_profile(treasures: DataFrame, treasure_stages: DataFrame, stages: DataFrame) -> DataFrame:
    """Per treasure: linked stage count, highest visibility and the matching type key.

    Bridge rows that repeat a stage count once.  A treasure without a stage, with more than
    three, with no visibility or with a difficulty or terrain outside the domain gets no key.
    """
    links = (treasure_stages.dropDuplicates(["stages_id"])
             .join(stages.select(F.col("id").alias("stages_id"), "visibility"), "stages_id"))
    per_treasure = links.groupBy("treasure_id").agg(
        F.count_distinct("stages_id").alias("stage_count"),
        F.max("visibility").alias("max_visibility"),
    )
    out = (treasures.select(F.col("id").alias("treasure_id"), "difficulty", "terrain")
           .join(per_treasure, "treasure_id", "left")
           .withColumn("stage_count", F.coalesce(F.col("stage_count"), F.lit(0)).cast("long")))
    return out.select(
        "treasure_id", "stage_count", "max_visibility",
        treasure_type_key("difficulty", "terrain", "stage_count", "max_visibility")
        .alias("treasure_type_sk"),
    )
