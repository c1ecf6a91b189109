"""Treasure documents: the treasure, its city, country and one stage, nested as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGE_FIELDS = ["container_size", "description", "latitude", "longitude", "sequence_number",
                "type", "visibility"]


def treasure_stage_flat(treasures: DataFrame, cities: DataFrame, countries: DataFrame,
                        treasure_stages: DataFrame, stages: DataFrame) -> DataFrame:
    """One row per distinct (treasure, stage) link with city and country; inner joins."""
    t = treasures.select(F.col("id").alias("treasure_id"), "difficulty", "terrain", "city_city_id")
    c = cities.select(F.col("city_id").alias("city_city_id"), "city_name", "country_code")
    k = countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"),
                         F.col("code3"))
    links = treasure_stages.select("treasure_id", F.col("stages_id").alias("stage_id")).distinct()
    s = stages.select(F.col("id").alias("stage_id"), *STAGE_FIELDS)
    j = t.join(c, "city_city_id").join(k, "country_code").join(links, "treasure_id").join(s, "stage_id")
    return j.select("treasure_id", "difficulty", "terrain", "city_name", "country_name",
                    F.col("code3").alias("country_code"), "stage_id", *STAGE_FIELDS)


def treasure_documents(flat: DataFrame) -> DataFrame:
    """One JSON document per flat row; the id as lower-case hex, stage fields nested."""
    doc = F.to_json(F.struct(
        F.lower(F.hex("treasure_id")).alias("treasure_id"), "difficulty", "terrain", "city_name",
        "country_name", "country_code", F.struct(*STAGE_FIELDS).alias("stage")))
    return flat.select("treasure_id", "stage_id", "city_name", doc.alias("document"))


def write_documents(docs: DataFrame, path: str, partitions: int | None = None) -> None:
    """JSON lines split into ranges of city_name, each file sorted by city_name."""
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(n, "city_name").sortWithinPartitions("city_name")
     .select("document").write.mode("overwrite").text(path))
