"""Star-schema reports over the found-treasure fact.

Each report joins the fact to the dimensions it needs and aggregates; Spark aggregates
partially before the shuffle, so the shuffled data is one row per group per task.  The
treasure-type, rain and calendar dimensions are bounded by fixed domains or a date range and
are broadcast explicitly; the user dimension grows with the data and is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.functions import expressions as X
from trailstar.plans.geocaching import GeocachingStar


def _with_type(star: GeocachingStar, fact: DataFrame | None = None) -> DataFrame:
    f = star.fact if fact is None else fact
    t = F.broadcast(star.dim_treasure_type.withColumnRenamed("treasure_type_sk",
                                                             "dim_treasure_type_sk"))
    return f.join(t, "dim_treasure_type_sk")


def _with_day(star: GeocachingStar, fact: DataFrame) -> DataFrame:
    d = F.broadcast(star.dim_day.withColumnRenamed("day_sk", "dim_day_sk"))
    return fact.join(d, "dim_day_sk")


def _with_user(star: GeocachingStar, fact: DataFrame | None = None) -> DataFrame:
    f = star.fact if fact is None else fact
    u = star.dim_user.select(F.col("user_sk").alias("dim_user_sk"), "address", "experience_level")
    return f.join(u, "dim_user_sk")


def rain_by_difficulty(star: GeocachingStar) -> DataFrame:
    """Rainy finds: integer average fact id per difficulty."""
    rainy = star.fact.filter(F.col("rain_id") == 2)
    return (_with_type(star, rainy).groupBy("difficulty")
            .agg(X.integer_average("treasure_found_id").alias("avg_fact_id"))
            .orderBy("difficulty"))


def finds_by_difficulty_weekday(star: GeocachingStar) -> DataFrame:
    """Finds per difficulty and weekday name, weekdays in alphabetical order."""
    j = _with_day(star, _with_type(star))
    return (j.groupBy("difficulty", "weekday").agg(F.count(F.lit(1)).alias("finds"))
            .orderBy("difficulty", "weekday"))


def finds_by_calendar(star: GeocachingStar) -> DataFrame:
    """Finds per day of month, weekday, month name and season, years merged."""
    j = _with_day(star, star.fact)
    return (j.groupBy("day_of_month", "weekday", "month_name", "season")
            .agg(F.count(F.lit(1)).alias("finds"))
            .orderBy("day_of_month", "month_name", "season"))


def duration_by_experience(star: GeocachingStar) -> DataFrame:
    return (_with_user(star).groupBy("experience_level")
            .agg(X.integer_average("duration").alias("avg_duration")))


def duration_by_rain(star: GeocachingStar) -> DataFrame:
    j = star.fact.join(F.broadcast(star.dim_rain), "rain_id")
    return (j.groupBy("rain_category").agg(X.integer_average("duration").alias("avg_duration"))
            .orderBy("rain_category"))


def stages_by_experience(star: GeocachingStar) -> DataFrame:
    j = _with_type(star, _with_user(star))
    return j.groupBy("experience_level").agg(X.integer_average("size").alias("avg_size"))


def finds_by_address(star: GeocachingStar) -> DataFrame:
    return (_with_user(star).groupBy("address").agg(F.count(F.lit(1)).alias("finds"))
            .orderBy(F.desc("finds")))


def finds_by_country(star: GeocachingStar) -> DataFrame:
    """Finds per last word of the hunter's address."""
    j = _with_user(star).withColumn("country", X.last_word("address"))
    return j.groupBy("country").agg(F.count(F.lit(1)).alias("finds")).orderBy(F.desc("finds"))


def finds_by_difficulty(star: GeocachingStar) -> DataFrame:
    return (_with_type(star).groupBy("difficulty").agg(F.count(F.lit(1)).alias("finds"))
            .orderBy(F.desc("finds")))


def finds_by_cache_type(star: GeocachingStar) -> DataFrame:
    """Terrain 0 counts as Physical, any other terrain as Virtual."""
    kind = F.when(F.col("terrain") == 0, "Physical").otherwise("Virtual")
    return (_with_type(star).groupBy(kind.alias("cache_type"))
            .agg(F.count(F.lit(1)).alias("finds")))


def professional_by_visibility(star: GeocachingStar) -> DataFrame:
    pro = _with_user(star).filter(F.col("experience_level") == "Professional")
    return (_with_type(star, pro).groupBy("visibility").agg(F.count(F.lit(1)).alias("finds"))
            .orderBy(F.desc("finds")))


def monthly_finds_by_country_rain(star: GeocachingStar, treasures: DataFrame, cities: DataFrame,
                                  countries: DataFrame) -> DataFrame:
    """Monthly finds per treasure country, with rainy and unknown-weather counts.

    Reads the staged resolved rows of the load (the fact's rows plus their treasure id), so
    the treasure's country is one join on the treasure id instead of a join back to the log.
    """
    from trailstar.plans.facts import accepted

    place = (treasures.select(F.col("id").alias("treasure_id"), "city_city_id")
             .join(cities.select(F.col("city_id").alias("city_city_id"), "country_code"),
                   "city_city_id", "left")
             .join(countries.select(F.col("code").alias("country_code"),
                                    F.col("name").alias("country_name")), "country_code", "left")
             .select("treasure_id", "country_name"))
    rows = accepted(star.resolved).select("treasure_id", "dim_day_sk", "rain_id")
    j = _with_day(star, rows).join(place, "treasure_id", "left")
    return j.groupBy("year", "month", "country_name").agg(
        F.count(F.lit(1)).alias("finds"),
        F.count_if(F.col("rain_id") == 2).alias("rainy_finds"),
        F.count_if(F.col("rain_id") == 3).alias("unknown_weather"),
    )
