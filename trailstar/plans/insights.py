"""Audits and reports over the visit log and the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trailstar.plans import weather

# Finds from which a hunter has a level.
LEVELS = [(1, "Amateur"), (4, "Professional"), (11, "Pirate")]


def found_logs(logs: DataFrame) -> DataFrame:
    """Each found log once; copies of a log are equal, so filtering first changes nothing."""
    return logs.filter("log_type = 2").dropDuplicates(["id"])


def treasure_type_usage(dim_type: DataFrame, profile: DataFrame, logs: DataFrame) -> DataFrame:
    """Treasures, treasures never found and finds per treasure type, with types never used.

    Treasures that fit no type are counted in one more row with NULL type columns.
    """
    finds = found_logs(logs).groupBy("treasure_id").agg(F.count("*").alias("_finds"))
    used = (profile.join(finds, "treasure_id", "left").groupBy("treasure_type_sk")
            .agg(F.count("*").alias("treasures"), F.count_if(F.col("_finds").isNull()).alias("unfound"),
                 F.sum("_finds").alias("finds")))
    blank = dim_type.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in dim_type.dtypes])
    types = dim_type.unionByName(blank)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (types.join(used.withColumnRenamed("treasure_type_sk", "_sk"),
                       F.col("treasure_type_sk").eqNullSafe(F.col("_sk")), "left")
            .select(*dim_type.columns, zero("treasures"), zero("unfound"), zero("finds")))


def fact_reconciliation(log: DataFrame, fact: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row that holds the written facts and rejects of a load against the found logs."""
    written = (fact.select("log_id", F.lit(1).alias("f"), F.lit(0).alias("r"))
               .union(rejects.select("log_id", F.lit(0), F.lit(1)))
               .groupBy("log_id").agg(F.sum("f").alias("f"), F.sum("r").alias("r")))
    source = log.filter("log_type = 2").groupBy("id").agg(F.count("*").alias("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    row = source.join(written, F.col("id") == F.col("log_id"), "full").agg(
        total("n").alias("source_rows"), F.count("n").alias("found_logs"), total("f").alias("facts"),
        total("r").alias("rejects"),
        F.count_if(F.col("n").isNotNull() & F.col("f").isNull()).alias("missing"),
        F.count_if(F.col("f") + F.col("r") > 1).alias("doubled"),
        F.count_if(F.col("n").isNull() & F.col("f").isNotNull()).alias("unexpected"))
    return row.withColumn("balanced", (F.col("missing") == 0) & (F.col("doubled") == 0)
                          & (F.col("unexpected") == 0))


def hunter_level_history(logs: DataFrame) -> DataFrame:
    """When each hunter reached each level: the times of the 1st, 4th and 11th find."""
    order = Window.partitionBy("hunter_id").orderBy("log_time", "id")
    # Only the first finds of a hunter are shuffled: the limit is applied before the exchange.
    first = (found_logs(logs).withColumn("_n", F.row_number().over(order))
             .filter(F.col("_n") <= LEVELS[-1][0])
             .filter(F.col("_n").isin([n for n, _ in LEVELS])))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS for x in pair]), F.col("_n"))
    following = F.lead("log_time").over(Window.partitionBy("hunter_id").orderBy("_n"))
    return first.select("hunter_id", level.alias("experience_level"),
                        F.col("log_time").alias("reached_at"), following.alias("left_at"))


def hunter_leaderboard_by_country(logs: DataFrame, treasures: DataFrame, cities: DataFrame,
                                  countries: DataFrame, hunters: DataFrame,
                                  places: int = 10) -> DataFrame:
    """Per country the hunters with the most finds of treasures there, ties included."""
    per_treasure = (found_logs(logs).groupBy("treasure_id", "hunter_id")
                    .agg(F.count("*").alias("n")))
    where = (treasures.select(F.col("id").alias("treasure_id"), "city_city_id")
             .join(cities.select(F.col("city_id").alias("city_city_id"), "country_code"), "city_city_id")
             .join(countries.select(F.col("code").alias("country_code"),
                                    F.col("name").alias("country_name")), "country_code"))
    finds = (per_treasure.join(where, "treasure_id").groupBy("country_code", "country_name", "hunter_id")
             .agg(F.sum("n").alias("finds")))
    order = Window.partitionBy("country_code").orderBy(F.desc("finds"))
    board = finds.withColumn("place", F.rank().over(order)).filter(F.col("place") <= places)
    names = hunters.groupBy(F.col("id").alias("hunter_id")).agg(
        F.max_by(F.struct("first_name", "last_name"), "extract_date").alias("_name"))
    return (board.join(names, "hunter_id", "left")
            .select("country_code", "country_name", "place", "hunter_id",
                    F.col("_name.first_name").alias("first_name"),
                    F.col("_name.last_name").alias("last_name"), "finds"))


def finds_per_hour_by_terrain_rain(fact: DataFrame, dim_type: DataFrame, dim_rain: DataFrame,
                                   hourly: DataFrame) -> DataFrame:
    """Finds per observed hour of rainy and of dry weather, for each terrain."""
    hours = (weather.rain_by_city_hour(hourly).filter("rain_id in (1, 2)").groupBy("rain_id")
             .agg(F.count("*").alias("_hours")))
    per_type = fact.groupBy("dim_treasure_type_sk", "rain_id").agg(F.count("*").alias("n"))
    finds = (per_type.join(dim_type, F.col("dim_treasure_type_sk") == F.col("treasure_type_sk"))
             .groupBy("terrain", "rain_id").agg(F.sum("n").alias("_finds")))
    rain = dim_rain.filter("rain_id in (1, 2)")
    every = dim_type.select("terrain").distinct().crossJoin(F.broadcast(rain))  # ten rows
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (every.join(finds, ["terrain", "rain_id"], "left").join(hours, "rain_id", "left")
            .select("terrain", "rain_category", count("_finds").alias("finds"),
                    count("_hours").alias("hours"))
            .withColumn("finds_per_hour", F.when(F.col("hours") > 0, F.col("finds") / F.col("hours"))))


def weather_coverage(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Hours with parsed weather against expected hours, per city and month window."""
    w = windows.withColumn("expected_hours",
                           (24 * (F.datediff("end_date", "start_date") + 1)).cast("long"))
    r = responses.dropDuplicates(["request_id"]).select(
        "request_id", F.trim("city_name").alias("_city"), F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"), F.col("start_date").alias("_start"))
    place = ((F.trim("city_name") == F.col("_city")) & (F.col("latitude") == F.col("_lat"))
             & (F.col("longitude") == F.col("_lon")))
    key = ["city_name", "latitude", "longitude", "start_date"]
    hours = weather.weather_history(responses).select(
        "request_id", F.date_trunc("hour", "date").alias("_hour"),
        (F.col("weather_type") != "UNKNOWN").alias("_known"))
    failed = hours.groupBy("request_id").agg((~F.max("_known")).alias("_failed"))
    requests = (w.join(r, place & F.col("_start").between(F.col("start_date"), F.col("end_date")))
                .join(failed, "request_id", "left").groupBy(*key)
                .agg(F.count("*").alias("_requests"),
                     F.count_if(F.coalesce("_failed", F.lit(False))).alias("_failed_requests")))
    parsed = (hours.filter("_known").join(r, "request_id")
              .select("_city", "_lat", "_lon", "_hour").distinct())
    parsed = (w.join(parsed, place & F.to_date("_hour").between(F.col("start_date"), F.col("end_date")))
              .groupBy(*key).agg(F.count("*").alias("_parsed")))
    same = lambda other: [F.col(f"w.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in key]
    both = lambda conditions: conditions[0] & conditions[1] & conditions[2] & conditions[3]
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (w.alias("w").join(parsed.alias("p"), both(same("p")), "left")
            .join(requests.alias("q"), both(same("q")), "left")
            .select("w.city_name", "w.latitude", "w.longitude", "w.start_date", "w.end_date",
                    "expected_hours", count("_parsed").alias("parsed_hours"),
                    count("_requests").alias("requests"),
                    count("_failed_requests").alias("failed_requests")))


def finds_extract(star, treasures: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """One flat row per fact with its calendar, type, hunter, rain and place fields."""
    places = (treasures.select(F.col("id").alias("treasure_id"), F.col("city_city_id").alias("city_id"))
              .join(cities.select("city_id", F.col("city_name").alias("treasure_city"), "country_code"),
                    "city_id", "left")
              .join(countries.select(F.col("code").alias("country_code"),
                                     F.col("name").alias("treasure_country")), "country_code", "left"))
    days = star.dim_day.select(F.col("day_sk").alias("dim_day_sk"), F.col("date").alias("find_date"),
                               "weekday", "month_name", "season")
    types = star.dim_treasure_type.withColumnRenamed("treasure_type_sk", "dim_treasure_type_sk")
    hunters = star.dim_user.select(F.col("user_sk").alias("dim_user_sk"), "experience_level",
                                   "is_dedicator", "address")
    return (star.fact.join(star.resolved.select("log_id", "treasure_id"), "log_id")
            .join(F.broadcast(days), "dim_day_sk").join(F.broadcast(types), "dim_treasure_type_sk")
            .join(F.broadcast(star.dim_rain), "rain_id").join(hunters, "dim_user_sk")
            .join(places, "treasure_id", "left")
            .select("log_id", "hunter_id", "find_date", "weekday", "month_name", "season", "difficulty",
                    "terrain", "size", "visibility", "experience_level", "is_dedicator", "address",
                    "rain_category", "treasure_city", "treasure_country", "duration"))


def hunter_retention(treasure_log: DataFrame) -> DataFrame:
    """Per month of the first find, how many hunters still find treasures in each later month."""
    month = F.trunc("log_time", "month")
    active = (treasure_log.filter("log_type = 2 and log_time is not null")
              .select("hunter_id", month.alias("month")).distinct())
    first = active.groupBy("hunter_id").agg(F.min("month").alias("first_month"))
    since = F.months_between("month", "first_month").cast("int")
    found = (active.join(first, "hunter_id").groupBy("first_month", since.alias("months_since"))
             .agg(F.count("*").alias("active")))
    # In their first month all hunters are active.
    size = found.filter("months_since = 0").select("first_month", F.col("active").alias("hunters"))
    return found.join(size, "first_month").select(
        "first_month", "months_since", "hunters", "active",
        (F.col("active") / F.col("hunters")).alias("share"))


#: Statement over raw tables (treasures) and tables of the warehouse (fact, resolved, dim_user).
OWNER_REPORT = """
with finds as (
  select t.owner_id, f.hunter_id, f.duration, r.log_time
  from warehouse_fact f join warehouse_resolved r on f.log_id = r.log_id
  join raw_treasures t on t.id = r.treasure_id
  where t.owner_id is not null and r.log_time >= :since
), attracted as (
  select owner_id, count(*) finds, count(distinct hunter_id) finders,
         count_if(hunter_id = owner_id) own_finds, sum(duration) div count(duration) average_duration,
         max(log_time) last_find
  from finds group by owner_id
), owned as (
  select owner_id, count(*) treasures from raw_treasures where owner_id is not null group by owner_id
)
select o.owner_id, u.experience_level, u.address, o.treasures, coalesce(a.finds, 0) finds,
       coalesce(a.finders, 0) finders, coalesce(a.own_finds, 0) own_finds, a.average_duration, a.last_find
from owned o left join attracted a on o.owner_id = a.owner_id
left join warehouse_dim_user u on u.user_id = o.owner_id and u.scd_active
"""
