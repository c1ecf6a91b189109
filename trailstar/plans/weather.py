"""Hourly weather: choosing cities, planning month requests and parsing landed responses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailstar.functions import expressions as X
from trailstar.schemas import WEATHER_BODY_SCHEMA

WEATHER_COLUMNS = ["request_id", "date", "day", "hour", "city", "weather_code", "weather_type"]


def top_cities(treasure_log: DataFrame, treasures: DataFrame, cities: DataFrame,
               n: int = 10) -> DataFrame:
    """The ``n`` (city_name, latitude, longitude) groups with the most logs of any type.

    Logs are counted per treasure before any join, so the join sees one row per treasure and
    a hot treasure never skews it.  Ties go to city_name, then latitude, then longitude.
    """
    per_treasure = (treasure_log.filter(F.col("log_time").isNotNull()).dropDuplicates(["id"])
                    .groupBy("treasure_id").agg(F.count(F.lit(1)).alias("_n")))
    t = treasures.select(F.col("id").alias("treasure_id"), "city_city_id")
    c = cities.select(F.col("city_id").alias("city_city_id"), "city_name", "latitude", "longitude")
    grouped = (per_treasure.join(t, "treasure_id").join(c, "city_city_id")
               .groupBy("city_name", "latitude", "longitude")
               .agg(F.sum("_n").cast("long").alias("log_count")))
    return grouped.orderBy(F.desc("log_count"), F.asc_nulls_last("city_name"),
                           F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")).limit(n)


def month_windows(cities_df: DataFrame, start_year: int = 2020,
                  run_date: _dt.date = _dt.date(2026, 1, 1)) -> DataFrame:
    """One request window per city group and calendar month, January of ``start_year``
    through the month of yesterday; the last window ends yesterday."""
    yesterday = run_date - _dt.timedelta(days=1)
    first = _dt.date(start_year, 1, 1)
    months = F.sequence(F.lit(first), F.lit(yesterday.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    if yesterday < first:
        months = F.array().cast("array<date>")
    w = cities_df.select("city_name", "latitude", "longitude",
                         F.explode(months).alias("start_date"))
    return w.withColumn("end_date", F.least(F.last_day("start_date"), F.lit(yesterday)))


def _hour_time(text) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")


def _hour(date, code, kind) -> Column:
    return F.struct(date.alias("date"), code.cast("int").alias("weather_code"), kind.alias("weather_type"))


def _unknown_hours() -> Column:
    """24 UNKNOWN hours on the first day of the request's month."""
    first = F.trunc("start_date", "month").cast("timestamp_ntz")
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: _hour(
        first + F.make_dt_interval(hours=h), F.lit(None), F.lit("UNKNOWN")))


def _known_hours(hourly: F.Column) -> Column:
    """The four hourly arrays paired by position up to the shortest, or NULL if the body is no weather.

    It must have at least one hour and only readable times.
    """
    names = ("time", "temperature_2m", "precipitation", "weathercode")
    shortest = F.least(*[F.coalesce(F.size(hourly[c]), F.lit(0)) for c in names])
    fine = (shortest > 0) & F.forall(hourly["time"], lambda t: _hour_time(t).isNotNull())
    return F.when(fine, F.transform(F.sequence(F.lit(1), shortest), lambda i: _hour(
        _hour_time(F.element_at(hourly["time"], i)), F.element_at(hourly["weathercode"], i),
        X.rain_class(F.element_at(hourly["precipitation"], i)))))


def _known_or_null() -> Column:
    # The parsed body is bound to a name, so that it is parsed once however often it is used.
    bodies = F.array(F.from_json("body", WEATHER_BODY_SCHEMA)["hourly"])
    return F.when(F.col("status") == 200, F.get(F.transform(bodies, _known_hours), F.lit(0)))


def _as_rows(responses: DataFrame, hours: F.Column) -> DataFrame:
    rows = responses.select("request_id", F.col("city_name").alias("city"), F.explode(hours).alias("_h"))
    return rows.select("request_id", "_h.date", F.dayofmonth("_h.date").alias("day"),
                       F.hour("_h.date").alias("hour"), "city", "_h.weather_code", "_h.weather_type")


def weather_gap_fill(responses: DataFrame) -> DataFrame:
    """Placeholders for every distinct request whose status is not 200."""
    failed = responses.dropDuplicates(["request_id"]).filter(F.col("status") != 200)
    return _as_rows(failed, _unknown_hours())


def weather_history(responses: DataFrame) -> DataFrame:
    """Hourly weather rows: parsed hours of successful responses, placeholders for the rest.

    A response counts as failed when its status is not 200 or its body does not parse into
    the declared hourly arrays.  Each request id counts once.
    """
    return _as_rows(responses.dropDuplicates(["request_id"]),
                    F.coalesce(_known_or_null(), _unknown_hours()))


def missing_windows(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Windows that no usable response covers, with the number of ``earlier_requests`` for each.

    A usable response has weather and reaches the window's end.  Windows without coordinates cannot
    be requested and are left out.
    """
    landed = responses.dropDuplicates(["request_id"]).select(
        F.trim("city_name").alias("_city"), "latitude", "longitude", "start_date",
        F.col("end_date").alias("_end"), "request_id", _known_or_null().isNotNull().alias("_usable"))
    asked = windows.filter("latitude is not null and longitude is not null")
    joined = asked.withColumn("_city", F.trim("city_name")).join(
        landed, ["_city", "latitude", "longitude", "start_date"], "left")
    covers = F.coalesce(F.col("_usable") & (F.col("_end") >= F.col("end_date")), F.lit(False))
    return (joined.groupBy(*windows.columns)
            .agg(F.count("request_id").alias("earlier_requests"), F.max(covers).alias("_covered"))
            .filter(~F.col("_covered")).drop("_covered"))


def rain_by_city_hour(weather: DataFrame) -> DataFrame:
    """Per (trimmed city, hour): rain_id 2 if any row is RAIN, 1 if any is NO RAIN, else 3."""
    rank = F.when(F.col("weather_type") == "RAIN", 2).when(F.col("weather_type") == "NO RAIN", 1)
    agg = (weather.select(F.trim("city").alias("city_key"), F.col("date").alias("hour_ts"),
                          rank.alias("_r"))
           .groupBy("city_key", "hour_ts").agg(F.max("_r").alias("_r")))
    return agg.select("city_key", "hour_ts",
                      F.when(F.col("_r") == 2, 2).when(F.col("_r") == 1, 1).otherwise(3)
                      .alias("rain_id"))


def codes_by_month(hours: DataFrame, code: Column) -> DataFrame:
    """Per (city_key, month): the ``code`` (1 to 3) of every hour, for ``code_at``.

    ``hours`` has one row per city_key and hour_ts.  A day is one number with two bits an hour, so a month
    takes less memory than two rows with an hour each.
    """
    hours = hours.filter(F.col("hour_ts") == X.hour_of("hour_ts")).select(
        "city_key", F.trunc("hour_ts", "month").alias("month"), F.dayofmonth("hour_ts").alias("_day"),
        code.cast("long").alias("_code"), (2 * F.hour("hour_ts")).alias("_bits"))
    bits = F.expr("shiftleft(_code, _bits)")
    days = [F.sum(F.when(F.col("_day") == d, bits)) for d in range(1, 32)]
    return hours.groupBy("city_key", "month").agg(F.array(*days).alias("codes"))


def code_at(time: str) -> Column:
    """The code of the hour of ``time`` in a row of ``codes_by_month``, NULL if it has none."""
    code = F.expr(f"shiftright(get(codes, dayofmonth({time}) - 1), 2 * hour({time})) & 3").cast("int")
    return F.nullif(code, F.lit(0))
