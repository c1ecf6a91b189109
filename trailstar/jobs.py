"""Runnable jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler calls.  Warehouse reports read the stored star and load
it first if the raw tables have changed (``geocaching_star``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailstar.plans import insights, reports
from trailstar.plans.geocaching import GeocachingLoad, geocaching_star, two_nights
from trailstar.sources.tables import RawTables, source_query
from trailstar.warehouse import (close_run, input_state, open_run, replace_table, warehouse,
                                 warehouse_path)

#: What came before this date is in the warehouse when a nightly update starts.
NIGHT_ONE_ENDS = dt.date(2025, 1, 1)


def _star(spark, sf_dir):
    return geocaching_star(spark, sf_dir)


def _export_path(spark, sf_dir, name):
    """A new folder for each export, so that no earlier one is touched."""
    return warehouse_path(spark, sf_dir, f"exports/{name}-{uuid.uuid4().hex[:8]}")


# geocaching reports -------------------------------------------------------------------------

def rain_by_difficulty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.rain_by_difficulty(_star(spark, sf_dir))


def finds_by_difficulty_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_difficulty_weekday(_star(spark, sf_dir))


def finds_by_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_calendar(_star(spark, sf_dir))


def duration_by_experience(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.duration_by_experience(_star(spark, sf_dir))


def duration_by_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.duration_by_rain(_star(spark, sf_dir))


def stages_by_experience(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.stages_by_experience(_star(spark, sf_dir))


def finds_by_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_address(_star(spark, sf_dir))


def finds_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_country(_star(spark, sf_dir))


def finds_by_difficulty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_difficulty(_star(spark, sf_dir))


def finds_by_cache_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.finds_by_cache_type(_star(spark, sf_dir))


def professional_by_visibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.professional_by_visibility(_star(spark, sf_dir))


def monthly_finds_by_country_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return reports.monthly_finds_by_country_rain(_star(spark, sf_dir), raw.treasures, raw.cities,
                                                 raw.countries)


# geocaching load tables ---------------------------------------------------------------------

def load_fact_treasure_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geocaching_star(spark, sf_dir, reload=True).fact


def fact_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir).rejects


def dim_user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir).dim_user


def treasure_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import treasures
    raw = RawTables(spark, sf_dir)
    return treasures.treasure_profile(raw.treasures, raw.treasure_stages, raw.stages)


def load_dim_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import calendar
    return replace_table(spark, sf_dir, "dim_day",
                         calendar.dim_day(RawTables(spark, sf_dir).treasure_log))


def load_dim_treasure_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir).dim_treasure_type


def load_dim_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir).dim_rain


def refresh_treasure_type_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _star(spark, sf_dir).treasure_type_summary


def load_weather_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import weather
    return replace_table(spark, sf_dir, "weather_history",
                         weather.weather_history(RawTables(spark, sf_dir).weather_responses))


def dedupe_treasure_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    return users.distinct_logs(RawTables(spark, sf_dir).treasure_log)


def treasure_type_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans.treasures import dim_treasure_type, treasure_type_filter as pick
    return pick(dim_treasure_type(spark))


def run_geocaching_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import loads
    from trailstar.plans.geocaching import SOURCES
    store = warehouse(spark, sf_dir, "geocaching")
    run_id = open_run(store, input_state(spark, sf_dir, SOURCES))
    counts = loads.run_geocaching_load(spark, RawTables(spark, sf_dir), store, run_id=run_id)
    close_run(store, run_id)
    return counts


def run_geocaching_update(spark: SparkSession, sf_dir: str,
                          cutoff: dt.date = NIGHT_ONE_ENDS) -> DataFrame:
    """Rows of every table after a load of what came before ``cutoff``, and after its update."""
    from trailstar.plans import loads
    store, one, two = two_nights(spark, sf_dir, cutoff)
    before, after = (loads.table_rows(store, night.run_id) for night in (one, two))
    return spark.createDataFrame([(t, before[t], after[t]) for t in after],
                                 "table_name string, rows_before long, rows_after long")


def lasting_user_keys(spark: SparkSession, sf_dir: str, cutoff: dt.date = NIGHT_ONE_ENDS) -> DataFrame:
    """The key of every user version after a first load and after a rebuild, with its stored finds."""
    store, one, two = two_nights(spark, sf_dir, cutoff)
    load = GeocachingLoad(spark, RawTables(spark, sf_dir), store)
    rebuilt = load.user_versions(two.logs, load.extract_dates())
    version = ["user_id", "scd_version"]
    before = one.dim_user.select(*version, F.col("user_sk").alias("user_sk_before"))
    finds = two.fact.groupBy(F.col("dim_user_sk").alias("user_sk")).agg(F.count("*").alias("finds"))
    return (rebuilt.join(before, version, "left").join(finds, "user_sk", "left")
            .select(*version, "user_sk_before", "user_sk", F.coalesce("finds", F.lit(0)).alias("finds")))


def update_find_totals(spark: SparkSession, sf_dir: str, cutoff: dt.date = NIGHT_ONE_ENDS) -> DataFrame:
    """Stored finds per month, treasure type and rain after an update, and those before it."""
    _, one, two = two_nights(spark, sf_dir, cutoff)
    group = ["year", "month", "treasure_type_sk", "rain_id"]
    before = one.find_totals.select(*group, F.col("finds").alias("finds_before"))
    return two.find_totals.join(before, group, "left").select(
        *group, "finds", "total_duration", F.coalesce("finds_before", F.lit(0)).alias("finds_before"))


# users --------------------------------------------------------------------------------------

def user_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    return users.user_profile(RawTables(spark, sf_dir))


def user_profile_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    return users.user_profile_all(RawTables(spark, sf_dir))


def load_dim_user_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    raw = RawTables(spark, sf_dir)
    first = users.extract_dates(raw.hunters)[0]
    p = users.profiles(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                       dates=[first], strict=True)
    return replace_table(spark, sf_dir, "dim_user_initial",
                         users.dim_user_initial(p.drop("extract_date")))


def load_dim_user_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dimension after merging the second extract into the first load."""
    from trailstar.plans import users
    raw = RawTables(spark, sf_dir)
    dates = users.extract_dates(raw.hunters)
    p = users.profiles(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                       dates=dates[:2], strict=True)
    return replace_table(spark, sf_dir, "dim_user_merged", users.dim_user_history(
        p, dates[:2]))


def load_dim_user_append_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    raw = RawTables(spark, sf_dir)
    dates = users.extract_dates(raw.hunters)
    p = users.profiles_all(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                           dates=dates)
    return users.dim_user_append_version(p, dates, raw.treasure_log)


def assign_surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.operators.keys import assign_dense_keys
    ids = RawTables(spark, sf_dir).hunters.select("id").distinct()
    return assign_dense_keys(ids, ["id"], "user_sk", start=0)


def hunter_extract_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import users
    return users.hunter_extract_diff(RawTables(spark, sf_dir).hunters)


# quality ------------------------------------------------------------------------------------

def check_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import quality
    return quality.check_constraints(spark, RawTables(spark, sf_dir))


def validate_treasure_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct log with its first problem, stored once in two parts: valid and quarantined.

    How many logs each check finds is counted while they are written, and stored as ``log_checks``.
    """
    from trailstar.plans import quality
    raw = RawTables(spark, sf_dir)
    store = warehouse(spark, sf_dir, "tables")
    problem = F.col("problem")
    rows = quality.validate_logs(raw.treasure_log, raw.hunters, raw.treasures).withColumn(
        "part", F.when(problem.isNull(), "valid").otherwise("quarantined"))
    counts = quality.write_measured(store, "treasure_log_judged", rows, {
        c: F.coalesce(problem == c, F.lit(False)) for c in quality.LOG_CHECKS}, partition_by=["part"])
    store.write_snapshot("log_checks", spark.createDataFrame(list(counts.items()), "check string, logs long"))
    return store.read("treasure_log_judged", rows.schema).drop("part")


def admit_monthly_logs(spark: SparkSession, sf_dir: str, limit: float = 0.025) -> DataFrame:
    """Counts of every month of logs; the valid logs of admitted months are stored by month.

    A month with a larger share of bad logs than ``limit`` is held back whole, as ``refused``.
    """
    from trailstar.plans import quality
    raw = RawTables(spark, sf_dir)
    store = warehouse(spark, sf_dir, "tables")
    month = F.trunc("log_time", "month").alias("month")
    store.write_snapshot("log_deliveries", quality.judge_logs(raw.treasure_log, raw.hunters, raw.treasures))
    judged = store.read("log_deliveries")
    store.write_snapshot("log_months", quality.judge_months(judged, limit))
    months = store.read("log_months")
    placed = judged.select("*", month).join(F.broadcast(months.select("month", "admitted")), "month")
    kept = placed.filter(~F.col("admitted") | quality.first_problem().isNull())
    store.write_snapshot("logs_by_month", kept.withColumn(
        "part", F.when(F.col("admitted"), "admitted").otherwise("refused")).drop("admitted")
        .repartition("part", "month"), partition_by=["part", "month"])
    return months


# weather ------------------------------------------------------------------------------------

def top_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import weather
    raw = RawTables(spark, sf_dir)
    return weather.top_cities(raw.treasure_log, raw.treasures, raw.cities)


def weather_month_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import weather
    raw = RawTables(spark, sf_dir)
    return weather.month_windows(weather.top_cities(raw.treasure_log, raw.treasures, raw.cities))


def resume_weather_fetch(spark: SparkSession, sf_dir: str, fetch, per_second: float = 10.0) -> DataFrame:
    """Request the city months that no landed response covers; returns these requests.

    ``fetch`` is called at most ``per_second`` times a second.  Responses are landed beside the earlier
    ones, request by request, so a run that stopped requests only what has not landed.
    """
    from trailstar.plans import weather
    from trailstar.sources import weather_fetch
    responses = RawTables(spark, sf_dir).weather_responses
    missing = weather.missing_windows(weather_month_windows(spark, sf_dir), responses)
    requests = replace_table(spark, sf_dir, "weather_requests", missing)
    state = input_state(spark, sf_dir, ["weather_responses"])
    weather_fetch.land_missing(requests, fetch, warehouse_path(spark, sf_dir, f"landed-weather/{state}"),
                               per_second)
    return requests


def weather_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import weather
    return weather.weather_gap_fill(RawTables(spark, sf_dir).weather_responses)


# geography ----------------------------------------------------------------------------------

def _parsed(spark, sf_dir):
    from trailstar.sources import xml_geo
    return xml_geo.parse_documents(RawTables(spark, sf_dir).geo_xml_files)


def xml_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.sources import xml_geo
    return xml_geo.countries(_parsed(spark, sf_dir)).drop("file_name")


def xml_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.sources import xml_geo
    return xml_geo.cities(_parsed(spark, sf_dir))


def xml_cities_by_country_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.sources import xml_geo
    return xml_geo.cities_by_country_name(_parsed(spark, sf_dir), RawTables(spark, sf_dir).countries)


def import_geography_xml(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import geography
    store = warehouse(spark, sf_dir, "tables")
    for name, rows in geography.import_geography(RawTables(spark, sf_dir).geo_xml_files).items():
        store.write_snapshot(f"xml_{name}", rows)
    return store.read("xml_cities")


def merge_city_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The operational cities with the XML import merged in; bad city elements are set aside."""
    from trailstar.plans import geography
    raw, store = RawTables(spark, sf_dir), warehouse(spark, sf_dir, "tables")
    tables = geography.import_geography(raw.geo_xml_files)
    merged = geography.merge_cities(raw.cities, tables["cities"])
    store.write_snapshot("cities_set_aside", tables["quarantine"].unionByName(merged["set_aside"]))
    return replace_table(spark, sf_dir, "cities_merged", merged["cities"])


def append_countries(spark: SparkSession, sf_dir: str, literals: list[tuple]) -> DataFrame:
    """The stored countries with (code, code3, name) rows added whose code is new."""
    from trailstar.plans.lookups import append_to_stored
    return append_to_stored(warehouse(spark, sf_dir, "tables"), "country_rows",
                            RawTables(spark, sf_dir).countries, literals, "code")


def reconcile_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import geography
    return geography.reconcile(RawTables(spark, sf_dir).countries, xml_countries(spark, sf_dir),
                               ["code", "code3", "name"])


def reconcile_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import geography
    return geography.reconcile(RawTables(spark, sf_dir).cities, xml_cities(spark, sf_dir),
                               ["city_id", "city_name"])


def export_load_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import geography
    script = replace_table(spark, sf_dir, "load_script",
                           geography.load_script(RawTables(spark, sf_dir).geo_xml_files))
    geography.write_load_script(script, _export_path(spark, sf_dir, "load_script"))
    return script


# documents ----------------------------------------------------------------------------------

def treasure_stage_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import documents
    raw = RawTables(spark, sf_dir)
    return documents.treasure_stage_flat(raw.treasures, raw.cities, raw.countries,
                                         raw.treasure_stages, raw.stages)


def export_treasure_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import documents
    docs = replace_table(spark, sf_dir, "treasure_documents",
                         documents.treasure_documents(treasure_stage_flat(spark, sf_dir)))
    documents.write_documents(docs, _export_path(spark, sf_dir, "treasure_documents"))
    return docs


# sales --------------------------------------------------------------------------------------

def _sales(spark, sf_dir, loaded_before=None, *, default=True):
    from trailstar.plans import calendar, sales
    raw = RawTables(spark, sf_dir)
    dim_date = calendar.dim_day_quarter(raw.rep_orders).checkpoint(eager=True)
    reps = sales.dim_sales_rep(raw.sales_reps)
    c = sales.DEFAULT_LOADED_BEFORE if default else loaded_before
    resolved = sales.resolve_orders(sales.candidate_orders(raw.rep_orders, c), dim_date, reps)
    return dim_date, reps, resolved


def load_dim_day_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import calendar
    return replace_table(spark, sf_dir, "dim_date",
                         calendar.dim_day_quarter(RawTables(spark, sf_dir).rep_orders))


def load_dim_sales_rep_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rep dimension after the latest extract; the stored table has one snapshot per extract."""
    from trailstar.plans import sales
    reps = RawTables(spark, sf_dir).sales_reps
    store = warehouse(spark, sf_dir, "tables")
    store.write_snapshot("dim_sales_rep_by_extract", sales.dim_sales_rep_by_extract(reps),
                         partition_by=["extract_date"])
    stored = store.read("dim_sales_rep_by_extract")
    latest = stored.agg(F.max("extract_date")).first()[0]
    return stored.filter(F.col("extract_date") == F.lit(latest)).drop("extract_date")


def latest_rep_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import sales
    return sales.latest_rep_extract(RawTables(spark, sf_dir).sales_reps)


def load_fact_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import sales
    store = warehouse(spark, sf_dir, "sales_incremental")
    resolved = _sales(spark, sf_dir)[2].checkpoint(eager=True)
    new = sales.new_facts(sales.sales_facts(resolved), store.read_appended("fact_sales"))
    store.append("fact_sales", new, tag=uuid.uuid4().hex)
    store.write_snapshot("fact_sales_rejects", sales.sales_rejects(resolved))
    return store.read_appended("fact_sales")


def sales_fact_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import sales
    return sales.sales_rejects(_sales(spark, sf_dir)[2])


def sales_revenue_by_office_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import sales
    dim_date, reps, resolved = _sales(spark, sf_dir, None, default=False)
    return sales.revenue_by_office_quarter(sales.sales_facts(resolved), dim_date, reps)


def run_sales_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import loads
    store = warehouse(spark, sf_dir, "sales")
    run_id = open_run(store, input_state(spark, sf_dir, ["rep_orders", "sales_reps"]))
    counts = loads.run_sales_load(spark, RawTables(spark, sf_dir), store, run_id=run_id)
    close_run(store, run_id)
    return counts


# approximate aggregates ---------------------------------------------------------------------

def approx_distinct_finders_by_treasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.operators.sketches import approx_distinct_per_key
    logs = RawTables(spark, sf_dir).treasure_log.filter(F.col("log_type") == 2)
    return approx_distinct_per_key(logs, "treasure_id", "hunter_id").withColumnRenamed(
        "estimate", "finders")


def approx_duration_percentiles_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.operators.sketches import approx_quantiles
    star = _star(spark, sf_dir)
    rows = star.fact.join(star.dim_user.select(F.col("user_sk").alias("dim_user_sk"),
                                               "experience_level"), "dim_user_sk")
    q = approx_quantiles(rows, "experience_level", "duration", [0.5, 0.9])
    return q.select("experience_level", F.col("n").alias("facts"),
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"))


def approx_top_treasures(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.operators.sketches import heavy_hitters
    logs = (RawTables(spark, sf_dir).treasure_log.filter(F.col("log_type") == 2)
            .dropDuplicates(["id"]))
    return heavy_hitters(logs, "treasure_id", 0.01, 20).withColumnRenamed("estimate", "est_finds")


# audits and reports over logs ---------------------------------------------------------------

def treasure_type_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans.treasures import dim_treasure_type
    return insights.treasure_type_usage(dim_treasure_type(spark), treasure_profile(spark, sf_dir),
                                        RawTables(spark, sf_dir).treasure_log)


def fact_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of the load that wrote the current fact; audits of earlier loads stay stored."""
    star = _star(spark, sf_dir)
    store = warehouse(spark, sf_dir, "tables")
    store.append("fact_audit", insights.fact_reconciliation(
        RawTables(spark, sf_dir).treasure_log, star.fact, star.rejects)
        .withColumn("run_id", F.lit(star.run_id)), star.run_id)
    return store.read_appended("fact_audit").filter(F.col("run_id") == star.run_id).drop("run_id")


def publish_finds_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flat table for dashboards, in files that each hold few dates and countries."""
    raw = RawTables(spark, sf_dir)
    rows = insights.finds_extract(_star(spark, sf_dir), raw.treasures, raw.cities, raw.countries)
    order = ["find_date", "treasure_country", "log_id"]
    return replace_table(spark, sf_dir, "finds_extract",
                         rows.repartitionByRange(*order).sortWithinPartitions(*order))


def hunter_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return insights.hunter_retention(RawTables(spark, sf_dir).treasure_log)


def owner_report(spark: SparkSession, sf_dir: str, since: dt.datetime = dt.datetime(1970, 1, 1)) -> DataFrame:
    """What the treasures of each owner attract, counting finds from ``since`` on."""
    star = _star(spark, sf_dir)
    views = {"raw_treasures": RawTables(spark, sf_dir).treasures, "warehouse_fact": star.fact,
             "warehouse_resolved": star.resolved, "warehouse_dim_user": star.dim_user}
    return source_query(spark, insights.OWNER_REPORT, views, {"since": since})


def hunter_level_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return insights.hunter_level_history(RawTables(spark, sf_dir).treasure_log)


def hunter_leaderboard_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = RawTables(spark, sf_dir)
    return insights.hunter_leaderboard_by_country(raw.treasure_log, raw.treasures, raw.cities,
                                                  raw.countries, raw.hunters)


def finds_per_hour_by_terrain_rain(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = _star(spark, sf_dir)
    return insights.finds_per_hour_by_terrain_rain(star.fact, star.dim_treasure_type, star.dim_rain,
                                                   star.weather_history)


def weather_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return insights.weather_coverage(weather_month_windows(spark, sf_dir),
                                     RawTables(spark, sf_dir).weather_responses)


# streams ------------------------------------------------------------------------------------

def _stream_paths(spark, sf_dir, name):
    """Store and checkpoint of a stream; the next start goes on where the last one stopped."""
    return warehouse(spark, sf_dir, name), f"{warehouse_path(spark, sf_dir, name)}-checkpoint"


def stream_fact_treasure_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.streaming import jobs as streams
    from trailstar.streaming.runner import table_stream
    raw = RawTables(spark, sf_dir)
    store, ckpt = _stream_paths(spark, sf_dir, "stream-fact")
    out = streams.stream_fact_treasure_found(table_stream(spark, sf_dir, "treasure_log"),
                                             _star(spark, sf_dir), raw.treasures, raw.cities,
                                             store, ckpt)
    return out.drop("creation_date")


def stream_hourly_finds(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.streaming import jobs as streams
    from trailstar.streaming.runner import table_stream
    store, ckpt = _stream_paths(spark, sf_dir, "stream-hourly")
    return streams.stream_hourly_finds(table_stream(spark, sf_dir, "treasure_log"), store, ckpt)


def stream_weather_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.streaming import jobs as streams
    from trailstar.streaming.runner import table_stream
    store, ckpt = _stream_paths(spark, sf_dir, "stream-weather")
    return streams.stream_weather_history(table_stream(spark, sf_dir, "weather_responses"),
                                          store, ckpt)


def stream_sales_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import calendar, sales
    from trailstar.streaming import jobs as streams
    from trailstar.streaming.runner import table_stream
    raw = RawTables(spark, sf_dir)
    dim_date = calendar.dim_day_quarter(raw.rep_orders).checkpoint(eager=True)
    reps = sales.dim_sales_rep(raw.sales_reps)
    store, ckpt = _stream_paths(spark, sf_dir, "stream-sales")
    return streams.stream_sales_fact_append(table_stream(spark, sf_dir, "rep_orders"), dim_date,
                                            reps, store, ckpt)


def stream_user_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.streaming import jobs as streams
    from trailstar.streaming.runner import table_stream
    store, ckpt = _stream_paths(spark, sf_dir, "stream-users")
    return streams.stream_user_dimension(spark, table_stream(spark, sf_dir, "hunters"),
                                         RawTables(spark, sf_dir), store, ckpt)


def predict_find_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    from trailstar.plans import predict
    return predict.predict_find_duration(_star(spark, sf_dir))
