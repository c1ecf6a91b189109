"""Laws of the loads on the sf0.001 tables."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from trailstar import jobs
from trailstar.plans import loads, sales, users
from trailstar.plans.geocaching import geocaching_star
from trailstar.sources.tables import RawTables, SchemaMismatch, read_table
from trailstar.store import TableStore
from trailstar.streaming import jobs as streams
from trailstar.streaming.runner import folder_stream


def test_fact_plus_rejects_equal_distinct_found_logs(spark, sf001):
    star = geocaching_star(spark, sf001)
    found = star.logs.filter("log_type = 2").select(F.col("id").alias("log_id"))
    fact_ids = star.fact.select("log_id")
    assert fact_ids.count() + star.rejects.count() == found.count()
    assert fact_ids.join(star.rejects, "log_id").count() == 0
    ids = [(bytes(r["log_id"]), r["treasure_found_id"]) for r in star.fact.collect()]
    assert sorted(i for _, i in ids) == list(range(1, len(ids) + 1))
    assert [i for _, i in sorted(ids)] == list(range(1, len(ids) + 1))


def test_user_history_invariants(spark, sf001):
    rows = geocaching_star(spark, sf001).dim_user.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(bytes(r["user_id"]), []).append(r)
    for versions in by_user.values():
        versions.sort(key=lambda r: r["scd_version"])
        assert [r["scd_version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["scd_active"] for r in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert a["scd_end"] == b["scd_start"]
    assert len({r["user_sk"] for r in rows}) == len(rows)


def test_stream_user_dimension_equals_replay(spark, sf001):
    star = geocaching_star(spark, sf001)
    streamed = jobs.stream_user_dimension(spark, sf001)
    cols = [c for c in star.dim_user.columns if c != "user_sk"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == \
        sorted(map(tuple, star.dim_user.select(*cols).collect()))


def test_streamed_facts_survive_restart_and_late_repeats(spark, sf001):
    star = geocaching_star(spark, sf001)
    raw = RawTables(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-src-")
    parts = raw.treasure_log.randomSplit([0.4, 0.6], seed=3)
    store = TableStore(spark, f"{work}/tables")
    ckpt, inbox = f"{work}/ckpt", f"{work}/in"
    parts[0].write.mode("append").parquet(inbox)

    def run():
        return streams.stream_fact_treasure_found(folder_stream(spark, inbox, "treasure_log", 1),
                                                  star, raw.treasures, raw.cities, store, ckpt)

    run()
    # After a restart: the rest arrives, plus a late re-delivery of rows already loaded.
    parts[1].write.mode("append").parquet(inbox)
    parts[0].limit(200).write.mode("append").parquet(inbox)
    out = run()
    cols = ["log_id", "dim_day_sk", "dim_treasure_type_sk", "dim_user_sk", "rain_id", "duration"]
    assert out.count() == star.fact.count()
    assert sorted(map(tuple, out.select(*cols).collect())) == \
        sorted(map(tuple, star.fact.select(*cols).collect()))
    assert store.read_appended("fact_stream_rejects").count() == star.rejects.count()


def test_sales_load_rerun_adds_nothing(spark, sf001):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="sales-"))
    first = dict(loads.run_sales_load(spark, raw, store).collect())
    second = dict(loads.run_sales_load(spark, raw, store).collect())
    assert first["fact_sales_new"] > 0 and second["fact_sales_new"] == 0
    assert first["dim_date"] == second["dim_date"]
    facts = store.read_appended("fact_sales")
    assert facts.count() == facts.select("sales_id").distinct().count() == first["fact_sales_new"]


def test_rep_dimension_tracks_office_only(spark, sf001):
    dim = sales.dim_sales_rep(RawTables(spark, sf001).sales_reps)
    per_rep = dim.groupBy("sales_rep_id").agg(F.sum(F.col("scd_active").cast("int")).alias("a"))
    assert per_rep.filter("a != 1").count() == 0


def test_geocaching_load_counts_are_stable(spark, sf001):
    a = dict(jobs.run_geocaching_load(spark, sf001).collect())
    b = dict(jobs.run_geocaching_load(spark, sf001).collect())
    assert a == b and a["dim_treasure_type"] == 225 and a["dim_rain"] == 3


def test_documents_parse_back_to_flat_rows(spark, sf001):
    docs = jobs.export_treasure_documents(spark, sf001).collect()
    flat = {(bytes(r["treasure_id"]), bytes(r["stage_id"])): r for r in
            jobs.treasure_stage_flat(spark, sf001).collect()}
    assert len(docs) == len(flat)
    for d in docs:
        parsed = json.loads(d["document"])
        row = flat[(bytes(d["treasure_id"]), bytes(d["stage_id"]))]
        assert parsed["treasure_id"] == bytes(row["treasure_id"]).hex()
        assert parsed["city_name"] == row["city_name"]
        assert parsed["stage"].get("description") == row["description"]


def test_schema_mismatch_is_rejected(spark, sf001):
    import pytest
    bad = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "id long, hunter_id string").write.parquet(
        os.path.join(bad, "treasure_log.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "treasure_log")


def test_profiles_for_all_extracts_match_single_extract(spark, sf001):
    raw = RawTables(spark, sf001)
    dates = users.extract_dates(raw.hunters)
    every = users.profiles(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                           dates=dates)
    for e in dates:
        one = users.profiles(raw.hunters, raw.cities, raw.countries, raw.treasures,
                             raw.treasure_log, dates=[e])
        a = sorted(map(tuple, every.filter(F.col("extract_date") == e).collect()))
        assert a == sorted(map(tuple, one.collect()))
