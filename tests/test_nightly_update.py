"""A warehouse that goes on from its last load equals one that is loaded from scratch."""

import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F

from trailstar import jobs
from trailstar.operators import history, keys, scd2
from trailstar.operators.keys import assign_lasting_keys
from trailstar.plans import facts, predict, users, weather
from trailstar.plans.geocaching import (SOURCES, geocaching_star, run_night,
                                        two_nights)
from trailstar.sources.tables import RawTables
from trailstar.store import TableStore
from trailstar.streaming.jobs import STREAM_FACT_COLUMNS, stream_fact_treasure_found
from trailstar.streaming.runner import table_stream
from trailstar.warehouse import input_state


@pytest.mark.parametrize("cutoff", [dt.date(2020, 1, 1), dt.date(2025, 1, 1)])
def test_update_equals_a_full_load(spark, sf001, cutoff):
    full = geocaching_star(spark, sf001)
    store, one, two = two_nights(spark, sf001, cutoff)
    version = lambda star: star.dim_user.select(F.col("user_sk").alias("dim_user_sk"), "user_id",
                                                "scd_version")
    plain = lambda star: star.fact.join(version(star), "dim_user_sk").drop("dim_user_sk", "creation_date")
    assert one.fact.count() < full.fact.count()
    assert bag(plain(two).collect()) == bag(plain(full).select(*plain(two).columns).collect())
    for name in ("dim_day", "weather_history", "rejects", "logs", "treasure_profile"):
        left, right = (getattr(star, name) for star in (two, full))
        assert bag(left.select(*sorted(left.columns)).collect()) == \
            bag(right.select(*sorted(left.columns)).collect()), name
    assert bag(two.dim_user.drop("user_sk").collect()) == bag(full.dim_user.drop("user_sk").collect())
    assert bag(two.find_totals.collect()) == bag(facts.find_totals(full.resolved).collect())
    third = run_night(spark, RawTables(spark, sf001), store, "third", two.run_id)
    assert third.fact.count() == two.fact.count()
    assert spark.read.parquet(store.entry("fact_renewed", third.run_id)["path"]).count() == 0


def test_only_touched_facts_are_looked_up_again(spark, sf001):
    store, one, two = two_nights(spark, sf001, dt.date(2025, 1, 1))
    renewed = spark.read.parquet(store.entry("fact_renewed", two.run_id)["path"]).count()
    assert two.resolved.count() - one.resolved.count() < renewed < two.resolved.count()


def test_a_stopped_night_is_taken_up(spark, sf001, tmp_path, monkeypatch):
    store = lambda: TableStore(spark, str(tmp_path))
    raw, state = RawTables(spark, sf001), input_state(spark, sf001, SOURCES)
    written = []
    write = TableStore.write_snapshot

    def stop_at_facts(self, name, *args, **more):
        if name == "fact_resolved":
            raise RuntimeError("stopped")
        written.append(name)
        return write(self, name, *args, **more)

    with monkeypatch.context() as m:
        m.setattr(TableStore, "write_snapshot", stop_at_facts)
        with pytest.raises(RuntimeError):
            run_night(spark, raw, store(), state)
    keys = store().read_appended("user_keys").count()
    star = run_night(spark, raw, store(), state)
    assert len(set(written)) == len(written) and store().read_appended("user_keys").count() == keys
    assert star.fact.count() == geocaching_star(spark, sf001).fact.count()


def test_keys_of_user_versions_last(spark, sf001):
    rows = jobs.lasting_user_keys(spark, sf001).collect()
    old = [r.user_sk_before for r in rows if r.user_sk_before is not None]
    assert old and all(r.user_sk == r.user_sk_before for r in rows if r.user_sk_before is not None)
    assert len({r.user_sk for r in rows}) == len(rows)
    assert min(r.user_sk for r in rows if r.user_sk_before is None) > max(old)
    assert sum(r.finds for r in rows) == geocaching_star(spark, sf001).fact.count()


def test_lasting_keys_of_new_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    give = lambda *names: {r.k: r.sk for r in assign_lasting_keys(
        store, "keys", spark.createDataFrame([(n, 1) for n in names], "k string, v int"), ["k"],
        "sk").collect()}
    assert give("m", "p") == {"m": 1, "p": 2}
    assert give("a", "p", "z") == {"a": 3, "p": 2, "z": 4}
    assert give("m") == {"m": 1}


def test_one_pass_history_equals_merges(spark):
    dates = [dt.date(2021, 12, 31), dt.date(2022, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 12, 31)]
    offices = {"a": ["N", "N", None, "N"], "b": [None, None, "S", "S"], "c": ["-", "E", "-", "E"],
               "d": ["-", "-", "-", "W"], "e": ["n", "N", "N", "n"]}  # "-": not in the extract
    rows = [(d, k, f"{k}{i}", o[i]) for k, o in offices.items() for i, d in enumerate(dates) if o[i] != "-"]
    snaps = spark.createDataFrame(rows, "extract_date date, k string, name string, office string")
    found = history.versions(snaps, "k", ["name", "office"], ["office"],
                             F.date_add("extract_date", 1).cast("timestamp_ntz"))
    each = history.by_extract(found, dates)
    dim = None
    for e in dates:
        snap = snaps.filter(F.col("extract_date") == F.lit(e)).drop("extract_date")
        at = users.load_time(e)
        dim = scd2.initial_load(snap, "k", ["name", "office"], "sk", at) if dim is None else \
            scd2.merge(dim, snap, "k", ["name", "office"], ["office"], at, "sk")
        dim = dim.checkpoint()
        seen = each.filter(F.col("extract_date") == F.lit(e)).select(*dim.drop("sk").columns)
        assert bag(seen.collect()) == bag(dim.drop("sk").collect())
    assert bag(history.current(found).select(*dim.drop("sk").columns).collect()) == \
        bag(dim.drop("sk").collect())


def test_lookups_leave_the_logs_in_place(spark, sf001, monkeypatch):
    star = geocaching_star(spark, sf001)
    raw = RawTables(spark, sf001)
    attributes = facts.treasure_attributes(raw.treasures, star.treasure_profile, raw.cities).checkpoint()

    def look_up():
        return facts.resolve_found_logs(star.logs, star.dim_user, attributes, star.dim_day,
                                        star.weather_history, dt.datetime(2026, 1, 1), True)

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the tables were too large for Spark to choose a broadcast
    try:
        plan = lambda: look_up()._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan()
        small = bag(look_up().collect())
        monkeypatch.setattr(facts, "SMALL_ROWS", 0)
        assert "SortMergeJoin" in plan()
        assert bag(look_up().collect()) == small
    finally:
        spark.conf.set(threshold, before)


def test_training_tasks_hold_few_finds(spark, monkeypatch):
    monkeypatch.setattr(predict, "TASK_ROWS", 100)
    finds = spark.range(5000).select(F.col("id").cast("string").alias("log_id")).coalesce(1)
    parts = predict.in_even_parts(finds).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 5000
    assert max(p["count"] for p in parts) < 200


@pytest.mark.parametrize("largest", [1_000_000, 1])
def test_ids_get_dense_keys_in_byte_order(spark, monkeypatch, largest):
    monkeypatch.setattr(keys, "LARGEST_GROUP", largest)
    ids = [b"", b"\x00", b"\x00\x01", b"\x00\x01\x05", b"\x00\x01\x90", b"\x7f\xff", b"\x80", b"\xff\x00\x01"]
    rows = spark.createDataFrame([(bytearray(i),) for i in reversed(ids)] + [(None,)], "id binary")
    got = {r.id: r.k for r in keys.assign_dense_keys_to_ids(rows, "id", "k").collect()}
    assert got == {i: n for n, i in enumerate([None, *ids], 1)}


def test_facts_are_numbered_without_a_copy_of_them(spark, sf001):
    star = geocaching_star(spark, sf001)
    numbered = facts.number_facts(facts.accepted(star.resolved))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "fact_resolved" in str(numbered.inputFiles()) and "log_id" in plan
    assert not any("LogicalRDD" in line and "log_id" in line for line in plan.splitlines())


def test_a_month_of_weather_is_one_row(spark):
    hours = [("Ash", dt.datetime(2024, 1, 31, 23), 2), ("Ash", dt.datetime(2024, 1, 1, 0), 1),
             ("Ash", dt.datetime(2024, 1, 31, 22), 3), ("Ash", dt.datetime(2024, 2, 29, 5), 1)]
    table = spark.createDataFrame(hours, "city_key string, hour_ts timestamp_ntz, rain_id int")
    months = weather.codes_by_month(table, F.col("rain_id"))
    assert months.count() == 2
    without = [(dt.datetime(2024, 1, 31, 21), None), (dt.datetime(2024, 2, 1, 5), None)]
    asked = table.select("hour_ts", "rain_id").unionByName(
        spark.createDataFrame(without, "hour_ts timestamp_ntz, rain_id int"))
    found = asked.withColumn("month", F.trunc("hour_ts", "month")).join(months, "month")
    assert all(r.got == r.rain_id for r in found.select("rain_id", weather.code_at("hour_ts").alias("got")).collect())


def test_tables_are_stored_small(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_snapshot("numbers", spark.range(10))
    assert all(".zstd." in f for f in store.read("numbers").inputFiles())


def test_an_update_writes_and_compares_new_logs_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_snapshot("logs", spark.range(100), "one")
    store.extend_snapshot("logs", "one", "two", spark.range(100, 103))
    store.extend_snapshot("logs", "two", "three", spark.range(103, 104))
    again = TableStore(spark, str(tmp_path))
    assert [again.read_version("logs", t).count() for t in ("one", "two", "three")] == [100, 103, 104]
    assert again.read("logs").count() == again.entry("logs", "three")["rows"] == 104
    assert spark.read.parquet(again.entry("logs", "three")["path"]).count() == 1
    log = lambda i, *day: (bytearray([i]), dt.datetime(*day) if day else None)
    old = [log(1, 2024, 1, 1), log(1, 2024, 1, 1), log(2, 2024, 1, 2), log(3)]
    new = [log(4, 2024, 1, 2), log(5, 2024, 1, 3), log(6)]
    before, now = (spark.createDataFrame(r, "id binary, log_time timestamp_ntz") for r in (old, old + new))
    read = users.logs_of_changed_days(now, users.logs_per_day(before), users.logs_per_day(now))
    assert sorted(r.id[0] for r in read.collect()) == [2, 3, 4, 5, 6]


def test_a_stream_stages_only_what_it_stores(spark, sf001, tmp_path, monkeypatch):
    frame, staged = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    star, raw = geocaching_star(spark, sf001), RawTables(spark, sf001)
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: staged.append(self.columns) or
                        checkpoint(self, *a, **k))
    stored = stream_fact_treasure_found(table_stream(spark, sf001, "treasure_log"), star, raw.treasures, raw.cities,
                                        TableStore(spark, str(tmp_path / "store")), str(tmp_path / "state"))
    assert stored.count() == star.fact.count()
    assert staged == [[*STREAM_FACT_COLUMNS, "log_date"]]
