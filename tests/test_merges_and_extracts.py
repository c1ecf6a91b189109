"""City merge, flat extract, owner report, retention, appended lookups and the sales stream."""

import datetime as dt
from collections import defaultdict

from helpers import bag
from pyspark.sql import functions as F

from trailstar import jobs
from trailstar.plans import geography, insights, lookups, reports, sales
from trailstar.plans.geocaching import geocaching_star
from trailstar.sources.tables import source_query
from trailstar.store import TableStore
from trailstar.streaming import jobs as streams
from trailstar.streaming.runner import folder_stream

CITY = "city_id string, city_name string, latitude double, longitude double, postal_code string, " \
       "country_code string"


def test_city_merge(spark):
    stored = spark.createDataFrame([
        ("a", "Ay", 1.0, 2.0, "01", "AA"), ("b", "Bee", 1.0, None, None, "AA"), ("c", "Cee", 1.0, 1.0, "1", None),
        ("d", "Dee", None, None, None, None), ("e", "Eee", 3.0, 3.0, "3", "EE")], CITY)
    imported = spark.createDataFrame([
        ("a", "Ay", 1.0, 2.0, None, "AA", "f1"), ("a", "Ay", 1.0, 2.0, None, "AA", "f2"),  # copies
        ("b", "bee", None, 5.0, None, "AA", "f1"), ("n", "New", None, None, None, "NN", "f1"),
        ("c", "X", 1.0, 1.0, "1", None, "f1"), ("c", "Y", 1.0, 1.0, "1", None, "f2"),  # contradiction
        ("m", "M", 1.0, 1.0, "1", None, "f1"), ("m", "M", 1.0, 1.0, "1", "MM", "f1")],
        CITY + ", file_name string")
    merged = geography.merge_cities(stored, imported)
    assert {tuple(r) for r in merged["cities"].collect()} == {
        ("a", "Ay", 1.0, 2.0, "01", "AA", "unchanged"), ("b", "bee", 1.0, 5.0, None, "AA", "updated"),
        ("c", "Cee", 1.0, 1.0, "1", None, "not_imported"), ("d", "Dee", None, None, None, None, "not_imported"),
        ("e", "Eee", 3.0, 3.0, "3", "EE", "not_imported"), ("n", "New", None, None, None, "NN", "new")}
    assert merged["set_aside"].count() == 4
    again = geography.merge_cities(merged["cities"].drop("change_kind"), imported)["cities"]
    assert again.filter("change_kind in ('new', 'updated')").count() == 0
    assert bag(again.drop("change_kind").collect()) == bag(merged["cities"].drop("change_kind").collect())


def test_flat_extract_gives_the_reports(spark, sf001):
    star, flat = geocaching_star(spark, sf001), jobs.publish_finds_extract(spark, sf001)
    assert bag(flat.select("log_id").collect()) == bag(star.fact.select("log_id").collect())
    for report, column in ((reports.finds_by_difficulty, "difficulty"), (reports.finds_by_address, "address")):
        counted = flat.groupBy(column).count()
        assert bag(counted.collect()) == bag(report(star).collect())


def test_owner_report(spark, sf001):
    star = geocaching_star(spark, sf001)
    treasures = spark.read.parquet(f"{sf001}/treasures.parquet").collect()
    owner = {bytes(t.id): bytes(t.owner_id) for t in treasures if t.owner_id is not None}
    finds = defaultdict(list)
    for r in star.fact.join(star.resolved.select("log_id", "treasure_id", "log_time"), "log_id").collect():
        if bytes(r.treasure_id) in owner:
            finds[owner[bytes(r.treasure_id)]].append(r)
    rows = {bytes(r.owner_id): r for r in jobs.owner_report(spark, sf001).collect()}
    assert rows.keys() == set(owner.values())
    for key, row in rows.items():
        mine = finds[key]
        assert row.treasures == list(owner.values()).count(key)
        assert row.finds == len(mine) and row.finders == len({bytes(r.hunter_id) for r in mine})
        assert row.own_finds == sum(bytes(r.hunter_id) == key for r in mine)
        assert row.last_find == max((r.log_time for r in mine), default=None)
        assert row.average_duration == (int(sum(r.duration for r in mine) / len(mine)) if mine else None)


def test_statement_parameters_are_values(spark):
    view = {"things": spark.createDataFrame([("a' or 'x",), ("b",)], "name string")}
    sql = "select count(*) from things where name = :name"
    assert source_query(spark, sql, view, {"name": "a' or 'x"}).first()[0] == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("things")]


def test_hunter_retention(spark):
    logs = spark.createDataFrame(
        [(1, 2, "a", "2021-01-31"), (2, 2, "a", "2021-01-01"), (2, 2, "a", "2021-01-01"), (3, 2, "a", "2021-03-01"),
         (4, 2, "b", "2021-01-05"), (5, 1, "b", "2021-02-01"), (6, 2, "c", "2022-01-01"),
         (7, 2, "b", "2022-01-31")], "id int, log_type int, hunter_id string, day string") \
        .withColumn("log_time", F.to_timestamp_ntz("day"))
    day = dt.date
    assert {tuple(r) for r in insights.hunter_retention(logs).collect()} == {
        (day(2021, 1, 1), 0, 2, 2, 1.0), (day(2021, 1, 1), 2, 2, 1, 0.5), (day(2021, 1, 1), 12, 2, 1, 0.5),
        (day(2022, 1, 1), 0, 1, 1, 1.0)}


def test_appended_rows_stay(spark, tmp_path):
    store = lambda: TableStore(spark, str(tmp_path))
    source = spark.createDataFrame([("A", "Ay")], "code string, name string")
    add = lambda rows, table: sorted(map(tuple, lookups.append_to_stored(
        store(), "places", rows, table, "code").collect()))
    # Made-up literal rows.
    assert add(source, [("B", "Bee"), ("B", "again"), ("A", "taken")]) == [("A", "Ay"), ("B", "Bee")]
    more = source.union(spark.createDataFrame([("D", "Dee")], source.schema))
    assert add(more, [("C", "Cee"), ("B", "other")]) == [("A", "Ay"), ("B", "Bee"), ("C", "Cee"), ("D", "Dee")]
    assert store().read_appended("places_rejected").count() == 3


def test_sales_stream_does_not_depend_on_batches(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/rep_orders.parquet").limit(400)
    twice = orders.limit(60).withColumn("amount", (F.col("amount") - 1).cast("decimal(18,2)"))
    earlier = orders.limit(20).withColumn("order_date", F.lit(dt.date(1990, 1, 1)))  # no such day
    reps = sales.dim_sales_rep(spark.read.parquet(f"{sf001}/sales_reps.parquet")).checkpoint()
    from trailstar.plans.calendar import dim_day_quarter
    days = dim_day_quarter(orders).checkpoint()
    store = TableStore(spark, str(tmp_path / "store"))
    for part in (orders, twice.union(orders.limit(100)), earlier):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        out = streams.stream_sales_fact_append(folder_stream(spark, str(tmp_path / "in"), "rep_orders", 1),
                                               days, reps, store, str(tmp_path / "checkpoint"))
    everything = spark.read.parquet(str(tmp_path / "in"))
    expected = sales.sales_facts(sales.resolve_orders(sales.candidate_orders(everything, None), days, reps))
    assert bag(out.collect()) == bag(expected.select(*out.columns).collect())


def test_audits_of_earlier_loads_stay(spark, sf001):
    assert jobs.fact_reconciliation(spark, sf001).first().balanced
    jobs.load_fact_treasure_found(spark, sf001)
    row = jobs.fact_reconciliation(spark, sf001)
    assert row.count() == 1 and row.first().balanced
    assert jobs.warehouse(spark, sf001, "tables").read_appended("fact_audit").count() >= 2


def test_checks_are_counted_while_writing(spark, sf001):
    rows = jobs.validate_treasure_log(spark, sf001)
    counts = dict(jobs.warehouse(spark, sf001, "tables").read("log_checks").collect())
    found = dict(rows.filter("problem is not null").groupBy("problem").count().collect())
    assert counts.pop("rows") == rows.count() and {k: v for k, v in counts.items() if v} == found


def test_monthly_admission(spark, sf001):
    months = jobs.admit_monthly_logs(spark, sf001, limit=0.02).collect()
    judged = jobs.validate_treasure_log(spark, sf001)
    assert sum(m.bad_logs for m in months) == judged.filter("problem is not null").count()
    assert sum(m.logs + m.repeats for m in months) == spark.read.parquet(f"{sf001}/treasure_log.parquet").count()
    assert {m.admitted for m in months} == {True, False}
    assert all(m.admitted == (m.bad_logs / m.logs <= 0.02) for m in months)
    stored = jobs.warehouse(spark, sf001, "tables").read("logs_by_month").groupBy("month", "part").count()
    assert {(r["month"], r.part, r["count"]) for r in stored.collect()} == {
        (m.month, "admitted" if m.admitted else "refused", m.logs - m.bad_logs * m.admitted) for m in months}


def test_weather_is_requested_until_it_landed(spark, tmp_path):
    from trailstar.plans.weather import missing_windows
    from trailstar.sources.weather_fetch import land_missing
    day = dt.date
    windows = spark.createDataFrame(
        [("A ", 1.0, 2.0, day(2021, m, 1), day(2021, m, 28)) for m in range(1, 6)]
        + [("B", None, 2.0, day(2021, 1, 1), day(2021, 1, 31))],
        "city_name string, latitude double, longitude double, start_date date, end_date date")
    body = '{"hourly": {"time": ["2021-02-01T00:00"], "temperature_2m": [1.0], "precipitation": [2.0], ' \
           '"weathercode": [3]}}'
    responses = spark.createDataFrame(
        [(1, " A", 1.0, 2.0, day(2021, 1, 1), day(2021, 1, 28), 503, None),
         (2, "A", 1.0, 2.0, day(2021, 1, 1), day(2021, 1, 28), 200, body),  # a retry that succeeded
         (3, "A", 1.0, 2.0, day(2021, 2, 1), day(2021, 2, 27), 200, body),  # too short
         (4, "a", 1.0, 2.0, day(2021, 3, 1), day(2021, 3, 28), 200, body),  # another city
         (5, "A", 1.0, 2.0, day(2021, 4, 1), day(2021, 4, 28), 200, "{}"),
         (5, "A", 1.0, 2.0, day(2021, 4, 1), day(2021, 4, 28), 200, "{}")],
        "request_id long, city_name string, latitude double, longitude double, start_date date, "
        "end_date date, status int, body string")
    missing = missing_windows(windows, responses)
    assert {(r.start_date.month, r.earlier_requests) for r in missing.collect()} == {
        (2, 1), (3, 0), (4, 1), (5, 0)}
    fetch = lambda lat, lon, start, end: (200, "{}")
    path = str(tmp_path / "landed")
    assert land_missing(missing, fetch, path, 1000, at_once=3) == 4
    assert land_missing(missing, fetch, path, 1000) == 0
    assert spark.read.parquet(path).select("start_date").distinct().count() == 4
