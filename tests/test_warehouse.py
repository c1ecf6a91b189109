"""The lasting warehouse: reruns, changed input, stopped runs and stopped streams."""

import os

import pytest
from pyspark.sql import functions as F

from trailstar import jobs
from trailstar.plans import geography, insights, weather
from trailstar.plans.geocaching import geocaching_star
from trailstar.sources import xml_geo
from trailstar.store import TableStore
from trailstar.streaming import jobs as streams
from trailstar.streaming.runner import table_stream
from trailstar.warehouse import close_run, finished_run, open_run, warehouse


@pytest.fixture
def copied(spark, sf001, tmp_path):
    """The raw tables as folders of part files that a test may add to."""
    for name in os.listdir(sf001):
        if name.split(".")[0] in ("treasure_log", "treasures", "treasure_stages", "stages", "hunters",
                                  "cities", "countries", "weather_responses"):
            spark.read.parquet(f"{sf001}/{name}").repartition(2).write.parquet(str(tmp_path / name))
    return str(tmp_path)


def test_sales_rerun_in_the_same_warehouse_adds_nothing(spark, sf001):
    jobs.run_sales_load(spark, sf001)
    assert dict(jobs.run_sales_load(spark, sf001).collect())["fact_sales_new"] == 0
    facts = jobs.load_fact_sales_incremental(spark, sf001).count()
    assert jobs.load_fact_sales_incremental(spark, sf001).count() == facts > 0


def test_new_raw_rows_reach_the_star(spark, copied):
    before = geocaching_star(spark, copied).logs.count()
    log = spark.read.parquet(f"{copied}/treasure_log.parquet").limit(1)
    log.withColumn("id", F.unhex(F.lit("00" * 16))).write.mode("append").parquet(
        f"{copied}/treasure_log.parquet")
    assert geocaching_star(spark, copied).logs.count() == before + 1


def test_a_stopped_run_is_taken_up_by_a_new_session(spark, tmp_path):
    store = lambda: warehouse(spark, str(tmp_path), "any")  # reads the catalogue anew
    first = open_run(store(), "state")
    assert open_run(store(), "state") == first
    assert open_run(store(), "other") != first
    last = open_run(store(), "state")
    close_run(store(), last)
    assert finished_run(store(), "state") == last and open_run(store(), "state") != last


class Stopped(Exception):
    """Stands for a lost driver."""


def test_hourly_finds_survive_a_stop_between_two_writes(spark, copied, tmp_path, monkeypatch):
    found = spark.read.parquet(f"{copied}/treasure_log.parquet").filter("log_type = 2")
    expected = (found.groupBy(F.date_trunc("hour", "log_time").alias("window_start"))
                .agg(F.count_distinct("id").alias("finds"), F.count_distinct("hunter_id").alias("finders")))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        store = TableStore(spark, str(tmp_path / "store"))
        return streams.stream_hourly_finds(table_stream(spark, copied, "treasure_log", 1), store,
                                           checkpoint)

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(TableStore, "write_snapshot", stop)  # the seen logs are stored, the counts not
        with pytest.raises(Exception, match="Stopped"):
            run()
    for _ in range(2):
        assert sorted(map(tuple, run().collect())) == sorted(map(tuple, expected.collect()))


def test_every_weather_response_gives_rows(spark):
    hour = '"time": ["2021-02-01T00:00"], "temperature_2m": [1.0], "precipitation": [2.0]'
    bodies = {1: '{"hourly": {%s, "weathercode": [3]}}' % hour, 2: '{"hourly": {%s}}' % hour,
              3: '{"hourly": {%s, "weathercode": ["x"]}}' % hour, 4: None, 5: "{}",
              6: '{"hourly": {%s, "weathercode": [3]}}' % hour.replace("2021-02", "soon")}
    rows = spark.createDataFrame(
        [(i, "C", 1.0, 2.0, "2021-02-01", 200, b) for i, b in bodies.items()],
        "request_id long, city_name string, latitude double, longitude double, start_date string, "
        "status int, body string").withColumn("start_date", F.to_date("start_date"))
    counts = dict(weather.weather_history(rows).groupBy("request_id").count().collect())
    assert counts == {1: 1, 2: 24, 3: 24, 4: 24, 5: 24, 6: 24}


def test_xml_keeps_spaces_and_load_script_backslashes(spark):
    name = " Pad\\tLand' "  # a backslash followed by t, not a tab
    xml = f'<CountryList><country co_name="{name}" sc="PL" lc="PAD"></country></CountryList>'
    files = spark.createDataFrame([("f", xml)], "file_name string, content string")
    assert xml_geo.countries(xml_geo.parse_documents(files)).first()["name"] == name
    statement = geography.load_script(files).first()["statement"]
    values = statement[statement.index("VALUES"):].rstrip(";")
    assert spark.sql(f"SELECT col3 FROM {values}").first()[0] == name


def test_insights_on_a_small_log(spark):
    logs = spark.createDataFrame(
        [(i, b"h", b"t", 2, f"2021-01-{i:02d} 10:00:00") for i in range(1, 13)]
        + [(1, b"h", b"t", 2, "2021-01-01 10:00:00"), (20, b"g", b"t", 2, "2021-01-05 10:00:00"),
           (21, b"g", b"u", 1, "2021-01-05 10:00:00")],
        "id int, hunter_id binary, treasure_id binary, log_type int, log_time string")
    levels = insights.hunter_level_history(logs).collect()
    assert {(bytes(r[0]), r[1], r[2][8:10], r[3] and r[3][8:10]) for r in levels} == {
        (b"h", "Amateur", "01", "04"), (b"h", "Professional", "04", "11"), (b"h", "Pirate", "11", None),
        (b"g", "Amateur", "05", None)}
    fact = spark.createDataFrame([(i,) for i in range(1, 12)] + [(20,), (20,), (99,)], "log_id int")
    row = insights.fact_reconciliation(logs, fact, fact.limit(0)).first()
    assert tuple(row) == (14, 13, 14, 0, 1, 1, 1, False)
    empty = insights.fact_reconciliation(logs.limit(0), fact.limit(0), fact.limit(0)).first()
    assert tuple(empty) == (0, 0, 0, 0, 0, 0, 0, True)
