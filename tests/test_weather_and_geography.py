import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import bag
from trailstar.plans import geography, weather
from trailstar.schemas import RAW_SCHEMAS
from trailstar.sources import xml_geo

FETCHED = dt.datetime(2024, 3, 2, 10, 0)


def _resp(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["weather_responses"])


def _body(times, temps, precip, codes):
    return json.dumps({"latitude": 1.0, "hourly": {"time": times, "temperature_2m": temps,
                                                    "precipitation": precip, "weathercode": codes}})


def test_weather_rows_stop_at_shortest_array_and_class_rain(spark):
    times = ["2024-03-01T00:00", "2024-03-01T01:00", "2024-03-01T02:00"]
    body = _body(times, [1.0, 2.0, 3.0], [None, 0.99], [0, 1, 2])
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    rows = [
        (1, "Oslo", 1.0, 2.0, start, end, 200, body, FETCHED),
        (1, "Oslo", 1.0, 2.0, start, end, 200, body, FETCHED),  # repeated delivery
        (2, "Oslo", 1.0, 2.0, start, end, 200, _body(times[:1], [1.0], [1.0], [61]), FETCHED),
        (3, "Bergen", 1.0, 2.0, dt.date(2024, 2, 1), dt.date(2024, 2, 29), 503, None, FETCHED),
        (4, "Bergen", 1.0, 2.0, start, end, 200, '{"error": true}', FETCHED),
        (5, "Bergen", 1.0, 2.0, start, end, 200, "not json", FETCHED),
    ]
    out = weather.weather_history(_resp(spark, rows)).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r["request_id"], []).append(r)
    assert sorted((r["hour"], r["weather_type"]) for r in by_req[1]) == [(0, "NO RAIN"), (1, "NO RAIN")]
    assert [(r["weather_type"], r["weather_code"]) for r in by_req[2]] == [("RAIN", 61)]
    for rid in (3, 4, 5):
        assert len(by_req[rid]) == 24
        assert {r["weather_type"] for r in by_req[rid]} == {"UNKNOWN"}
        assert {r["weather_code"] for r in by_req[rid]} == {None}
    assert {r["date"].date() for r in by_req[3]} == {dt.date(2024, 2, 1)}
    assert weather.weather_gap_fill(_resp(spark, rows)).count() == 24


def test_rain_lookup_prefers_rain_over_no_rain(spark):
    h = dt.datetime(2024, 3, 1, 5)
    rows = [(1, h, 1, 5, " Oslo", None, "NO RAIN"), (2, h, 1, 5, "Oslo ", 61, "RAIN"),
            (3, h, 1, 5, "Bergen", None, "UNKNOWN")]
    w = spark.createDataFrame(rows, "request_id long, date timestamp_ntz, day int, hour int, "
                                    "city string, weather_code int, weather_type string")
    got = {r["city_key"]: r["rain_id"] for r in weather.rain_by_city_hour(w).collect()}
    assert got == {"Oslo": 2, "Bergen": 3}


def test_month_windows_end_yesterday(spark):
    c = spark.createDataFrame([("Oslo", 1.0, 2.0)], "city_name string, latitude double, longitude double")
    w = weather.month_windows(c, 2020, dt.date(2020, 3, 15)).orderBy("start_date").collect()
    assert [(r["start_date"], r["end_date"]) for r in w] == [
        (dt.date(2020, 1, 1), dt.date(2020, 1, 31)), (dt.date(2020, 2, 1), dt.date(2020, 2, 29)),
        (dt.date(2020, 3, 1), dt.date(2020, 3, 14))]
    assert weather.month_windows(c, 2020, dt.date(2020, 1, 1)).count() == 0


# Made-up export documents for the test.
DOC_MANY = ("﻿<?xml version=\"1.0\" encoding=\"UTF-8\"?>\n<CountryList>"
            "<country co_name=\"Q&apos;arn Land\" sc=\"QA\" lc=\"QAR\">"
            "<city ci_name=\"X&apos;s Ford\" city_id=\"AAECAwQFBgcICQoLDA0ODw==\" post=\"00120\">"
            "<geo><lat>6.123450000000000e+001</lat><long>-1.5e+000</long></geo></city>"
            "<city ci_name=\"Жуково\" city_id=\"not base64!\" post=\"12345\"><geo><lat>1e1</lat>"
            "<long>2e1</long></geo></city>"
            "<city ci_name=\"Nogeo\" city_id=\"EBESExQVFhcYGRobHB0eHw==\" post=\"99999\"/>"
            "</country></CountryList>")
DOC_ONE = ("<CountryList><country co_name=\"Solo\" sc=\"SO\" lc=\"SOL\">"
           "<city ci_name=\"Only\" city_id=\"AAAAAAAAAAAAAAAAAAAAAA==\" post=\"01000\">"
           "<geo><lat>1.0</lat><long>2.0</long></geo></city></country></CountryList>")
DOC_NONE = "<CountryList><country co_name=\"Empty\" sc=\"EM\" lc=\"EMP\"></country></CountryList>"


def _files(spark):
    return spark.createDataFrame([("a.xml", DOC_MANY), ("b.xml", DOC_ONE), ("c.xml", DOC_NONE)],
                                 "file_name string, content string")


def test_xml_countries_and_cities(spark):
    parsed = xml_geo.parse_documents(_files(spark))
    countries = sorted(tuple(r) for r in xml_geo.countries(parsed).drop("file_name").collect())
    assert countries == [("EM", "EMP", "Empty"), ("QA", "QAR", "Q'arn Land"), ("SO", "SOL", "Solo")]
    cities = {r["city_name"]: r for r in xml_geo.cities(parsed).collect()}
    assert set(cities) == {"X's Ford", "Жуково", "Nogeo", "Only"}
    ford = cities["X's Ford"]
    assert bytes(ford["city_id"]) == bytes(range(16))
    assert (ford["latitude"], ford["longitude"], ford["postal_code"]) == (61.2345, -1.5, "00120")
    assert cities["Жуково"]["city_id"] is None
    assert cities["Nogeo"]["latitude"] is None and cities["Nogeo"]["postal_code"] == "99999"
    tables = geography.import_geography(_files(spark))
    assert tables["cities"].count() == 3 and tables["quarantine"].count() == 1


def test_load_script_recreates_rows(spark):
    script = geography.load_script(_files(spark)).collect()
    assert sum(r["kind"] == "country" for r in script) == 3
    assert sum(r["kind"] == "city" for r in script) == 3
    import tempfile
    where = tempfile.mkdtemp(prefix="load-script-")
    spark.sql("DROP TABLE IF EXISTS country2")
    spark.sql("DROP TABLE IF EXISTS city2")
    spark.sql("CREATE TABLE country2 (code string, code3 string, name string) USING parquet "
              f"LOCATION '{where}/country2'")
    spark.sql("CREATE TABLE city2 (city_id binary, city_name string, latitude double, "
              "longitude double, postal_code string, country_code string) USING parquet "
              f"LOCATION '{where}/city2'")
    for r in script:
        spark.sql(r["statement"].rstrip(";"))
    parsed = xml_geo.parse_documents(_files(spark))
    want_c = sorted(tuple(r) for r in xml_geo.countries(parsed).drop("file_name").collect())
    assert sorted(tuple(r) for r in spark.table("country2").collect()) == want_c
    want = sorted(tuple(r) for r in xml_geo.cities(parsed).filter(F.col("city_id").isNotNull()).collect())
    assert sorted(tuple(r) for r in spark.table("city2").collect()) == want


def test_country_lookup_by_parent_name(spark):
    countries = spark.createDataFrame([("QA", "QAR", "Q'arn Land"), ("SO", "SOL", "SOLO")],
                                      "code string, code3 string, name string")
    got = {r["city_name"]: r["country_code"] for r in
           xml_geo.cities_by_country_name(xml_geo.parse_documents(_files(spark)), countries).collect()}
    assert got["X's Ford"] == "QA" and got["Only"] is None


def test_xml_files_are_split_within_a_document(spark, tmp_path):
    city = '<city ci_name="Avon &gt; Vale" city_id="AAAAAAAAAAAAAAAAAAAAAA==" post="01"><geo><lat>1.5</lat>' \
           '<long>2</long></geo></city>'
    body = "".join(f'<country co_name="Land {i}" sc="L{i}" lc="LL{i}">\n{city * (1 + i % 3)}</country>\n'
                   f'<country co_name="a > b/ {i}" sc="E{i}" lc="EE{i}"/>' for i in range(200))
    documents = {"a.xml": f'<?xml version="1.0" encoding="UTF-8"?>\n<CountryList>{body}</CountryList>\n',
                 "b.xml": '<CountryList><country co_name="Alone" sc="A" lc="AA"></country></CountryList>',
                 "c.xml": "<CountryList/>"}
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    whole = xml_geo.parse_documents(spark.createDataFrame(list(documents.items()), "file_name string, content string"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        files = xml_geo.read_documents(spark, str(tmp_path))
        assert files.rdd.getNumPartitions() > 10
        split = xml_geo.parse_documents(files)
        for rows in (xml_geo.countries, xml_geo.cities):
            assert bag(rows(split).collect()) == bag(rows(whole).collect())
        assert split.count() == 401
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
