"""Reports over small hand-made stars whose answers are known."""

import datetime as dt

import pytest

from trailstar.plans import reports, users
from trailstar.plans.geocaching import GeocachingStar


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    tables = dict.fromkeys(GeocachingStar.__dataclass_fields__)
    tables["fact"] = spark.createDataFrame(
        [(1, 1, 1, 1, 2, 10), (2, 1, 1, 1, 2, 15), (3, 2, 2, 2, 1, -4), (4, 2, 2, 2, 3, -3),
         (5, 1, 3, 3, 2, 100)],
        "treasure_found_id long, dim_day_sk int, dim_treasure_type_sk int, dim_user_sk long, "
        "rain_id int, duration long")
    tables["dim_treasure_type"] = spark.createDataFrame(
        [(1, 0, 0, 1, 0), (2, 1, 2, 2, 1), (3, 1, 0, 3, 2)],
        "treasure_type_sk int, difficulty int, terrain int, size int, visibility int")
    tables["dim_user"] = spark.createDataFrame(
        [(1, "12 High Street Avon Vale", "Amateur"), (2, "3 Mill Lane Brook Vale", "Professional"),
         (3, "Lone", "Professional")], "user_sk long, address string, experience_level string")
    tables["dim_rain"] = spark.createDataFrame(
        [(1, "NO RAIN"), (2, "RAIN"), (3, "UNKNOWN")], "rain_id int, rain_category string")
    tables["dim_day"] = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)],
                                              "day_sk int, year int, month int")
    # The third row found no user, so it is not a fact.
    tables["resolved"] = spark.createDataFrame(
        [("t1", 1, 2, 1, 1), ("t1", 1, 3, 1, 1), ("t1", 1, 1, None, 1), ("t2", 2, 2, 1, 1)],
        "treasure_id string, dim_day_sk int, rain_id int, dim_user_sk long, "
        "dim_treasure_type_sk int")
    return GeocachingStar(**tables)


def test_integer_averages_truncate(star):
    assert rows(reports.rain_by_difficulty(star)) == [(0, 1), (1, 5)]
    assert rows(reports.duration_by_rain(star)) == [("NO RAIN", -4), ("RAIN", 41), ("UNKNOWN", -3)]
    assert dict(rows(reports.duration_by_experience(star))) == {"Amateur": 12, "Professional": 31}
    assert dict(rows(reports.stages_by_experience(star))) == {"Amateur": 1, "Professional": 2}


def test_find_counts_come_largest_first(star):
    assert rows(reports.finds_by_difficulty(star)) == [(1, 3), (0, 2)]
    assert rows(reports.finds_by_country(star)) == [("Vale", 4), ("Lone", 1)]
    assert rows(reports.professional_by_visibility(star)) == [(1, 2), (2, 1)]
    by_address = rows(reports.finds_by_address(star))
    assert [n for _, n in by_address] == [2, 2, 1] and by_address[-1][0] == "Lone"
    assert dict(rows(reports.finds_by_cache_type(star))) == {"Physical": 3, "Virtual": 2}


def test_monthly_finds_leave_out_rejects_and_keep_unknown_places(spark, star):
    treasures = spark.createDataFrame([("t1", "c1"), ("t2", None)], "id string, city_city_id string")
    cities = spark.createDataFrame([("c1", "VA")], "city_id string, country_code string")
    countries = spark.createDataFrame([("VA", "Vale")], "code string, name string")
    got = rows(reports.monthly_finds_by_country_rain(star, treasures, cities, countries))
    assert set(got) == {(2024, 1, "Vale", 2, 1, 1), (2024, 2, None, 1, 1, 0)} and len(got) == 2


def test_every_extract_adds_a_version(spark):
    day = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    parts = ("Ann", "Lee", "1", "High Street", "Avon", "Vale", 0, "Starter", 0)
    profiles = spark.createDataFrame(
        [(day[0], "early", *parts), (day[1], "early", *parts), (day[0], "late", *parts),
         (day[1], "silent", *parts)],
        "extract_date date, user_id string, first_name string, last_name string, number string, "
        "street string, city_name string, country_name string, logs_no long, "
        "experience_level string, is_dedicator int")
    logs = spark.createDataFrame(
        [("early", dt.datetime(2024, 1, 5, 9)), ("early", dt.datetime(2024, 1, 3, 8)),
         ("late", dt.datetime(2024, 2, 20, 7))], "hunter_id string, log_time timestamp_ntz")
    found = users.dim_user_append_version(profiles, day, logs)
    end, loads = dt.datetime(2040, 1, 1), [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]
    assert sorted(rows(found.select("user_id", "scd_version", "scd_start", "scd_end",
                                    "scd_active"))) == [
        ("early", 1, dt.datetime(2024, 1, 3, 8), loads[1], False),
        ("early", 2, loads[1], end, True),
        ("late", 1, dt.datetime(2024, 2, 20, 7), end, True),
        ("silent", 1, loads[1], end, True)]
    assert sorted(r.user_sk for r in found.collect()) == [1, 2, 3, 4]
