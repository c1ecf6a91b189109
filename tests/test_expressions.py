import datetime as dt


from trailstar.functions import expressions as X


def test_address_keeps_spaces_of_null_parts(spark):
    df = spark.createDataFrame([("12", None, "Oslo", "Norway"), (None, None, None, None)],
                               "n string, s string, c string, k string")
    got = [r[0] for r in df.select(X.spaced_address("n", "s", "c", "k")).collect()]
    assert got == ["12  Oslo Norway", "   "]


def test_experience_levels(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 3, 4, 10, 11]], "n long")
    got = [r[0] for r in df.select(X.experience_level("n")).collect()]
    assert got == ["Starter", "Amateur", "Amateur", "Professional", "Professional", "Pirate"]


def test_season_boundaries(spark):
    df = spark.createDataFrame([(m,) for m in [2, 3, 5, 6, 8, 9, 11, 12]], "m int")
    got = [r[0] for r in df.select(X.season("m")).collect()]
    assert got == ["Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn", "Winter"]


def test_integer_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", -3), ("b", -4)], "g string, v int")
    got = dict(df.groupBy("g").agg(X.integer_average("v").alias("a")).collect())
    assert got == {"a": 1, "b": -3}


def test_last_word_and_last_two_words(spark):
    rows = [("Republic of Kamra",), ("Kamra",), ("ends with space ",), ("UNITED STATES",),
            ("one two three four five",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(X.last_word("s"), X.last_two_words("s")).collect()
    assert [r[0] for r in got] == ["Kamra", "Kamra", "", "STATES", "five"]
    assert [r[1] for r in got] == ["of Kamra", "Kamra", "ends with space", "UNITED STATES",
                                   "four five"]


def test_rain_class_and_hour_label(spark):
    df = spark.createDataFrame([(None, 0), (0.99, 9), (1.0, 10)], "p double, h int")
    got = df.select(X.rain_class("p"), X.hour_label("h")).collect()
    assert [tuple(r) for r in got] == [("NO RAIN", "00:00"), ("NO RAIN", "09:00"), ("RAIN", "10:00")]


def test_elapsed_seconds_truncates_and_may_be_negative(spark):
    t = dt.datetime(2024, 1, 1, 23, 59, 0)
    rows = [(t, t + dt.timedelta(seconds=90, microseconds=900000)),
            (t, t - dt.timedelta(seconds=5, microseconds=500000)),
            (t, t + dt.timedelta(hours=2))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(X.elapsed_seconds("a", "b")).collect()]
    assert got == [90, -5, 7200]


def test_weekday_number_names(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (None,)], "n int")
    got = [r[0] for r in df.select(X.weekday_from_sunday_number("n")).collect()]
    assert got == ["Sunday", "Saturday", None, None]


def test_calendar_names_are_full(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    r = df.select(X.weekday_name("d"), X.month_name("d"), X.monday_based_weekday("d"),
                  X.sunday_based_weekday("d")).first()
    assert tuple(r) == ("Thursday", "February", 3, 4)


def test_differs_is_null_safe_and_case_sensitive(spark):
    df = spark.createDataFrame([(None, None), ("a", None), ("a", "A"), ("a", "a")], "x string, y string")
    got = [r[0] for r in df.select(X.differs(["x"], ["y"])).collect()]
    assert got == [False, True, True, False]
