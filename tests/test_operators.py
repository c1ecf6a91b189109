import datetime as dt

from pyspark.sql import functions as F

from trailstar.operators import scd2
from trailstar.operators.dedupe import first_per_key, one_version_per_key
from trailstar.operators.keys import assign_dense_keys
from trailstar.plans.geography import reconcile


def test_dense_keys_are_consecutive_and_independent_of_partitioning(spark):
    base = spark.range(0, 500).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    a = assign_dense_keys(base.repartition(7), ["k"], "sk", start=10)
    b = assign_dense_keys(base.coalesce(1), ["k"], "sk", start=10, partitions=3)
    ra = dict(a.select("k", "sk").collect())
    rb = dict(b.select("k", "sk").collect())
    assert sorted(ra.values()) == list(range(11, 511))
    assert ra == rb
    ordered = [k for k, _ in sorted(ra.items(), key=lambda kv: kv[1])]
    assert ordered == sorted(ordered)


def test_binary_keys_order_by_unsigned_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\xff"),), (bytearray(b"\x01"),), (bytearray(b"\x80"),)],
                               "k binary")
    got = {bytes(r["k"]): r["sk"] for r in assign_dense_keys(df, ["k"], "sk").collect()}
    assert got == {b"\x01": 1, b"\x80": 2, b"\xff": 3}


def test_first_per_key_puts_nulls_last(spark):
    rows = [(1, None, 5), (1, dt.date(2024, 1, 2), 9), (1, dt.date(2024, 1, 2), 3), (2, None, 1)]
    df = spark.createDataFrame(rows, "id int, d date, a int")
    got = {r["id"]: (r["d"], r["a"]) for r in first_per_key(df, ["id"], ["d", "a"]).collect()}
    assert got == {1: (dt.date(2024, 1, 2), 3), 2: (None, 1)}


def test_conflicting_rows_fail(spark):
    import pytest
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id int, v string")
    with pytest.raises(Exception):
        one_version_per_key(df, ["id"], "conflict").collect()
    ok = spark.createDataFrame([(1, "a"), (1, "a")], "id int, v string")
    assert one_version_per_key(ok, ["id"], "conflict").count() == 1


def _snap(spark, rows):
    return spark.createDataFrame(rows, "k string, name string, office string")


def test_scd2_three_snapshots_keep_invariants(spark):
    t1, t2, t3 = (dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))
    s1 = _snap(spark, [("a", "Ann", "North"), ("b", "Bob", "South"), ("c", "Cy", None)])
    # b moves, c gets an office, a is renamed only (ignored), d is new
    s2 = _snap(spark, [("a", "ANN", "North"), ("b", "Bob", "East"), ("c", "Cy", "West"),
                       ("d", "Di", "North")])
    # a absent (kept), b moves back
    s3 = _snap(spark, [("b", "Bob", "South"), ("c", "Cy", "West"), ("d", "Di", "North")])
    vals, tracked = ["name", "office"], ["office"]
    d = scd2.initial_load(s1, "k", vals, "sk", t1).checkpoint()
    d = scd2.merge(d, s2, "k", vals, tracked, t2, "sk").checkpoint()
    d = scd2.merge(d, s3, "k", vals, tracked, t3, "sk").checkpoint()
    rows = d.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    assert {k: len(v) for k, v in by_key.items()} == {"a": 1, "b": 3, "c": 2, "d": 1}
    for versions in by_key.values():
        versions.sort(key=lambda r: r["scd_version"])
        assert [r["scd_version"] for r in versions] == list(range(1, len(versions) + 1))
        assert sum(r["scd_active"] for r in versions) == 1 and versions[-1]["scd_active"]
        for a, b in zip(versions, versions[1:]):
            assert a["scd_end"] == b["scd_start"]
    assert by_key["a"][0]["name"] == "Ann"
    assert sorted(r["sk"] for r in rows) == list(range(1, len(rows) + 1))
    again = scd2.merge(d, s3, "k", vals, tracked, t3, "sk")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_scd2_rejects_load_time_before_row_start(spark):
    import pytest
    s1 = _snap(spark, [("a", "Ann", "North")])
    d = scd2.initial_load(s1, "k", ["name", "office"], "sk", dt.datetime(2024, 1, 1))
    s2 = _snap(spark, [("a", "Ann", "South")])
    with pytest.raises(Exception):
        scd2.merge(d, s2, "k", ["name", "office"], ["office"], dt.datetime(2023, 1, 1), "sk").collect()


def test_reconcile_counts_pairs_and_distinct_rows(spark):
    left = spark.createDataFrame([("ab", "c"), ("ab", "c"), ("x", None), ("Q", "r")], "a string, b string")
    right = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("ab", "c"), ("ab", "c"), ("q", "r")],
                                  "a string, b string")
    r = reconcile(left, right, ["a", "b"]).first()
    assert (r["matched_pairs"], r["left_distinct"], r["right_distinct"]) == (6, 2, 3)
    r = reconcile(left, right, ["a", "b"], collation="UTF8_LCASE").first()
    assert r["matched_pairs"] == 7
