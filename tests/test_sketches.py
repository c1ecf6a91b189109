"""Approximate queries checked against exact counts computed by brute force."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trailstar import jobs
from trailstar.plans.geocaching import geocaching_star
from trailstar.sources.tables import RawTables


def test_distinct_finders_within_bounds(spark, sf01):
    logs = RawTables(spark, sf01).treasure_log.filter("log_type = 2").select(
        "treasure_id", "hunter_id").collect()
    exact = defaultdict(set)
    for r in logs:
        exact[bytes(r["treasure_id"])].add(None if r["hunter_id"] is None else bytes(r["hunter_id"]))
    exact = {k: len({h for h in v if h is not None}) for k, v in exact.items()}
    est = {bytes(r["treasure_id"]): r["finders"] for r in
           jobs.approx_distinct_finders_by_treasure(spark, sf01).collect()}
    assert set(est) == set(exact)
    within5 = 0
    for k, n in exact.items():
        e = est[k]
        if n <= 100:
            assert e == n, (n, e)
        assert abs(e - n) <= 0.10 * n
        within5 += abs(e - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_heavy_hitters_law(spark, sf01):
    rows = RawTables(spark, sf01).treasure_log.filter("log_type = 2").dropDuplicates(["id"]) \
        .select("treasure_id").collect()
    counts = Counter(bytes(r["treasure_id"]) for r in rows)
    n = sum(counts.values())
    got = {bytes(r["treasure_id"]): r["est_finds"] for r in jobs.approx_top_treasures(spark, sf01).collect()}
    assert len(got) <= 20
    for k, c in counts.items():
        if c >= 0.02 * n:
            assert k in got
    for k, e in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(e - counts[k]) <= 0.001 * n


def test_duration_quantiles_are_values_near_target_rank(spark, sf01):
    star = geocaching_star(spark, sf01)
    rows = (star.fact.join(star.dim_user.select(F.col("user_sk").alias("dim_user_sk"),
                                                "experience_level"), "dim_user_sk")
            .select("experience_level", "duration").collect())
    groups = defaultdict(list)
    for r in rows:
        groups[r["experience_level"]].append(r["duration"])
    out = {r["experience_level"]: r for r in
           jobs.approx_duration_percentiles_by_level(spark, sf01).collect()}
    assert set(out) == set(groups)
    for level, values in groups.items():
        values.sort()
        size = len(values)
        assert out[level]["facts"] == size
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = out[level][col]
            assert v in values
            target = q * size
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * size + 1
