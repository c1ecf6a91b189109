"""Table audits and log validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Number of child rows whose non-NULL ``col`` matches no parent key.

    Rows are counted per key first, so a key with very many rows is one row in the join.
    """
    per_key = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
    return (per_key.join(parent.select(F.col(parent_col).alias(col)), col, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))


def check_constraints(spark: SparkSession, raw) -> DataFrame:
    """Eight key, not-null and reference rules with their violation counts (0 when none).

    Each rule reads the one column that it judges.  The eight one-row results are unioned, so the
    output is eight rows however large the tables are.
    """
    log, hunters = raw.treasure_log, raw.hunters
    dup_ids = (log.groupBy("id").count().filter(F.col("count") > 1)
               .agg(F.count(F.lit(1)).alias("violations")))

    rules = [
        ("treasure_log.id unique", dup_ids),
        ("treasure_log.hunter_id references hunters",
         _orphans(log, "hunter_id", hunters, "id")),
        ("treasure_log.treasure_id references treasures",
         _orphans(log, "treasure_id", raw.treasures, "id")),
        ("treasure_log.session_start not null",
         log.agg(F.count_if(F.col("session_start").isNull()).alias("violations"))),
        ("treasures.owner_id references hunters",
         _orphans(raw.treasures, "owner_id", hunters, "id")),
        ("cities.country_code references countries",
         _orphans(raw.cities, "country_code", raw.countries, "code")),
        ("treasure_stages.stages_id references stages",
         _orphans(raw.treasure_stages, "stages_id", raw.stages, "id")),
        ("stages.visibility not null",
         raw.stages.agg(F.count_if(F.col("visibility").isNull()).alias("violations"))),
    ]
    out = None
    for name, df in rules:
        row = df.select(F.lit(name).alias("rule"), F.col("violations").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out


LOG_CHECKS = ["unknown_hunter", "unknown_treasure", "missing_session_start", "negative_duration"]


def judge_logs(treasure_log: DataFrame, hunters: DataFrame, treasures: DataFrame) -> DataFrame:
    """Each distinct log with its number of ``deliveries`` and one flag for each of LOG_CHECKS."""
    other = [c for c in treasure_log.columns if c != "id"]
    logs = (treasure_log.groupBy("id")
            .agg(F.any_value(F.struct(*other)).alias("_log"), F.count("*").alias("deliveries"))
            .select("id", *[F.col(f"_log.{c}").alias(c) for c in other], "deliveries"))
    known_h = hunters.select(F.col("id").alias("hunter_id")).distinct().withColumn("_h", F.lit(True))
    known_t = treasures.select(F.col("id").alias("treasure_id")).withColumn("_t", F.lit(True))
    joined = logs.join(known_h, "hunter_id", "left").join(known_t, "treasure_id", "left")
    failed = [F.col("_h").isNull(), F.col("_t").isNull(), F.col("session_start").isNull(),
              F.coalesce(F.col("session_start") > F.col("log_time"), F.lit(False))]
    return joined.select(*treasure_log.columns, "deliveries",
                         *[f.alias(c) for f, c in zip(failed, LOG_CHECKS)])


def first_problem() -> F.Column:
    """The first check that a judged log fails, or NULL."""
    return F.coalesce(*[F.when(F.col(c), c) for c in LOG_CHECKS])


def validate_logs(treasure_log: DataFrame, hunters: DataFrame, treasures: DataFrame) -> DataFrame:
    """Each distinct log with ``problem``: NULL when valid, else the first failed check."""
    return judge_logs(treasure_log, hunters, treasures).select(
        *treasure_log.columns, first_problem().alias("problem"))


def write_measured(store, table_name: str, rows: DataFrame, broken: dict[str, F.Column], tag: str = "",
                   partition_by: list[str] | None = None) -> dict[str, int]:
    """Write ``rows`` and count, in the same pass, how many break each rule of ``broken``."""
    seen = Observation()
    counts = [F.count_if(rule).alias(name) for name, rule in broken.items()]
    store.write_snapshot(table_name, rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), tag,
                         partition_by)
    return seen.get


def judge_months(judged: DataFrame, limit: float) -> DataFrame:
    """Counts of each month of ``log_time``, and whether its share of bad logs is at most ``limit``."""
    bad = F.count_if(first_problem().isNotNull())
    return (judged.groupBy(F.trunc("log_time", "month").alias("month"))
            .agg(F.count("*").alias("logs"), F.sum(F.col("deliveries") - 1).alias("repeats"),
                 *[F.count_if(F.col(c)).alias(c) for c in LOG_CHECKS], bad.alias("bad_logs"))
            .withColumn("admitted", F.col("bad_logs") <= F.lit(limit) * F.col("logs")))
