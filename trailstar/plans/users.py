"""Hunter profiles per extract and the type-2 user dimension built from them.

Finds are counted for every extract in one pass over the visit log: each log is assigned to
the first extract it precedes, counted per (hunter, extract), and the counts are carried to
every later extract.  The per-hunter rows are small, so carrying them costs little, and a hot
hunter is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.functions import expressions as X
from trailstar.operators import history, scd2
from trailstar.operators.dedupe import one_version_per_key
from trailstar.operators.keys import assign_dense_keys

USER_VALUES = ["first_name", "last_name", "address", "experience_level", "is_dedicator"]
USER_TRACKED = ["address", "is_dedicator"]
HUNTER_COLUMNS = ["first_name", "last_name", "number", "street", "city_city_id"]


def extract_dates(hunters: DataFrame) -> list[_dt.date]:
    """The distinct extract dates, ascending (a short list: one entry per extract)."""
    return sorted(r[0] for r in hunters.select("extract_date").distinct().collect()
                  if r[0] is not None)


def load_time(extract_date: _dt.date) -> _dt.datetime:
    """An extract is loaded at midnight after its date."""
    return _dt.datetime.combine(extract_date + _dt.timedelta(days=1), _dt.time())


def distinct_logs(treasure_log: DataFrame) -> DataFrame:
    """One row per log id (rows with equal ids are copies)."""
    return treasure_log.dropDuplicates(["id"])


def logs_per_day(treasure_log: DataFrame) -> DataFrame:
    """Rows of each day of visits, copies included, and a hash of their ids."""
    return treasure_log.groupBy(F.to_date("log_time").alias("log_day")).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64("id")).alias("ids"))


def logs_of_changed_days(treasure_log: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Logs of the days that have other rows ``now`` than ``before`` (see ``logs_per_day``)."""
    changed = now.exceptAll(before).select(F.col("log_day").alias("_day"))
    return treasure_log.join(F.broadcast(changed), F.to_date("log_time").eqNullSafe(F.col("_day")), "left_semi")


def hunters_per_extract(hunters: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (extract_date, id).  With ``strict``, two different rows for one id fail."""
    cols = ["extract_date", "id", *HUNTER_COLUMNS]
    h = hunters.select(*cols)
    if strict:
        return one_version_per_key(h, ["extract_date", "id"],
                                   "extract holds two different rows for one hunter")
    return (h.groupBy("extract_date", "id")
            .agg(F.min(F.struct(*HUNTER_COLUMNS)).alias("_r"))
            .select("extract_date", "id", *[F.col(f"_r.{c}").alias(c) for c in HUNTER_COLUMNS]))


def logs_per_extract(logs: DataFrame, dates: list[_dt.date], found_only: bool) -> DataFrame:
    """Per (hunter_id, extract_date): distinct logs before extract_date + 1 day and the first one.

    ``logs`` must hold one row per id.
    """
    if found_only:
        logs = logs.filter(F.col("log_type") == 2)
    edates = F.array(*[F.lit(d) for d in dates])
    bucket = F.try_element_at(F.filter(edates, lambda e: e >= F.to_date("log_time")), F.lit(1))
    per_bucket = (logs.filter(F.col("log_time").isNotNull())
                  .select("hunter_id", "log_time", bucket.alias("_bucket"))
                  .filter(F.col("_bucket").isNotNull())
                  .groupBy("hunter_id", "_bucket")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("log_time").alias("_first")))
    carried = per_bucket.select(
        "hunter_id", "_n", "_first",
        F.explode(F.filter(edates, lambda e: e >= F.col("_bucket"))).alias("extract_date"))
    return carried.groupBy("hunter_id", "extract_date").agg(
        F.sum("_n").alias("logs"), F.min("_first").alias("first_log"))


def _with_places(users: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    c = cities.select(F.col("city_id").alias("city_city_id"), "city_name",
                      F.col("country_code").alias("_country_code"))
    k = countries.select(F.col("code").alias("_country_code"), F.col("name").alias("country_name"))
    return users.join(c, "city_city_id", "left").join(k, "_country_code", "left")


def _owners(treasures: DataFrame) -> DataFrame:
    return (treasures.filter(F.col("owner_id").isNotNull())
            .select(F.col("owner_id").alias("id")).distinct()
            .withColumn("_owner", F.lit(True)))


def profiles(hunters: DataFrame, cities: DataFrame, countries: DataFrame, treasures: DataFrame,
             treasure_log: DataFrame, dates: list[_dt.date] | None = None,
             strict: bool = False, logs_are_distinct: bool = False) -> DataFrame:
    """User profiles of hunters with at least one find, for every extract at once.

    Columns: extract_date, user_id, first_name, last_name, address, found_logs_no,
    earliest_log_date, experience_level, is_dedicator ('Yes'/'No').
    """
    dates = dates if dates is not None else extract_dates(hunters)
    logs = treasure_log if logs_are_distinct else distinct_logs(treasure_log)
    finds = logs_per_extract(logs, dates, found_only=True).withColumnRenamed("hunter_id", "id")
    users = hunters_per_extract(hunters.filter(F.col("extract_date").isin(dates)), strict)
    joined = _with_places(users.join(finds, ["extract_date", "id"]), cities, countries)
    joined = joined.join(_owners(treasures), "id", "left")
    return joined.select(
        "extract_date",
        F.col("id").alias("user_id"),
        "first_name", "last_name",
        X.spaced_address("number", "street", "city_name", "country_name").alias("address"),
        F.col("logs").cast("long").alias("found_logs_no"),
        F.col("first_log").alias("earliest_log_date"),
        X.experience_level("logs").alias("experience_level"),
        F.when(F.col("_owner"), "Yes").otherwise("No").alias("is_dedicator"),
    )


def profiles_all(hunters: DataFrame, cities: DataFrame, countries: DataFrame, treasures: DataFrame,
                 treasure_log: DataFrame, dates: list[_dt.date] | None = None,
                 logs_are_distinct: bool = False) -> DataFrame:
    """Every hunter of each extract, with address parts, all-type log count and a 0/1 owner flag."""
    dates = dates if dates is not None else extract_dates(hunters)
    logs = treasure_log if logs_are_distinct else distinct_logs(treasure_log)
    counts = logs_per_extract(logs, dates, found_only=False).withColumnRenamed("hunter_id", "id")
    users = hunters_per_extract(hunters.filter(F.col("extract_date").isin(dates)))
    joined = _with_places(users.join(counts, ["extract_date", "id"], "left"), cities, countries)
    joined = joined.join(_owners(treasures), "id", "left")
    n = F.coalesce(F.col("logs"), F.lit(0)).cast("long")
    return joined.select(
        "extract_date",
        F.col("id").alias("user_id"),
        "first_name", "last_name", "number", "street", "city_name", "country_name",
        n.alias("logs_no"),
        X.experience_level(n).alias("experience_level"),
        F.when(F.col("_owner"), 1).otherwise(0).alias("is_dedicator"),
    )


def user_profile(raw, extract_date: _dt.date | None = None) -> DataFrame:
    """Profile of one extract (default the latest) for hunters with at least one find."""
    dates = extract_dates(raw.hunters)
    e = extract_date or dates[-1]
    p = profiles(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                 dates=[e])
    return p.drop("extract_date")


def user_profile_all(raw, extract_date: _dt.date | None = None) -> DataFrame:
    dates = extract_dates(raw.hunters)
    e = extract_date or dates[-1]
    p = profiles_all(raw.hunters, raw.cities, raw.countries, raw.treasures, raw.treasure_log,
                     dates=[e])
    return p.drop("extract_date")


# type-2 user dimension ---------------------------------------------------------------------

def dim_user_initial(profile: DataFrame) -> DataFrame:
    """First load from one extract's profile: everyone Starter and 'No', version 1 from the
    first find to the open end, keys 1..n."""
    return scd2.initial_load(
        profile, "user_id", USER_VALUES, "user_sk", F.col("earliest_log_date"),
        overrides={"experience_level": F.lit("Starter"), "is_dedicator": F.lit("No")},
    )


def dim_user_merge(dim: DataFrame, profile: DataFrame, extract_date: _dt.date) -> DataFrame:
    """Merge one later extract's profile, versioning address and owner-flag changes."""
    return scd2.merge(dim, profile.select("user_id", *USER_VALUES), "user_id", USER_VALUES,
                      USER_TRACKED, load_time(extract_date), "user_sk")


def user_versions(profiles_df: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """All versions from the profiles of the extracts ``dates``, in one pass.

    The earliest extract is a first load: everyone is Starter and no owner, from their first find on.
    Later ones add versions where the address or the owner flag changes.
    """
    first = F.col("extract_date") == F.lit(dates[0])
    rows = profiles_df.filter(F.col("extract_date").isin(dates)).withColumns({
        "experience_level": F.when(first, "Starter").otherwise(F.col("experience_level")),
        "is_dedicator": F.when(first, "No").otherwise(F.col("is_dedicator"))})
    loaded = F.date_add("extract_date", 1).cast("timestamp_ntz")
    return history.versions(rows, "user_id", USER_VALUES, USER_TRACKED,
                            F.when(first, F.col("earliest_log_date")).otherwise(loaded))


def dim_user_history(profiles_df: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """The dimension after the extracts ``dates``, with keys 1..n by first appearance."""
    rows = user_versions(profiles_df, dates).withColumn("_begins", F.col("_extract"))
    keyed = assign_dense_keys(history.current(rows), ["_begins", "user_id"], "user_sk")
    return keyed.select("user_sk", "user_id", *USER_VALUES, *scd2.SCD_COLUMNS)


def dim_user_append_version(profiles_all_df: DataFrame, dates: list[_dt.date],
                            treasure_log: DataFrame) -> DataFrame:
    """History that adds a version for every user of every extract without comparing.

    Every presence of a user in an extract is a version: version 1 starts at the user's first
    log (any type) or the load time when there is none, later versions at their load time, and
    each row ends where the user's next version starts.  The first log counts even if it is later
    than the first extract.  Because no comparison is made, the whole replay is one window per
    user over at most one row per extract.
    """
    from pyspark.sql import Window

    loads = F.to_timestamp_ntz(F.date_add("extract_date", 1).cast("string"))
    w = Window.partitionBy("user_id").orderBy("extract_date")
    first_logs = (treasure_log.groupBy(F.col("hunter_id").alias("user_id"))
                  .agg(F.min("log_time").alias("_first_log")))
    rows = (profiles_all_df.filter(F.col("extract_date").isin(dates))
            .join(first_logs, "user_id", "left").withColumn("_t", loads))
    rows = (rows.withColumn("scd_version", F.row_number().over(w).cast("int"))
            .withColumn("_next", F.lead("_t").over(w)))
    rows = rows.select(
        "user_id", "first_name", "last_name", "number", "street", "city_name", "country_name",
        "experience_level", "is_dedicator",
        F.when(F.col("scd_version") == 1, F.coalesce("_first_log", "_t"))
        .otherwise(F.col("_t")).alias("scd_start"),
        F.coalesce(F.col("_next"), X.open_end()).alias("scd_end"),
        "scd_version",
        F.col("_next").isNull().alias("scd_active"),
        "extract_date",
    )
    keyed = assign_dense_keys(rows, ["extract_date", "user_id"], "user_sk")
    return keyed.select("user_sk", "user_id", "first_name", "last_name", "number", "street",
                        "city_name", "country_name", "experience_level", "is_dedicator",
                        *scd2.SCD_COLUMNS)


def hunter_extract_diff(hunters: DataFrame) -> DataFrame:
    """Per extract after the first and per id in it or the previous one: the kind of change."""
    dates = extract_dates(hunters)
    idx = F.array_position(F.array(*[F.lit(d) for d in dates]), F.col("extract_date")).cast("int")
    h = hunters_per_extract(hunters).withColumn("_i", idx)
    cur = h.select("id", "_i", *[F.col(c).alias(f"c_{c}") for c in HUNTER_COLUMNS],
                   F.lit(True).alias("_in_cur"))
    prev = h.select("id", (F.col("_i") + 1).alias("_i"),
                    *[F.col(c).alias(f"p_{c}") for c in HUNTER_COLUMNS],
                    F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["id", "_i"], "full").filter(F.col("_i").between(2, len(dates)))
    moved = X.differs([f"c_{c}" for c in ("number", "street", "city_city_id")],
                      [f"p_{c}" for c in ("number", "street", "city_city_id")])
    renamed = X.differs(["c_first_name", "c_last_name"], ["p_first_name", "p_last_name"])
    kind = (F.when(F.col("_in_prev").isNull(), "new")
            .when(F.col("_in_cur").isNull(), "gone")
            .when(moved, "moved")
            .when(renamed, "renamed")
            .otherwise("unchanged"))
    edate = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("_i"))
    return both.select("id", edate.alias("extract_date"), kind.alias("change_kind"))
