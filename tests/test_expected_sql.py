"""Jobs compared with SQL statements of their results, evaluated by DuckDB."""

import os

import pytest

from helpers import bag, duck
from trailstar import jobs
from trailstar.plans import expected_sql as R

TABLES = ["countries", "cities", "hunters", "treasures", "stages", "treasure_stages",
          "treasure_log", "weather_responses", "sales_reps", "rep_orders"]

CASES = [
    ("finds_by_difficulty_weekday", jobs.finds_by_difficulty_weekday, R.FINDS_BY_DIFFICULTY_WEEKDAY),
    ("finds_by_calendar", jobs.finds_by_calendar, R.FINDS_BY_CALENDAR),
    ("finds_by_difficulty", jobs.finds_by_difficulty, R.FINDS_BY_DIFFICULTY),
    ("finds_by_cache_type", jobs.finds_by_cache_type, R.FINDS_BY_CACHE_TYPE),
    ("fact_rejects", jobs.fact_rejects, R.FACT_REJECTS),
    ("treasure_profile", jobs.treasure_profile, R.TREASURE_PROFILE),
    ("dedupe_treasure_log", jobs.dedupe_treasure_log, R.DEDUPE_TREASURE_LOG),
    ("load_dim_day", jobs.load_dim_day, R.LOAD_DIM_DAY),
    ("load_dim_day_quarter", jobs.load_dim_day_quarter, R.LOAD_DIM_DAY_QUARTER),
    ("load_dim_treasure_type", jobs.load_dim_treasure_type, R.LOAD_DIM_TREASURE_TYPE),
    ("treasure_type_filter", jobs.treasure_type_filter, R.TREASURE_TYPE_FILTER),
    ("refresh_treasure_type_summary", jobs.refresh_treasure_type_summary,
     R.REFRESH_TREASURE_TYPE_SUMMARY),
    ("load_dim_rain", jobs.load_dim_rain, R.LOAD_DIM_RAIN),
    ("top_cities", jobs.top_cities, R.TOP_CITIES),
    ("weather_gap_fill", jobs.weather_gap_fill, R.WEATHER_GAP_FILL),
    ("treasure_stage_flat", jobs.treasure_stage_flat, R.TREASURE_STAGE_FLAT),
    ("check_constraints", jobs.check_constraints, R.CHECK_CONSTRAINTS),
    ("validate_treasure_log", jobs.validate_treasure_log, R.VALIDATE_TREASURE_LOG),
    ("latest_rep_extract", jobs.latest_rep_extract, R.LATEST_REP_EXTRACT),
    ("hunter_extract_diff", jobs.hunter_extract_diff, R.HUNTER_EXTRACT_DIFF),
    ("user_profile", jobs.user_profile, R.USER_PROFILE),
    ("user_profile_all", jobs.user_profile_all, R.USER_PROFILE_ALL),
    ("assign_surrogate_keys", jobs.assign_surrogate_keys, R.ASSIGN_SURROGATE_KEYS),
    ("sales_fact_rejects", jobs.sales_fact_rejects, R.SALES_FACT_REJECTS),
    ("sales_revenue_by_office_quarter", jobs.sales_revenue_by_office_quarter,
     R.SALES_REVENUE_BY_OFFICE_QUARTER),
    ("approx_top_treasures", jobs.approx_top_treasures, R.APPROX_TOP_TREASURES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    df = job(spark, folder)
    cols, expected = duck(folder, sql, TABLES)
    assert df.columns == cols, (df.columns, cols)
    got = bag(df.collect(), cols)
    want = bag(expected, cols)
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
