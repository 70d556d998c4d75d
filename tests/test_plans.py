"""Physical-plan properties: no Python evaluation, pushed filters, top-k as group limits."""

from __future__ import annotations

import pytest

from searchlens.plans import columns, leaderboards, reports, shaping, staging
from searchlens.sources.tables import read_table

PURE_JOBS = [
    staging.stg_trends, staging.stg_queries, staging.stg_topics,
    reports.country_interest_monthly_job, reports.home_rank_monthly_job,
    reports.query_text_variants_job, reports.cross_market_shared_queries_job,
    reports.rising_to_top_promotions_job, reports.rising_query_streaks_job,
    reports.list_length_profile_job, reports.term_reach_by_continent_job,
    reports.fetch_reliability_monthly_job, reports.fetch_run_outcomes_job,
    reports.missing_fetch_days_job, reports.landing_lateness_job,
    reports.top_k_per_group_job, reports.fetch_coverage_monthly_job,
    reports.breakout_queries_job,
    reports.approx_distinct_queries_monthly_job, reports.approx_interest_quantiles_job,
    columns.string_columns_job, columns.surrogate_key_job, columns.cast_columns_job,
    columns.calendar_columns_job, columns.datediff_boundaries_job,
    columns.numeric_columns_job, columns.width_bucket_histogram_job,
    columns.url_columns_job, columns.haversine_distance_job,
    shaping.star_select, shaping.nullcheck_table, shaping.unpivot_fetch_runs,
    shaping.group_by_ordinal, shaping.pivot_results_type_counts, shaping.union_relations,
    shaping.except_distinct, shaping.intersect_distinct,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_list_label_filter_reaches_the_scan(spark, sf_dir):
    staged = staging.stage_related_queries(read_table(spark, sf_dir, "related_queries"))
    markets = read_table(spark, sf_dir, "markets")
    plan = plan_of(leaderboards.top_queries(staged, markets))
    assert "PushedFilters: [IsNotNull(results_type), EqualTo(results_type,top)" in plan, plan
    assert "WindowGroupLimit" in plan


def test_top_lists_are_group_limits(spark, sf_dir):
    staged = staging.stage_related_topics(read_table(spark, sf_dir, "related_topics"))
    markets = read_table(spark, sf_dir, "markets")
    for board in (leaderboards.top_topics(staged, markets),
                  leaderboards.top_topics_rising(staged, markets)):
        assert "WindowGroupLimit" in plan_of(board)


def test_home_rows_scan_once_and_broadcast_markets(spark, sf_dir):
    staged = staging.stage_region_interest(read_table(spark, sf_dir, "trend_regions"))
    markets = read_table(spark, sf_dir, "markets")
    plan = plan_of(leaderboards.top_trends_hl(staged, markets))
    assert plan.count("trend_regions.parquet") == 2  # the rows and the per-file latest times
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_unpivot_scans_once(spark, sf_dir):
    plan = plan_of(shaping.unpivot_fetch_runs(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
