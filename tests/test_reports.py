"""Reports against reference SQL; approximate reports against exact answers within bounds."""

from __future__ import annotations

import math

import pytest

from searchlens.plans import reports
from tests.helpers import assert_same, duck_rows, rows_of

# Related queries are term-specific, so few queries are shared across markets.
MAY_BE_EMPTY = {"cross_market_shared_queries"}

CASES = [
    ("country_interest_monthly", reports.country_interest_monthly_job,
     reports.COUNTRY_INTEREST_MONTHLY_SQL),
    ("home_rank_monthly", reports.home_rank_monthly_job, reports.HOME_RANK_MONTHLY_SQL),
    ("term_reach_by_continent", reports.term_reach_by_continent_job,
     reports.TERM_REACH_BY_CONTINENT_SQL),
    ("rank_change_day_over_day", reports.rank_change_day_over_day_job,
     reports.RANK_CHANGE_DAY_OVER_DAY_SQL),
    ("query_text_variants", reports.query_text_variants_job, reports.QUERY_TEXT_VARIANTS_SQL),
    ("cross_market_shared_queries", reports.cross_market_shared_queries_job,
     reports.CROSS_MARKET_SHARED_QUERIES_SQL),
    ("rising_to_top_promotions", reports.rising_to_top_promotions_job,
     reports.RISING_TO_TOP_PROMOTIONS_SQL),
    ("rising_query_streaks", reports.rising_query_streaks_job, reports.RISING_QUERY_STREAKS_SQL),
    ("list_length_profile", reports.list_length_profile_job, reports.LIST_LENGTH_PROFILE_SQL),
    ("landing_lateness", reports.landing_lateness_job, reports.LANDING_LATENESS_SQL),
    ("fetch_reliability_monthly", reports.fetch_reliability_monthly_job,
     reports.FETCH_RELIABILITY_MONTHLY_SQL),
    ("fetch_run_outcomes", reports.fetch_run_outcomes_job, reports.FETCH_RUN_OUTCOMES_SQL),
    ("missing_fetch_days", reports.missing_fetch_days_job, reports.MISSING_FETCH_DAYS_SQL),
    ("daily_landing_counts", reports.daily_landing_counts_job, reports.DAILY_LANDING_COUNTS_SQL),
    ("top_k_per_group", reports.top_k_per_group_job, reports.TOP_K_PER_GROUP_SQL),
    ("fetch_coverage_monthly", reports.fetch_coverage_monthly_job,
     reports.FETCH_COVERAGE_MONTHLY_SQL),
    ("interest_spikes", reports.interest_spikes_job, reports.INTEREST_SPIKES_SQL),
    ("dashboard_filter_lists", reports.dashboard_filter_lists_job, reports.DASHBOARD_FILTER_LISTS_SQL),
    ("reconcile_fetch_landing", reports.reconcile_fetch_landing_job, reports.RECONCILE_FETCH_LANDING_SQL),
    ("fetch_duration_monthly", reports.fetch_duration_monthly_job, reports.FETCH_DURATION_MONTHLY_SQL),
    ("breakout_queries", reports.breakout_queries_job, reports.BREAKOUT_QUERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir))
    assert_same(actual, duck_rows(duck, sql), name)
    if name not in MAY_BE_EMPTY:
        assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def test_approx_distinct_within_bound(spark, sf_dir, duck):
    exact = dict(((g, m), n) for g, m, n in duck.execute("""
        SELECT geo, date_trunc('month', try_strptime(CAST(date AS VARCHAR), '%Y%m%d'))::DATE,
               count(DISTINCT query)
        FROM related_queries
        WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL AND query IS NOT NULL
        GROUP BY 1, 2""").fetchall())
    got = {(r.geo, r.month): r.distinct_queries
           for r in reports.approx_distinct_queries_monthly_job(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n), (key, got[key], n)


def test_approx_quantiles_within_bound(spark, sf_dir, duck):
    from searchlens.plans.staging import STG_TRENDS_SQL
    groups: dict = {}
    for hl, month, value in duck.execute(f"""
            WITH s AS ({STG_TRENDS_SQL})
            SELECT hl, date_trunc('month', date)::DATE, value FROM s
            WHERE value IS NOT NULL""").fetchall():
        groups.setdefault((hl, month), []).append(value)
    got = reports.approx_interest_quantiles_job(spark, sf_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.hl, r.month)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_hot_country_top_k_limits_before_shuffle(spark, sf_dir):
    plan = reports.top_k_per_group_job(spark, sf_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("WindowGroupLimit") >= 2, text


def test_fetch_coverage_parts_add_up(spark, sf_dir):
    from pyspark.sql import functions as F
    out = reports.fetch_coverage_monthly_job(spark, sf_dir)
    parts = (F.col("landed_first_try") + F.col("landed_after_retry") + F.col("failed")
             + F.col("not_attempted"))
    assert out.filter(parts != F.col("expected")).count() == 0
