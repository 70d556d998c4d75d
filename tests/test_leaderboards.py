"""Staging and leaderboards against reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchlens.plans import leaderboards, staging
from searchlens.sources.tables import read_table
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("stg_trends", staging.stg_trends, staging.STG_TRENDS_SQL),
    ("stg_queries", staging.stg_queries, staging.STG_QUERIES_SQL),
    ("stg_topics", staging.stg_topics, staging.STG_TOPICS_SQL),
    ("top_trends", leaderboards.top_trends_job, leaderboards.TOP_TRENDS_SQL),
    ("top_trends_hl", leaderboards.top_trends_hl_job, leaderboards.TOP_TRENDS_HL_SQL),
    ("top_queries", leaderboards.top_queries_job, leaderboards.TOP_QUERIES_SQL),
    ("top_queries_rising", leaderboards.top_queries_rising_job,
     leaderboards.TOP_QUERIES_RISING_SQL),
    ("top_topics", leaderboards.top_topics_job, leaderboards.TOP_TOPICS_SQL),
    ("top_topics_rising", leaderboards.top_topics_rising_job, leaderboards.TOP_TOPICS_RISING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir))
    assert_same(actual, duck_rows(duck, sql), name)
    assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def test_top_trends_is_ordered(spark, sf_dir):
    rows = leaderboards.top_trends_job(spark, sf_dir).collect()
    keys = [(-r.date.toordinal(), r.hl, r.search_term, r.rank) for r in rows]
    assert keys == sorted(keys)


def test_rising_topics_not_empty_after_repair(spark, sf_dir):
    topics = read_table(spark, sf_dir, "related_topics")
    repaired = staging.stage_related_topics(topics)
    unrepaired = staging.stage_related_topics(topics, repair_rising=False)
    assert repaired.filter(F.col("results_type") == "risig").count() == 0
    assert unrepaired.filter(F.col("results_type") == "risig").count() > 0


def test_top_k_is_planned_as_group_limit(spark, sf_dir):
    staged = staging.stage_region_interest(read_table(spark, sf_dir, "trend_regions"))
    plan = leaderboards.top_trends(staged)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_staging_views_answer_sql(spark, sf_dir, duck):
    assert staging.register_staging_views(spark, sf_dir) == ["stg_trends", "stg_queries",
                                                              "stg_topics"]
    got = spark.sql("SELECT count(*) FROM stg_trends WHERE rank <= 20").first()[0]
    want = duck.execute(f"SELECT count(*) FROM ({staging.STG_TRENDS_SQL}) WHERE rank <= 20"
                        ).fetchall()[0][0]
    assert got == want


def test_each_table_is_ranked_once(spark, sf_dir):
    landed = [read_table(spark, sf_dir, name) for name in ("trend_regions", "related_queries", "related_topics", "markets")]
    plan = leaderboards.leaderboards_long(*landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 3
