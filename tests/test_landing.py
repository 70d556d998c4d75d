"""Landing jobs: reference SQL, rerun and batch-order laws, quarantine and upsert resume."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from searchlens.plans import landing
from searchlens.schemas import TREND_REGIONS
from searchlens.session import shared_dir
from searchlens.sources import raw_zone
from searchlens.sources.fs import list_names
from searchlens.sources.tables import read_table
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("land_trend_regions", landing.land_trend_regions, landing.LAND_TREND_REGIONS_SQL),
    ("land_related_queries", landing.land_related_queries, landing.LAND_RELATED_QUERIES_SQL),
    ("land_related_topics", landing.land_related_topics, landing.LAND_RELATED_TOPICS_SQL),
    ("validate_landing", landing.validate_landing, landing.VALIDATE_LANDING_SQL),
    ("regroup_by_kind", landing.regroup_by_kind, landing.REGROUP_BY_KIND_SQL),
    ("attach_market_context", landing.attach_market_context, landing.ATTACH_MARKET_CONTEXT_SQL),
    ("upsert_region_interest", landing.upsert_region_interest,
     landing.UPSERT_REGION_INTEREST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir))
    assert_same(actual, duck_rows(duck, sql), name)
    assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def test_land_is_order_free_and_idempotent(spark, sf_dir, duck, tmp_path):
    rows = read_table(spark, sf_dir, "trend_regions")
    cut = dt.datetime(2024, 1, 1)
    late, early = rows.filter(F.col("loaded_at") >= cut), rows.filter(F.col("loaded_at") < cut)
    path = str(tmp_path / "zone")
    # Newer landings first, then older ones, then everything again.
    raw_zone.land(spark, late, path, TREND_REGIONS)
    raw_zone.land(spark, early, path, TREND_REGIONS)
    raw_zone.land(spark, rows, path, TREND_REGIONS)
    got = rows_of(raw_zone.read_zone(spark, path, TREND_REGIONS))
    assert_same(got, duck_rows(duck, landing.LAND_TREND_REGIONS_SQL), "land")


def test_rerun_rewrites_only_touched_days(spark, sf_dir, tmp_path):
    rows = read_table(spark, sf_dir, "trend_regions")
    path = str(tmp_path / "zone")
    raw_zone.land(spark, rows, path, TREND_REGIONS)
    before = rows_of(raw_zone.read_zone(spark, path, TREND_REGIONS))
    one_day = rows.filter(F.col("date") == 20240315)
    assert raw_zone.land(spark, one_day, path, TREND_REGIONS) == [20240315]
    assert rows_of(raw_zone.read_zone(spark, path, TREND_REGIONS)) == before


def test_merging_writes_rows_only_to_the_zone(spark, tmp_path):
    shared_dir(spark)
    kept = spark.sparkContext.getCheckpointDir()
    row = spark.createDataFrame([("A", "A", 1, 20240315, "a", "t", "f", dt.datetime(2024, 3, 16))], TREND_REGIONS)
    newer = row.withColumn("value", F.lit(2).cast("long")).withColumn("loaded_at", F.lit("2024-03-17").cast("timestamp_ntz"))
    path, before = str(tmp_path / "zone"), list_names(spark, kept)
    for rows in (row, newer, row):
        raw_zone.land(spark, rows, path, TREND_REGIONS)
    assert [r.value for r in raw_zone.read_zone(spark, path, TREND_REGIONS).collect()] == [2]
    assert list_names(spark, kept) == before


def test_quarantine_holds_failures_and_zone_holds_the_rest(spark, sf_dir):
    from searchlens.session import run_dir
    folder = run_dir(spark, "test-validate")
    landed = {"trends": read_table(spark, sf_dir, "trend_regions")}
    markets = read_table(spark, sf_dir, "markets")
    failures = landing.quarantine_and_land(spark, landed, markets, f"{folder}/q", f"{folder}/raw")
    zone = raw_zone.read_zone(spark, f"{folder}/raw/trend_regions", TREND_REGIONS)
    assert failures.count() > 0
    assert zone.filter(F.col("value").isNull()).count() == 0
    assert zone.join(failures.select("source_file", "loaded_at", F.col("item").alias("geoCode")),
                     ["source_file", "loaded_at", "geoCode"], "left_semi").count() == 0


def test_upsert_resumes_after_stop(spark, sf_dir, duck, tmp_path):
    rows = read_table(spark, sf_dir, "trend_regions")
    path = str(tmp_path / f"merged-{uuid.uuid4().hex[:6]}")
    # A run stopped after the 2023 landings, then resumed over everything.
    landing.upsert_in_batches(spark, rows.filter(F.col("loaded_at") < dt.datetime(2024, 1, 1)),
                              path)
    out = landing.upsert_in_batches(spark, rows, path)
    assert_same(rows_of(out), duck_rows(duck, landing.UPSERT_REGION_INTEREST_SQL), "upsert")
    again = landing.merge_region_interest(spark, rows.filter(F.col("date") == 20240101), path)
    assert again == [20240101]
    assert_same(rows_of(spark.read.parquet(path).select(*landing.UPSERT_COLUMNS)),
                duck_rows(duck, landing.UPSERT_REGION_INTEREST_SQL), "rerun")


def test_mixed_zone_is_routed_in_one_scan(spark, tmp_path):
    names = ["20240101US_a_trends.csv", "20240101US_a_related_topics.csv", "20240102US_b_trends.csv", "notes.txt"]
    rows = [(name, dt.datetime(2024, 1, 3), 20240101 + i // 2, i) for i, name in enumerate(names)] * 2
    mixed = spark.createDataFrame(rows, "source_file string, loaded_at timestamp_ntz, date long, value long")
    found = landing.regroup(spark, mixed, str(tmp_path / "out")).collect()
    assert sorted((r.source_file, r.kind, r.rows) for r in found) == [
        (names[1], "related_topics", 2), (names[0], "trends", 2), (names[2], "trends", 2)]
    kept = spark.read.parquet(str(tmp_path / "out" / "kind=trends"))
    assert sorted((r.source_file, r.date, r["value"]) for r in kept.distinct().collect()) == [(names[0], 20240101, 0), (names[2], 20240102, 2)]
    assert landing.regroup(spark, mixed.limit(0), str(tmp_path / "none")).count() == 0
