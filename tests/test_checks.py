"""Data-quality checks: reference SQL on the tables, and planted violations on small frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from searchlens.plans import checks
from searchlens.schemas import LANDED_KINDS
from searchlens.sources import raw_zone
from searchlens.sources.tables import read_table
from tests.helpers import assert_same, duck_rows, rows_of

NAMES = ["dq_accepted_range", "dq_at_least_one", "dq_cardinality_equality", "dq_equal_rowcount",
         "dq_equality", "dq_expression_is_true", "dq_fewer_rows_than",
         "dq_mutually_exclusive_ranges", "dq_not_accepted_values", "dq_not_constant",
         "dq_not_empty_string", "dq_not_null_proportion", "dq_recency",
         "dq_relationships_where", "dq_sequential_values", "dq_not_null_where",
         "dq_unique_where", "dq_unique_combination", "dq_accepted_values", "dq_suite_raw"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    job = getattr(checks, name)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same(rows_of(job(spark, sf_dir)), duck_rows(duck, sql), name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, duck_odd, name):
    job = getattr(checks, name)
    sql = getattr(checks, name.upper() + "_SQL")
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_suite_stores_failing_rows(spark, sf_dir, tmp_path):
    summary = checks.run_suite(spark, sf_dir, str(tmp_path / "failures")).collect()
    by_name = {r.check_name: r for r in summary}
    assert set(by_name) == set(checks.SUITE)
    stored = spark.read.parquet(str(tmp_path / "failures" / "dq_not_accepted_values"))
    assert stored.count() == by_name["dq_not_accepted_values"].failures
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in summary)
    assert stored.filter(F.col("value_field") == "risig").count() == 1


def test_landing_counts_what_the_checks_find(spark, sf_dir, tmp_path):
    for kind, (table, schema, _) in LANDED_KINDS.items():
        zone, rows = str(tmp_path / table), read_table(spark, sf_dir, table)
        bad = rows.filter("date = 20240315").limit(3).withColumns({"value": F.lit(-1).cast("long"), "source_file": F.lit("made_up.csv")})
        for batch in (rows.filter("date < 20240401"), bad, rows.filter("date >= 20240315")):
            counts = checks.land_checked(spark, batch, kind, zone)
            days = [r[0] for r in batch.select("date").distinct().collect()]
            written = raw_zone.read_zone(spark, zone, schema, days)
            assert counts == {name: written.filter(rule).count() for name, rule in checks.row_rules(kind).items()}
        assert sum(counts.values()) > 0
        assert checks.land_checked(spark, rows.limit(0), kind, zone) == {}
