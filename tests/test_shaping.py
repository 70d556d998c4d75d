"""Reshaping and set-operation jobs against reference SQL, and operator edge cases."""

from __future__ import annotations

import pytest

from searchlens.operators import reshape, setops
from searchlens.plans import shaping
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("star_select", shaping.star_select, shaping.STAR_SELECT_SQL),
    ("nullcheck_table", shaping.nullcheck_table, shaping.NULLCHECK_TABLE_SQL),
    ("unpivot", shaping.unpivot_fetch_runs, shaping.UNPIVOT_SQL),
    ("group_by_ordinal", shaping.group_by_ordinal, shaping.GROUP_BY_ORDINAL_SQL),
    ("pivot_results_type_counts", shaping.pivot_results_type_counts,
     shaping.PIVOT_RESULTS_TYPE_COUNTS_SQL),
    ("column_values", shaping.column_values, shaping.COLUMN_VALUES_SQL),
    ("union_relations", shaping.union_relations, shaping.UNION_RELATIONS_SQL),
    ("union_by_pattern", shaping.union_by_pattern, shaping.UNION_BY_PATTERN_SQL),
    ("except_distinct", shaping.except_distinct, shaping.EXCEPT_DISTINCT_SQL),
    ("intersect_distinct", shaping.intersect_distinct, shaping.INTERSECT_DISTINCT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir))
    assert_same(actual, duck_rows(duck, sql), name)
    assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def test_column_order_of_outputs(spark, sf_dir):
    assert shaping.star_select(spark, sf_dir).columns == [
        "tr_geoCode", "tr_value", "tr_date", "tr_hl", "tr_search_term", "tr_loaded_at"]
    assert shaping.union_relations(spark, sf_dir).columns == [
        "_source_relation", "geoName", "geoCode", "value", "date", "hl", "search_term",
        "source_file", "loaded_at", "query", "results_type", "geo", "topic_title"]
    rows = shaping.column_values(spark, sf_dir).collect()
    assert [r.rows for r in rows] == sorted((r.rows for r in rows), reverse=True)


def test_pivot_literal_case(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "red"), ("M", "red")],
                               "size string, color string")
    out = reshape.pivot(df, ["size"], "color", ["red", "blue"])
    assert sorted(map(tuple, out.collect())) == [("M", 1, 0), ("S", 2, 1)]


def test_unpivot_keeps_nulls_and_ids(spark):
    df = spark.createDataFrame([("2024-01-01", "S", "red", "ok"), ("2024-01-02", None, "blue",
                                                                   "bad")],
                               "date string, size string, color string, status string")
    out = reshape.unpivot(df, exclude=["DATE", "status"])
    assert out.columns == ["date", "status", "field_name", "value"]
    assert out.count() == 4
    assert out.filter("value IS NULL").count() == 1


def test_union_relations_aligns_and_casts(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("blue", 2)], "favorite_color string, ID long")
    out = setops.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_source_relation", "id", "name", "favorite_color"]
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("a", 1, "x", None), ("b", 2, None, "blue")]
    with pytest.raises(ValueError):
        setops.union_relations([("a", a)], include=["id"], exclude=["name"])
    assert setops.like_to_regex("RELATED%") == "^RELATED.*$"
