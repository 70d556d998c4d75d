"""Column-derivation jobs against reference SQL, and the literal cases of the expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchlens.functions import dates, keys, numeric, text
from searchlens.plans import columns
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("string_columns", columns.string_columns_job, columns.STRING_COLUMNS_SQL),
    ("surrogate_key", columns.surrogate_key_job, columns.SURROGATE_KEY_SQL),
    ("cast_columns", columns.cast_columns_job, columns.CAST_COLUMNS_SQL),
    ("calendar_columns", columns.calendar_columns_job, columns.CALENDAR_COLUMNS_SQL),
    ("datediff_boundaries", columns.datediff_boundaries_job, columns.DATEDIFF_BOUNDARIES_SQL),
    ("numeric_columns", columns.numeric_columns_job, columns.NUMERIC_COLUMNS_SQL),
    ("width_bucket_histogram", columns.width_bucket_histogram_job,
     columns.WIDTH_BUCKET_HISTOGRAM_SQL),
    ("haversine_distance", columns.haversine_distance_job, columns.HAVERSINE_DISTANCE_SQL),
    ("url_columns", columns.url_columns_job, columns.URL_COLUMNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir), digits=6)
    assert_same(actual, duck_rows(duck, sql, digits=6), name)
    assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0].v


def test_boundaries_across_new_year(spark):
    a = F.lit(dt.datetime(1999, 12, 31, 23, 59, 59, 999999)).cast("timestamp_ntz")
    b = F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")
    for unit in ("second", "minute", "hour", "day", "month", "quarter", "year"):
        assert one(spark, dates.boundaries_crossed(unit, a, b)) == 1, unit
    c = F.lit(dt.datetime(2000, 1, 3)).cast("timestamp_ntz")
    assert one(spark, dates.boundaries_crossed("week", a, c)) == 1
    d1, d2, d3 = (F.lit(dt.date(2000, 1, d)) for d in (1, 2, 3))
    assert one(spark, dates.boundaries_crossed("week", d1, d2)) == 1
    assert one(spark, dates.boundaries_crossed("week", d2, d3)) == 0


def test_calendar_literals(spark):
    jan31 = F.lit(dt.datetime(2024, 1, 31, 8, 30)).cast("timestamp_ntz")
    assert one(spark, dates.add_units("month", 1, jan31)) == dt.datetime(2024, 2, 29, 8, 30)
    assert one(spark, dates.week_start(jan31)) == dt.datetime(2024, 1, 28)
    assert one(spark, dates.period_end("quarter", jan31)) == dt.date(2024, 3, 31)
    assert one(spark, dates.period_end("year", jan31)) == dt.date(2024, 12, 31)
    assert one(spark, dates.start_of("hour", jan31)) == dt.datetime(2024, 1, 31, 8)
    assert one(spark, dates.parse_day(F.lit(20230230))) is None
    assert one(spark, dates.parse_day(F.lit(20240229))) == dt.date(2024, 2, 29)


def test_key_bucket_and_distance_literals(spark):
    assert one(spark, keys.surrogate_key(F.lit("a"), F.lit(None).cast("string"), F.lit("b"))) \
        == "3626838a3c7fbc94621a1210815b9787"
    got = [one(spark, numeric.width_bucket(F.lit(v), lo, hi, 10))
           for v, lo, hi in ((-25, 0, 100), (110, 0, 100), (15, 5, 105), (10, 5, 105))]
    assert got == [0, 11, 2, 1]
    mi = one(spark, numeric.haversine(F.lit(48.864716), F.lit(2.349014), F.lit(52.379189),
                                      F.lit(4.899431)))
    km = one(spark, numeric.haversine(F.lit(48.864716), F.lit(2.349014), F.lit(52.379189),
                                      F.lit(4.899431), unit="km"))
    assert round(mi, 4) == 267.4359 and round(km, 4) == 430.3953
    assert one(spark, numeric.safe_add(F.lit(None).cast("int"), F.lit(None).cast("int"))) == 0


def test_url_literals(spark):
    u = F.lit("https://example.com:80/a/b?x=1")
    assert one(spark, text.url_host(u)) == "example.com:80"
    assert one(spark, text.url_path(u)) == "a/b"
    assert [one(spark, text.url_path(F.lit(s))) for s in
            ("https://example.com", "https://example.com?x=1", "android-app://com.app/p")] == [
        "example.com", "", "/com.app/p"]
    assert [one(spark, text.url_parameter(F.lit(s), "id")) for s in
            ("?xid=1&id=2", "?id=7#top", "?id=")] == ["1", "7#top", None]


@pytest.mark.parametrize("url,name,value", [
    ("https://x.org/?q=faq=1&geo=US", "q", "faq=1"), ("https://x.org/?xgeo=DE", "geo", "DE"), ("https://x.org/?q=&geo=US", "q", None),
    ("https://x.org/", "q", None), (None, "q", None), ("https://x.org/?geo=US", "geo", "US")])
def test_url_parameter_cases(spark, url, name, value):
    assert one(spark, text.url_parameter(F.lit(url).cast("string"), name)) == value
