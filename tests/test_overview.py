"""Overview, revisions, catalog tables and dashboard lists against reference SQL, and their special cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchlens.operators import reshape
from searchlens.plans import history, landing, shaping, themes
from searchlens.schemas import LANDED_KINDS, TREND_REGIONS
from searchlens.session import run_dir
from searchlens.sources.tables import read_table


def test_later_runs_serve_only_their_days(spark, sf_dir, monkeypatch):
    zone, kind = f"{run_dir(spark, 'test-external')}/raw", "related_topics"
    rows = read_table(spark, sf_dir, LANDED_KINDS[kind][0]).filter("date between 20240301 and 20240306")
    added, add = [], landing.raw_zone.add_partitions
    monkeypatch.setattr(landing.raw_zone, "add_partitions", lambda *a: (added.append(list(a[3])), add(*a)))
    databases = {db.name for db in spark.catalog.listDatabases()} | {"landing"}
    days = range(20240301, 20240307)
    landing.land_kind(spark, rows.filter("date < 20240305"), kind, zone)
    first = spark.table(landing.EXTERNAL_TABLES[kind]).count()
    served = landing.land_kind(spark, rows.filter("date >= 20240305"), kind, zone)
    assert added == [list(days)[:4], list(days)[4:]]
    assert {db.name for db in spark.catalog.listDatabases()} == databases
    assert first < served.count() == spark.read.parquet(f"{zone}/related_topics").count()
    assert {r.date for r in served.select("date").distinct().collect()} == set(days)
    spark.sql(f"DROP TABLE {landing.EXTERNAL_TABLES[kind]}")
    assert spark.read.parquet(f"{zone}/related_topics").count() > first


def test_default_choices_without_terms(spark, tmp_path, sf_dir):
    expected = [(1, "Topic", None), (2, "Book", None)]
    assert [tuple(r) for r in shaping.category_choices(spark, str(tmp_path), ("Topic", "Book")).collect()] == expected
    read_table(spark, sf_dir, "tracked_terms").limit(0).write.parquet(str(tmp_path / "tracked_terms.parquet"))
    assert [tuple(r) for r in shaping.category_choices(spark, str(tmp_path), ("Topic", "Book")).collect()] == expected


def test_column_values_in_other_orders(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 9), (None, 9), ("c", None)], "name string, n int")
    assert [tuple(r) for r in reshape.column_values(rows, "name").collect()] == [("a", 2), ("b", 1), ("c", 1), (None, 1)]
    by_most = reshape.column_values(rows, "name", order_by=F.max("n"), order_name="most", max_records=3)
    assert [tuple(r) for r in by_most.collect()] == [("b", 9), (None, 9), ("a", 2)]
    rising = reshape.column_values(rows, "name", order_by=F.max("n"), order_name="most", descending=False)
    assert [r.name for r in rising.collect()] == ["a", "b", None, "c"]


def test_pivot_names(spark):
    rows = spark.createDataFrame([("x", "Mobile app"), ("x", "TV - show!"), ("x", None)], "geo string, kind string")
    out = reshape.pivot(rows, ["geo"], "kind", ["Mobile app", "TV - show!"], quote_identifiers=False, prefix="n ")
    assert out.columns == ["geo", "n_mobile_app", "n_tv_show"] and tuple(out.first()) == ("x", 1, 1)
    for names, quoted in ((["Top", "top"], True), (["a b", "a-b"], False), (["!"], False), (["GEO"], True)):
        with pytest.raises(ValueError):
            reshape.pivot(rows, ["geo"], "kind", names, quote_identifiers=quoted)


def test_history_grows_by_landings(spark):
    """Made-up landings: a country appears, changes, goes and comes back; runs in between give the same versions."""
    name, times = "20240101US_t_trends.csv", [dt.datetime(2024, 1, day) for day in range(1, 7)]
    landed = [{"A": 1, "B": 5}, {"A": 1, "B": 6}, {"A": 1}, {"A": 1}, {"A": 2, "B": 6}, {"A": 2, "B": None}]
    rows = [(code, code, value, 20240101, "en", "x", name, at) for at, values in zip(times, landed) for code, value in values.items()]
    rows.append(("A", "A", 3, 20240102, "en", "x", "20240102US_t_trends.csv", times[1]))
    source = spark.createDataFrame(rows + rows[:3], TREND_REGIONS)
    expected = {("A", 1, 0, 4), ("A", 2, 4, None), ("B", 5, 0, 1), ("B", 6, 1, 2), ("B", 6, 4, 5), ("B", None, 5, None), ("A", 3, 1, None)}
    path, runs = f"{run_dir(spark, 'test-history')}/history", []
    for until in (2, 4, 6, 6):
        runs.append(history.extend_history(spark, source.filter(F.col("loaded_at") <= times[until - 1]), path))
    found = [(r.geoCode, r.value, times.index(r.valid_from), r.valid_to and times.index(r.valid_to)) for r in history.read_history(spark, path).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert runs == [[20240101, 20240102], [20240101], [20240101], []]


def test_pairs_of_terms_stay_in_their_task(spark):
    """Made-up topics: whatever the blocks, every pair is counted once and isn't shuffled."""
    sets = {number: {topic for topic in range(12) if (number * 7 + topic * topic) % 5 < 2} for number in range(30)}
    rows = [(number, "ABC"[number % 3], len(names), [str(name) for name in names]) for number, names in sets.items()]
    terms = spark.createDataFrame(rows, "number long, geo string, topics long, names array<string>")
    expected = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and a % 3 != b % 3 and sets[a] & sets[b]}
    for blocks in (1, 4):
        pairs = themes.shared_topics(terms, blocks)
        assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        found = [(tuple(sorted((r.term, r.other))), r.shared) for r in pairs.collect()]
        assert dict(found) == expected and len(found) == len(expected)
