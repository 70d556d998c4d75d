"""Publishing jobs: reference SQL, reruns, resumed backfills and loads by period."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.plans import publish
from searchlens.plans.leaderboards import BOARD_SCHEMAS, BOARDS, build_boards
from searchlens.session import run_dir
from searchlens.sources.core_tables import publish_tables, read_core_table, read_version, versions
from searchlens.sources.fs import create_file, list_names, list_subdirs, read_file
from searchlens.sources.tables import read_table
from searchlens.sources.time_index import TimeIndexedTable
from tests.conftest import duck_for
from tests.helpers import assert_same, duck_rows, rows_of

CASES = [
    ("publish_core_monthly", publish.publish_core_monthly, publish.PUBLISH_CORE_MONTHLY_SQL),
    ("backfill_range", publish.backfill_range, publish.BACKFILL_RANGE_SQL),
    ("daily_refresh", publish.daily_refresh, publish.DAILY_REFRESH_SQL),
    ("insert_by_period", publish.insert_by_period, publish.INSERT_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of(job(spark, sf_dir))
    assert_same(actual, duck_rows(duck, sql), name)
    assert sum(actual.values()) > 0


@pytest.mark.parametrize("name,job,sql", CASES[2:], ids=[c[0] for c in CASES[2:]])
def test_odd_tables(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(rows_of(job(spark, odd_dir)), duck_rows(duck_odd, sql), name)


def test_daily_rerun_and_other_days_kept(spark, sf_dir, duck):
    work = run_dir(spark, "test-daily")
    first = rows_of(publish.daily(spark, sf_dir, work, dt.date(2024, 3, 14)))
    publish.daily(spark, sf_dir, work, dt.date(2024, 3, 15))
    again = rows_of(publish.daily(spark, sf_dir, work, dt.date(2024, 3, 15)))
    assert_same(again, duck_rows(duck, publish.DAILY_REFRESH_SQL), "rerun")
    markets = read_table(spark, sf_dir, "markets")
    kept = publish.boards_long(spark, work, markets).filter(F.col("date") == "2024-03-14")
    assert_same(rows_of(kept), first, "earlier day of the month survives")


def test_backfill_rebuilds_only_changed_months(spark, sf_dir, duck, monkeypatch, tmp_path):
    work, landed = run_dir(spark, "test-backfill"), []
    land = publish.land_days
    monkeypatch.setattr(publish, "land_days", lambda *a: (landed.append(a[3]), land(*a)))
    days = (dt.date(2023, 3, 1), dt.date(2023, 5, 31))
    publish.backfill(spark, sf_dir, work, *days, max_months=1)
    out = publish.backfill(spark, sf_dir, work, *days)
    # The month committed before the stop isn't done again.
    assert [{day // 100 for day in days} for days in landed] == [{202303}, {202304}, {202305}]
    assert_same(rows_of(out), duck_rows(duck, publish.BACKFILL_RANGE_SQL), "resumed")
    last = read_version(spark, f"{work}/core")
    publish.backfill(spark, sf_dir, work, *days)
    assert len(landed) == 3 and read_version(spark, f"{work}/core") == last
    # One file is fetched again with other values: its day is landed, its month rebuilt.
    for name in ("trend_regions", "related_queries", "related_topics", "markets"):
        rows = read_table(spark, sf_dir, name)
        if name == "related_topics":
            file = rows.filter("date = 20230417").agg(F.min("source_file")).first()[0]
            again = rows.filter(F.col("source_file") == file).withColumns(
                {"value": F.lit(7).cast("long"), "loaded_at": F.lit("2025-06-01").cast("timestamp_ntz")})
            rows = rows.union(again)
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = publish.backfill(spark, str(tmp_path), work, *days)
    assert landed[3:] == [[20230417]]
    now = read_version(spark, f"{work}/core").folders
    moved = {month for name in BOARDS for month in now[name] if now[name][month] != last.folders[name].get(month)}
    assert moved == {"2023-04-01"}
    assert_same(rows_of(out), duck_rows(duck_for(str(tmp_path), "*.parquet"), publish.BACKFILL_RANGE_SQL), "fetched again")


def test_stopped_publish_leaves_the_old_boards(spark, sf_dir):
    """A publish that fails after some boards are written shows none of them."""
    store, markets = run_dir(spark, "test-versions"), read_table(spark, sf_dir, "markets")
    landed = [read_table(spark, sf_dir, name).filter("date between 20240301 and 20240305") for name in publish.LANDED_TABLES]
    boards = build_boards(*landed, markets)

    def stored(version=None):
        return {name: rows_of(read_core_table(spark, store, name, BOARD_SCHEMAS[name], version=version)) for name in BOARDS}

    first = publish_tables(spark, store, boards)
    before = stored()
    assert all(before.values()) and first.number == 1
    less = {name: board.filter("rank = 1") for name, board in boards.items()}
    broken = less["top_topics"].withColumn("value", F.when(F.col("value") >= 0, F.raise_error(F.lit("stopped"))).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, store, less | {"top_topics": broken})
    assert len(list_subdirs(spark, f"{store}/data")) == 2  # Others were written.
    assert stored() == before and versions(spark, store) == [1]
    publish_tables(spark, store, less)
    assert stored() == {name: Counter({row: n for row, n in rows.items() if row[BOARD_SCHEMAS[name].names.index("rank")] == 1})
                        for name, rows in before.items()}
    assert stored(first) == before
    # A rebuilt month without rows is empty afterwards; a month not named stays.
    publish_tables(spark, store, {"top_topics": less["top_topics"].limit(0)}, [dt.date(2024, 2, 1)])
    assert read_core_table(spark, store, "top_topics", BOARD_SCHEMAS["top_topics"]).count() > 0
    publish_tables(spark, store, {"top_topics": less["top_topics"].limit(0)}, [dt.date(2024, 3, 1)])
    assert read_core_table(spark, store, "top_topics", BOARD_SCHEMAS["top_topics"]).count() == 0


def test_version_files_are_created_once(spark, tmp_path):
    path = str(tmp_path / "versions" / "1.json")
    assert create_file(spark, path, "ä") and not create_file(spark, path, "other")
    assert read_file(spark, path) == "ä" and [name for name in list_names(spark, str(tmp_path / "versions")) if "crc" not in name] == ["1.json"]


def test_full_refresh_replaces_the_target(spark, tmp_path):
    def rows(*ids):
        return spark.createDataFrame([(i, dt.datetime(2024, 1, 1 + i % 100)) for i in ids], "id int, at timestamp_ntz")

    def load(source, stop, **options):
        publish.insert_by_period_into(spark, source, str(tmp_path / "t"), "at", dt.datetime(2024, 1, 1), stop, "day", **options)
        return sorted(r.id for r in publish.read_target(spark, str(tmp_path / "t"), source.schema).collect())

    stop = dt.datetime(2024, 1, 4)
    assert load(rows(1, 2), stop) == [1, 2]
    assert load(rows(101, 102), stop, full_refresh=True, max_slices=1) == [1, 2]
    assert load(rows(101, 102), stop, full_refresh=True) == [101, 102]
    assert load(rows(101, 102, 103, 104), dt.datetime(2024, 1, 6), transform=lambda r, start: r.filter("id <> 103")) == [101, 102, 104]


def test_insert_by_period_in_steps_equals_one_run(spark, sf_dir, duck):
    source = read_table(spark, sf_dir, "related_queries")
    target = f"{run_dir(spark, 'test-ibp')}/target"
    report = publish.insert_by_period_into(spark, source, target, "loaded_at",
                                           publish.LOAD_PERIOD_START, publish.LOAD_PERIOD_STOP,
                                           max_slices=3)
    assert len(report) == 3
    publish.insert_by_period_into(spark, source, target, "loaded_at",
                                  publish.LOAD_PERIOD_START, publish.LOAD_PERIOD_STOP)
    got = rows_of(publish.read_target(spark, target, source.schema))
    assert_same(got, duck_rows(duck, publish.INSERT_BY_PERIOD_SQL), "stepwise")
    refreshed = publish.insert_by_period_into(spark, source, target, "loaded_at",
                                              publish.LOAD_PERIOD_START,
                                              publish.LOAD_PERIOD_STOP, full_refresh=True)
    assert sum(r["rows_inserted"] for r in refreshed) == sum(got.values())


def test_monthly_slices_reach_month_ends(spark, tmp_path):
    start = dt.datetime(2018, 1, 31)
    assert publish.add_period(start, 1, "month") == dt.datetime(2018, 2, 28)
    rows = [(1, dt.datetime(2018, 1, 31)), (2, dt.datetime(2018, 2, 15)),
            (3, dt.datetime(2018, 3, 30)), (4, dt.datetime(2018, 6, 1))]
    source = spark.createDataFrame(rows, "id int, created_at timestamp_ntz")
    target = str(tmp_path / "t")
    publish.insert_by_period_into(spark, source, target, "created_at", start,
                                  dt.datetime(2018, 6, 1), period="month")
    ids = sorted(r.id for r in publish.read_target(spark, target, source.schema).collect())
    # The row at the start is never loaded; the one on 30 March is.
    assert ids == [2, 3]


def test_slices_open_only_files_that_can_hold_their_rows(spark, tmp_path, monkeypatch):
    days = [dt.datetime(2024, 1, day, hour) for day in range(1, 31) for hour in (1, 13)]
    schema = StructType.fromDDL("id int, at timestamp_ntz, part int")
    folder = str(tmp_path / "source dir")

    def add(*numbers):
        for n in numbers:  # One file for each three days.
            rows = [(i, at, n % 2) for i, at in enumerate(days) if (at.day - 1) // 3 == n]
            spark.createDataFrame([*rows, (-1, None, n % 2)], schema).coalesce(1).write.mode("append").partitionBy("part").parquet(folder)

    def load(**options):
        table = TimeIndexedTable(spark, folder, schema, "at", str(tmp_path / "index"))
        publish.insert_by_period_into(spark, table, str(tmp_path / "target"), "at", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 29), "day", **options)
        return sorted((r.id, r.part) for r in publish.read_target(spark, str(tmp_path / "target"), schema).collect())

    opened, read = [], TimeIndexedTable._read
    monkeypatch.setattr(TimeIndexedTable, "_read", lambda self, files: (opened.append(len(files)), read(self, files))[1])
    add(*range(5))
    assert load() == [(i, i // 6 % 2) for i in range(30)]
    # The five files are indexed once; then a slice of a day opens the one or two files that touch it.
    assert opened[0] == 5 and len(opened) == 16 and max(opened[1:]) <= 2
    opened.clear()
    add(*range(5, 10))
    assert load() == [(i, i // 6 % 2) for i in range(56)]
    # Five new files are indexed; the last one reaches beyond the end.
    assert opened[:2] == [5, 1] and max(opened[1:]) <= 2
