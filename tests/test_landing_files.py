"""Landing files as text: damage, exact text, reruns and the refresh of the leaderboards. All files are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io

import duckdb
import pytest
from pyspark.sql import functions as F

from searchlens.plans import landing_files, publish
from searchlens.plans.leaderboards import LEADERBOARDS_LONG_SQL
from searchlens.schemas import LANDED_KINDS, LANDING_FILES, MARKETS
from searchlens.sources.landing_text import (
    HEADERS,
    judge_landings,
    kind_of_file,
    split_fields,
    split_records,
)
from searchlens.sources.tables import read_table
from tests.helpers import assert_same, duck_rows, rows_of

FIRST, LATER = dt.datetime(2025, 1, 2, 1, 0, 0, 5), dt.datetime(2025, 1, 3)
TRENDS = "geoName;geoCode;value;date;hl;search_term\n"
QUERIES = "query;value;results_type;date;geo;search_term\n"


def files(spark, *rows):
    return spark.createDataFrame(list(rows), LANDING_FILES)


def test_split_records(spark):
    cases = [
        ("", []), ("a;b\n", [["a", "b"]]), ("a;\n\nb", [["a", ""], [""], ["b"]]), ("a;", [["a", ""]]), (";a", [["", "a"]]),
        ('"x;""y""\n"; z\r', [['x;"y"\n', " z\r"]]), ('a"b;c"d\n"";""""\n', [['a"b', 'c"d'], ["", '"']]), (None, None),
        # What follows can't be read.
        ('a\n"b;c\n', [["a"]]), ('"a"b;c', []),
        ('"' + '""' * 100_000 + '"', [['"' * 100_000]]), ("x;" * 50_000, [["x"] * 50_000 + [""]]),
    ]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    found = frame.select("i", F.transform(split_records(F.col("text")), split_fields)).collect()
    assert dict(map(tuple, found)) == {i: records for i, (_, records) in enumerate(cases)}


def test_reading_landings_runs_no_python(spark):
    plan = judge_landings(files(spark, ("20250101US_t_trends.csv", FIRST, TRENDS)))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_reason_of_damage(spark, tmp_path):
    cases = {
        None: [TRENDS, TRENDS + "Namibia;NA;;;en;x\n", TRENDS + "a;b;-1;20250101;en;x"],
        "empty": ["", None], "bad_header": ["\n", "<html>\n", TRENDS.lower(), QUERIES, '"geoName;'],
        "bad_record": [TRENDS + "a;b;1\n", TRENDS + "a;b;1;2;c;d;e\n", TRENDS + '"a;b;1;2;c;d\n', TRENDS + "\n"],
        "bad_number": [TRENDS + "a;b;x;2;c;d\n", TRENDS + 'a;b;"5\n";2;c;d\n', TRENDS + 'a;b;5;"2\n";c;d\n', TRENDS + "a;b;1;2.0;c;d\n", TRENDS + "a;b;99999999999999999999;2;c;d\n"],
    }
    named = [(f"20250101US_{i}_{j}_trends.csv", reason, text)
             for i, (reason, texts) in enumerate(cases.items()) for j, text in enumerate(texts)]
    rows = [(name, FIRST, text) for name, _, text in named]
    folder = str(tmp_path / "quarantine")
    damaged = landing_files.quarantine_damaged(files(spark, *rows, *rows[-2:]), folder)
    assert sorted((r.source_file, r.reason) for r in damaged.collect()) == sorted((n, r) for n, r, _ in named if r)
    kept = {r.source_file: r.content for r in spark.read.parquet(folder).collect()}
    assert kept == {name: text for name, reason, text in named if reason}


def test_day_lands_whole_or_not_at_all(spark, tmp_path):
    zone = str(tmp_path / "zone")
    name = "20250101US_t_related_queries.csv"
    row = '" a;""b""\nü ";7;top;20250101;US;x\n'
    other = ("20250102US_t_trends.csv", FIRST, TRENDS + "Namibia;NA;5;;en-US;x\n")

    def landed():
        return sorted((r.source_file, r.query or r.geoCode, r.value, r.date)
                      for r in landing_files.read_records(spark, zone).collect())

    assert landed() == []
    first = files(spark, (name, FIRST, QUERIES + row + row), other)
    assert landing_files.scan_day(first, 20250101).count() == 2
    assert landing_files.scan_day(first, 20250103).count() == 0
    for day in (20250101, 20250102, 20250101, 20250103):
        landing_files.land_day(first, zone, day)
    both = [(name, ' a;"b"\nü ', 7, 20250101), (other[0], "NA", 5, None)]
    assert landed() == both
    with pytest.raises(ValueError, match="bad_record"):
        landing_files.land_day(files(spark, (name, LATER, QUERIES + "cut")), zone, 20250101)
    assert landed() == both
    # Fetched again, the list is empty: the older landing leaves no rows.
    landing_files.land_day(files(spark, (name, FIRST, QUERIES + row), (name, LATER, QUERIES)), zone, 20250101)
    assert landed() == both[1:]


def expected_boards(rows, markets):
    """Leaderboards by SQL over the records of the latest sound landings, read with the csv module."""
    newest, con = {}, duckdb.connect()
    for name, at, text in rows:
        kind = next(k for k in HEADERS if name.endswith(f"_{k}.csv"))
        records = list(csv.reader(io.StringIO(text or "", newline=""), delimiter=";"))
        sound = (records and records[0] == HEADERS[kind] and all(len(r) == 6 for r in records)
                 and all(v == "" or v.lstrip("-").isdigit() for r in records[1:]
                         for v in (r[HEADERS[kind].index("value")], r[3])))
        if sound and (name not in newest or newest[name][0] < at):
            newest[name] = (at, kind, records[1:])
    for kind, (table, schema, _) in LANDED_KINDS.items():
        types = ", ".join(f"{f.name} {'BIGINT' if f.name in ('value', 'date') else 'VARCHAR'}" for f in schema.fields[:6])
        con.execute(f"CREATE TABLE {table} ({types}, source_file VARCHAR, loaded_at TIMESTAMP)")
        values = [[v or None for v in r] + [name, at] for name, (at, k, records) in newest.items() if k == kind for r in records]
        if values:
            con.executemany(f"INSERT INTO {table} VALUES (?, ?, ?, ?, ?, ?, ?, ?)", values)
    con.execute("CREATE TABLE markets (geo VARCHAR, hl VARCHAR, search_term VARCHAR)")
    con.executemany("INSERT INTO markets VALUES (?, ?, ?)", markets)
    return duck_rows(con, LEADERBOARDS_LONG_SQL)


def test_refresh_from_all_files(spark, sf_dir, tmp_path):
    landings, markets = read_table(spark, sf_dir, "landing_files"), read_table(spark, sf_dir, "markets")
    expected = expected_boards([tuple(r) for r in landings.collect()], [tuple(r) for r in markets.collect()])
    assert expected
    assert_same(rows_of(landing_files.refresh_boards(spark, landings, markets, str(tmp_path / "a"))), expected, "refresh")


def test_older_sound_landing_stands(spark, tmp_path):
    name = "20250101US_t_trends.csv"
    rows = files(spark, (name, FIRST, TRENDS + "United States;US;9;20250101;en-US;x\n"), (name, LATER, "<html>"))
    boards = landing_files.refresh_boards(spark, rows, spark.createDataFrame([("US", "en-US", "x")], MARKETS), str(tmp_path / "w"))
    assert sorted((r.board, r["item"], r["value"], r["rank"]) for r in boards.collect()) == [
        ("top_trends", "US", 9, 1), ("top_trends_hl", "US", 9, 1)]


def test_weekly_digest(spark, sf_dir, duck):
    assert_same(rows_of(publish.load_weekly_rising_digest(spark, sf_dir)),
                duck_rows(duck, publish.LOAD_WEEKLY_RISING_DIGEST_SQL), "digest")


def test_kind_of_other_file(spark):
    frame = spark.createDataFrame([("x_trends.csv",), ("x.csv",)], "name string")
    assert [r[0] for r in frame.select(kind_of_file(frame.name)).collect()] == ["trends", None]
