"""Publishing the leaderboards: whole publishes, backfills, the daily run and loads by period.

The pipeline's stores, all under one work folder:

    raw/<table>/date=<yyyyMMdd>/     landed rows (see `sources.raw_zone`)
    core/                            the six leaderboards by month, published together (see `sources.core_tables`)

A full publish (`publish_core_monthly`) writes the published layout instead:
five boards by month and ``top_trends`` as one table rebuilt whole.

A landing file is named after, and holds, one fetched day, so landing a range
of days lands whole files.  Core months are always rebuilt whole from the raw
zone, so reruns and resumed runs are idempotent.  With the boards, a backfill commits a fingerprint of each day's landed
rows; a day that still has it needs no work.

Command line (the daily run, or a backfill):

    python -m searchlens.plans.publish daily TABLES_DIR WORK_DIR 2024-03-15
    python -m searchlens.plans.publish backfill TABLES_DIR WORK_DIR 2023-03-01 2023-05-31
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.functions.dates import wall_clock
from searchlens.plans.leaderboards import (
    BOARD_ITEM,
    BOARD_SCHEMAS,
    BOARDS,
    LEADERBOARDS_LONG_SQL,
    TOP_LIST_K,
    TOP_TRENDS_K,
    WHOLE_BOARDS,
    boards_from_staged,
)
from searchlens.plans.staging import (
    RISING,
    stage_region_interest,
    stage_related_queries,
    stage_related_topics,
)
from searchlens.schemas import LANDED_KINDS, LEADERBOARD_LONG, TABLE_SCHEMAS
from searchlens.session import run_concurrently, run_dir
from searchlens.sources import raw_zone
from searchlens.sources.core_tables import publish_tables, read_core_table, read_version
from searchlens.sources.fs import is_committed, list_subdirs
from searchlens.sources.tables import read_table, table_path
from searchlens.sources.time_index import TimeIndexedTable

LANDED_TABLES = tuple(table for table, _, _ in LANDED_KINDS.values())


# --- calendar helpers (driver-side dates only, bounded by the span) -----------------------

def month_starts(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """First days of the calendar months touched by [first_day, last_day]."""
    months, cur = [], first_day.replace(day=1)
    while cur <= last_day:
        months.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def month_end(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def as_int(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def days_between(first_day: dt.date, last_day: dt.date) -> list[int]:
    n = (last_day - first_day).days + 1
    return [as_int(first_day + dt.timedelta(days=i)) for i in range(max(n, 0))]


# --- stores ------------------------------------------------------------------------------

def land_days(spark: SparkSession, tables_dir: str, work_dir: str, days: list[int]) -> None:
    """Land the files of the three kinds fetched for ``days``."""
    def land_table(table: str) -> None:
        rows = read_table(spark, tables_dir, table).filter(F.col("date").isin(days))
        raw_zone.land(spark, rows, f"{work_dir}/raw/{table}", TABLE_SCHEMAS[table])

    run_concurrently(land_table, list(LANDED_TABLES))


def day_fingerprints(spark: SparkSession, tables_dir: str, first_day: dt.date, last_day: dt.date) -> dict[int, str]:
    """A fingerprint of all landed rows of each day that has any, and of the markets that label them."""
    def hashed(rows: DataFrame) -> DataFrame:
        # A sum, so that the order of rows doesn't matter; decimals, as it exceeds 64 bits.
        return rows.select("date", F.xxhash64(*rows.columns).cast("decimal(20)").alias("hash"))

    landed = [hashed(read_table(spark, tables_dir, table).filter(F.col("date").between(as_int(first_day), as_int(last_day))))
              for table in LANDED_TABLES]
    markets = read_table(spark, tables_dir, "markets")
    known = markets.agg(F.sum(F.xxhash64(*markets.columns).cast("decimal(20)"))).first()[0]
    days = landed[0].union(landed[1]).union(landed[2]).groupBy("date").agg(F.count("*"), F.sum("hash"))
    return {day: f"{rows}:{total}:{known}" for day, rows, total in days.collect()}


def raw_days(spark: SparkSession, work_dir: str, table: str, days: list[int]) -> DataFrame:
    return raw_zone.read_zone(spark, f"{work_dir}/raw/{table}", TABLE_SCHEMAS[table], days)


def rebuild_months(spark: SparkSession, work_dir: str, months: list[dt.date],
                   markets: DataFrame, notes: dict[str, str] | None = None) -> None:
    """Rebuild every leaderboard's rows of ``months`` whole from the raw zone.

    In the pipeline's store every board, ``top_trends`` included, is partitioned
    by month, so a daily run or a backfill slice replaces only the months it
    rebuilt; nothing else is rewritten.
    """
    days = [d for m in months for d in days_between(m, month_end(m))]
    write_boards(*[raw_days(spark, work_dir, table, days)
                   for table in ("trend_regions", "related_queries", "related_topics")],
                 markets, f"{work_dir}/core", deduplicated=True, months=months, notes=notes)


def listed_rows(trends: DataFrame, queries: DataFrame, topics: DataFrame, markets: DataFrame,
                deduplicated: bool = False) -> list[DataFrame]:
    """The three staged tables cut down to rows that some leaderboard lists.

    The related lists end at the longest board, which limits each group before it is shuffled.
    """
    homes = markets.select(F.col("geo").alias("geoCode"), "hl", F.lit(True).alias("home")).distinct()
    staged = stage_region_interest(trends, deduplicated)
    return [staged.join(homes, ["geoCode", "hl"], "left")
            .filter((F.col("rank") <= TOP_TRENDS_K) | F.col("home")).select(*staged.columns),
            stage_related_queries(queries, deduplicated).filter(F.col("rank") <= TOP_LIST_K),
            stage_related_topics(topics, deduplicated=deduplicated).filter(F.col("rank") <= TOP_LIST_K)]


def write_boards(trends: DataFrame, queries: DataFrame, topics: DataFrame, markets: DataFrame, core_dir: str,
                 deduplicated: bool = False, **options) -> None:
    """Publish the six leaderboards of landed rows as one version; ``options`` are those of `publish_tables`."""
    # Each staged table feeds two boards: keep its listed rows for the second write.
    staged = [frame.persist() for frame in listed_rows(trends, queries, topics, markets, deduplicated)]
    # Fill the caches first, so boards written side by side share one computation each.
    run_concurrently(lambda frame: frame.count(), staged)
    publish_tables(markets.sparkSession, core_dir, boards_from_staged(*staged, markets), **options)
    for frame in staged:
        frame.unpersist()


def boards_long(spark: SparkSession, work_dir: str, markets: DataFrame,
                days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The six stored leaderboards in the long layout, all of one version.

    ``top_trends_hl`` stores no language; a home row's language is its
    market's, found by the market code (unique in the market list).
    """
    parts, version = [], read_version(spark, f"{work_dir}/core")
    for name in BOARDS:
        board = read_core_table(spark, f"{work_dir}/core", name, BOARD_SCHEMAS[name], days, version)
        if name == "top_trends_hl":
            board = board.join(markets.select(F.col("geo").alias("geoCode"), "hl"), "geoCode")
        parts.append(board.select(F.lit(name).alias("board"), "date", "hl", "search_term",
                                  F.col(BOARD_ITEM[name]).alias("item"), "value", "rank"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*LEADERBOARD_LONG.fieldNames())


# --- jobs --------------------------------------------------------------------------------

def publish_all(spark: SparkSession, tables_dir: str, core_dir: str) -> None:
    """Write the six core tables from all landed rows."""
    write_boards(*[read_table(spark, tables_dir, table)
                   for table in ("trend_regions", "related_queries", "related_topics", "markets")],
                 core_dir, whole=WHOLE_BOARDS)


def rows_per_month(spark: SparkSession, core_dir: str) -> DataFrame:
    """Rows per board and calendar month, read from the stored core tables."""
    parts = []
    for name in BOARDS:
        board = read_core_table(spark, core_dir, name, BOARD_SCHEMAS[name])
        parts.append(board.groupBy(F.trunc("date", "month").alias("date_month"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("board"), "date_month", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_core_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six leaderboards as core tables and report rows per board and month."""
    core_dir = f"{run_dir(spark, 'publish_core_monthly')}/core"
    publish_all(spark, tables_dir, core_dir)
    return rows_per_month(spark, core_dir)


def backfill(spark: SparkSession, tables_dir: str, work_dir: str, first_day: dt.date,
             last_day: dt.date, max_months: int | None = None) -> DataFrame:
    """Land and publish [first_day, last_day] one month at a time, committing each month.

    Only days whose landed rows differ from those last committed are landed, and only their months
    rebuilt.  So a stopped run goes on where it stopped, and a finished one, run again, takes in just what
    was fetched again.  ``max_months`` stops after that many months (to run in steps).  Returns
    the leaderboard rows of the range in the long layout, read from the core tables.
    """
    markets = read_table(spark, tables_dir, "markets")
    committed = read_version(spark, f"{work_dir}/core").notes
    changed = {day: mark for day, mark in day_fingerprints(spark, tables_dir, first_day, last_day).items()
               if committed.get(str(day)) != mark}
    months: dict[dt.date, list[int]] = {}
    for month in month_starts(first_day, last_day):
        if days := [day for day in sorted(changed) if day // 100 == month.year * 100 + month.month]:
            months[month] = days
    for month, days in list(months.items())[:max_months]:
        land_days(spark, tables_dir, work_dir, days)
        rebuild_months(spark, work_dir, [month], markets, {str(day): changed[day] for day in days})
    return boards_long(spark, work_dir, markets, (first_day, last_day))


# Range rebuilt by the registered backfill job.
BACKFILL_FIRST_DAY = dt.date(2023, 3, 1)
BACKFILL_LAST_DAY = dt.date(2023, 5, 31)


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill March to May 2023 into a fresh work folder."""
    return backfill(spark, tables_dir, run_dir(spark, "backfill_range"), BACKFILL_FIRST_DAY,
                    BACKFILL_LAST_DAY)


def daily(spark: SparkSession, tables_dir: str, work_dir: str, run_day: dt.date) -> DataFrame:
    """The daily run: land ``run_day``'s files, rebuild its month, return its leaderboard rows."""
    markets = read_table(spark, tables_dir, "markets")
    land_days(spark, tables_dir, work_dir, [as_int(run_day)])
    rebuild_months(spark, work_dir, [run_day.replace(day=1)], markets)
    return boards_long(spark, work_dir, markets, (run_day, run_day))


# Day processed by the registered daily job.
DAILY_RUN_DAY = dt.date(2024, 3, 15)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run for 2024-03-15 into a fresh work folder."""
    return daily(spark, tables_dir, run_dir(spark, "daily_refresh"), DAILY_RUN_DAY)


# --- load by period ----------------------------------------------------------------------

LOAD_PERIOD_START = dt.datetime(2023, 3, 1)
LOAD_PERIOD_STOP = dt.datetime(2023, 6, 1)


def add_period(start: dt.datetime, n: int, period: str) -> dt.datetime:
    """``start`` plus ``n`` periods; months clamp to the end of the target month."""
    fixed = {"hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1),
             "week": dt.timedelta(weeks=1)}
    if period in fixed:
        return start + n * fixed[period]
    if period != "month":
        raise ValueError(f"period must be hour, day, week or month, not {period!r}")
    months = start.year * 12 + start.month - 1 + n
    year, month = divmod(months, 12)
    last_day = month_end(dt.date(year, month + 1, 1)).day
    return start.replace(year=year, month=month + 1, day=min(start.day, last_day))


COMPLETE = "complete"


def _generation(spark: SparkSession, target_dir: str) -> str:
    """The folder of slices in force: that of the newest finished full refresh, else the target's own."""
    refreshed = [name for name in list_subdirs(spark, target_dir) if name.startswith("refresh-")
                 and is_committed(spark, f"{target_dir}/{name}/{COMPLETE}")]
    return f"{target_dir}/{refreshed[-1]}" if refreshed else target_dir


def _read_slices(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    slices = [f"{folder}/{name}" for name in list_subdirs(spark, folder)
              if name.startswith("slice=") and is_committed(spark, f"{folder}/{name}")]
    return spark.read.schema(schema).parquet(*slices) if slices else spark.createDataFrame([], schema)


def read_target(spark: SparkSession, target_dir: str, schema: StructType) -> DataFrame:
    """The committed slices of a target loaded by period, since its latest full refresh."""
    return _read_slices(spark, _generation(spark, target_dir), schema)


def insert_by_period_into(spark: SparkSession, source: DataFrame | TimeIndexedTable, target_dir: str,
                          timestamp_field: str, start_date: dt.datetime, stop_date: dt.datetime | None = None,
                          period: str = "week", full_refresh: bool = False,
                          max_slices: int | None = None,
                          transform: Callable[[DataFrame, dt.datetime], DataFrame] = lambda rows, start: rows,
                          ) -> list[dict]:
    """Append ``source`` to a target one period of ``timestamp_field`` at a time.

    Of a `TimeIndexedTable` each slice opens only the files that can hold its rows; any other frame is scanned once a slice.
    The run starts at the target's latest timestamp (else ``start_date``) and goes on to
    ``stop_date``, by default the current time in UTC; no slice starts after the last row.
    Slice i holds rows with start + i periods < ts <= start + (i + 1) periods
    and ts < stop_date - 1 ms; each slice is written to its own folder and
    counts once its write has committed, so a stopped run resumes cleanly and a
    half-written slice is redone.  ``transform`` takes the rows of each slice and the slice's start and may aggregate
    them; its result must keep ``timestamp_field``.  ``full_refresh`` loads everything anew from
    ``start_date``; the old rows stay in force until that load is complete, and then no longer count.
    ``max_slices`` stops after that many slices (to run in steps).
    Returns, per slice, its bounds and the rows inserted.
    """
    folder = f"{target_dir}/refresh-{dt.datetime.now(dt.UTC):%Y%m%d%H%M%S%f}" if full_refresh else _generation(spark, target_dir)
    stop = (stop_date or dt.datetime.now(dt.UTC).replace(tzinfo=None)) - dt.timedelta(milliseconds=1)
    ts = F.col(timestamp_field)
    if isinstance(source, TimeIndexedTable):
        empty, between, latest = spark.createDataFrame([], source.schema), source.between, source.latest
    else:
        empty = source

        def between(after: dt.datetime, until: dt.datetime) -> DataFrame:
            return source.filter((ts > wall_clock(after)) & (ts <= wall_clock(until)))

        def latest(after: dt.datetime, before: dt.datetime) -> dt.datetime | None:
            return source.filter((ts > wall_clock(after)) & (ts < wall_clock(before))).agg(F.max(ts)).first()[0]

    loaded = _read_slices(spark, folder, transform(empty, start_date).schema).agg(F.max(timestamp_field)).first()[0]
    start = loaded or start_date
    last = latest(start, stop) or start
    report, i = [], 0
    while add_period(start, i, period) < last and i != max_slices:
        lo, hi = add_period(start, i, period), add_period(start, i + 1, period)
        rows = transform(between(lo, hi).filter(ts < wall_clock(stop)), lo)
        path = f"{folder}/slice={lo:%Y%m%dT%H%M%S%f}"
        rows.write.mode("overwrite").parquet(path)
        report.append({"slice_start": lo, "rows_inserted": spark.read.parquet(path).count()})
        i += 1
    if full_refresh and add_period(start, i, period) >= last:
        spark.range(1).write.parquet(f"{folder}/{COMPLETE}")
    return report


def by_landing_time(spark: SparkSession, tables_dir: str, table: str, index_dir: str) -> TimeIndexedTable:
    """A landed table, its files indexed by landing time."""
    return TimeIndexedTable(spark, table_path(tables_dir, table), TABLE_SCHEMAS[table], "loaded_at", index_dir)


def insert_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load related queries landed March to May 2023 into a fresh target, a week at a time."""
    folder = run_dir(spark, "insert_by_period")
    target, source = f"{folder}/target", by_landing_time(spark, tables_dir, "related_queries", f"{folder}/files")
    insert_by_period_into(spark, source, target, "loaded_at", LOAD_PERIOD_START, LOAD_PERIOD_STOP)
    return read_target(spark, target, source.schema)


DIGEST_START = dt.datetime(2023, 1, 1)


def rising_digest(related_queries: DataFrame, period_start: dt.datetime) -> DataFrame:
    """Days, best growth and latest landing of each rising query of a market's term."""
    return (related_queries.filter(F.col("results_type") == RISING)
            .groupBy(wall_clock(period_start).alias("period_start"), "geo", "search_term", "query")
            .agg(F.count_distinct("date").alias("days"), F.max("value").alias("best_growth"),
                 F.max("loaded_at").alias("loaded_at")))


def load_weekly_rising_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a fresh history of rising queries, one digest per week of landing time, up to now."""
    folder = run_dir(spark, "weekly_rising_digest")
    target, source = f"{folder}/target", by_landing_time(spark, tables_dir, "related_queries", f"{folder}/files")
    insert_by_period_into(spark, source, target, "loaded_at", DIGEST_START, transform=rising_digest)
    return read_target(spark, target, rising_digest(spark.createDataFrame([], source.schema), DIGEST_START).schema)


def main(argv: list[str]) -> int:
    from searchlens.session import build_session
    if len(argv) >= 4 and argv[0] == "daily":
        spark = build_session("searchlens-daily")
        rows = daily(spark, argv[1], argv[2], dt.date.fromisoformat(argv[3])).count()
        print(f"daily run {argv[3]}: {rows} leaderboard rows")
        return 0
    if len(argv) >= 5 and argv[0] == "backfill":
        spark = build_session("searchlens-backfill")
        rows = backfill(spark, argv[1], argv[2], dt.date.fromisoformat(argv[3]),
                        dt.date.fromisoformat(argv[4])).count()
        print(f"backfill {argv[3]}..{argv[4]}: {rows} leaderboard rows")
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

PUBLISH_CORE_MONTHLY_SQL = f"""
SELECT board, date_trunc('month', date)::DATE AS date_month, count(*) AS rows
FROM ({LEADERBOARDS_LONG_SQL}) GROUP BY ALL
"""
BACKFILL_RANGE_SQL = f"""
SELECT * FROM ({LEADERBOARDS_LONG_SQL})
WHERE date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
"""
DAILY_REFRESH_SQL = f"""
SELECT * FROM ({LEADERBOARDS_LONG_SQL}) WHERE date = DATE '2024-03-15'
"""
INSERT_BY_PERIOD_SQL = """
SELECT * FROM related_queries
WHERE loaded_at > TIMESTAMP '2023-03-01 00:00:00'
  AND loaded_at < TIMESTAMP '2023-06-01 00:00:00' - INTERVAL 1 MILLISECOND
"""
LOAD_WEEKLY_RISING_DIGEST_SQL = """
SELECT TIMESTAMP '2023-01-01' + to_days(CAST(7 * week AS INTEGER)) AS period_start, geo, search_term, query,
       count(DISTINCT date) AS days, max(value) AS best_growth, max(loaded_at) AS loaded_at
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(TIMESTAMP '2023-01-01') - 1) // 604800000000 AS week
      FROM related_queries WHERE results_type = 'rising' AND loaded_at > TIMESTAMP '2023-01-01')
GROUP BY week, geo, search_term, query
"""
