"""Incremental leaderboard refresh driven by arriving landing files.

One stream reads the three landed kinds (each from its own folder, declared
schema), tagged with their kind.  Each micro-batch, in ``foreachBatch``:

1. lands its rows into the raw zone (`sources.raw_zone.land`), which keeps
   only each file's latest landing, so late and refetched files are handled;
2. re-ranks only the days the batch touched, from the stored raw zone
   (Spark cannot rank a stream directly; re-ranking from stored rows needs no
   watermark or state store);
3. rewrites only the months those days fall in: the stored rows of the
   month's other days are kept, the touched days' rows replaced.

The leaderboards are stored in the long layout by month; each batch publishes a version.  Every
step is idempotent, so a replayed batch or a restart from the checkpoint gives
the same rows as one uninterrupted run, and a run with no new files changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.plans.leaderboards import leaderboards_long
from searchlens.plans.publish import month_end
from searchlens.schemas import LANDED_KINDS, LEADERBOARD_LONG
from searchlens.session import run_concurrently
from searchlens.sources import raw_zone
from searchlens.sources.core_tables import publish_tables, read_core_table
from searchlens.sources.fs import exists
from searchlens.streaming.landing import landing_stream

KIND_COL = "__kind"
BOARD_TABLE = "leaderboards"


def _kind_columns(kind: str):
    _, schema, _ = LANDED_KINDS[kind]
    return schema


def tagged_stream(spark: SparkSession, source_dirs: dict[str, str],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the landed kinds, aligned by column name, with a kind tag."""
    all_cols: dict[str, object] = {}
    for kind in source_dirs:
        for f in _kind_columns(kind).fields:
            all_cols.setdefault(f.name, f.dataType)
    parts = []
    for kind, folder in source_dirs.items():
        stream = landing_stream(spark, folder, _kind_columns(kind),
                                max_files_per_trigger=max_files_per_trigger)
        present = set(stream.columns)
        parts.append(stream.select(
            F.lit(kind).alias(KIND_COL),
            *[F.col(c) if c in present else F.lit(None).cast(t).alias(c)
              for c, t in all_cols.items()]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_days(spark: SparkSession, work_dir: str, days: list[int],
                 markets: DataFrame) -> None:
    """Re-rank ``days`` from the raw zone and rewrite the months they fall in."""
    if not days:
        return
    landed = {}
    for kind, (table, schema, _) in LANDED_KINDS.items():
        path = f"{work_dir}/raw/{table}"
        landed[table] = (raw_zone.read_zone(spark, path, schema, days) if exists(spark, path)
                         else spark.createDataFrame([], schema))
    fresh = leaderboards_long(landed["trend_regions"], landed["related_queries"],
                              landed["related_topics"], markets, deduplicated=True)
    store = f"{work_dir}/leaderboards"
    day_dates = [dt.date(d // 10000, d // 100 % 100, d % 100) for d in days]
    months = sorted({day.replace(day=1) for day in day_dates})
    # Of the months rewritten, the days that the batch left alone.
    stored = [read_core_table(spark, store, BOARD_TABLE, LEADERBOARD_LONG, (month, month_end(month))) for month in months]
    kept = reduce(DataFrame.unionByName, stored).filter(~F.col("date").isin(day_dates))
    publish_tables(spark, store, {BOARD_TABLE: kept.unionByName(fresh)}, months)


def _real_days(days: list[int]) -> list[int]:
    out = []
    for d in days:
        try:
            dt.date(d // 10000, d // 100 % 100, d % 100)
        except ValueError:
            continue
        out.append(d)
    return out


def start_refresh(spark: SparkSession, source_dirs: dict[str, str], work_dir: str,
                  checkpoint_dir: str, markets: DataFrame, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental refresh over the kinds' landing folders.

    ``source_dirs`` maps a kind ('trends', 'related_queries', 'related_topics')
    to the folder its landing files arrive in.
    """
    stream = tagged_stream(spark, source_dirs, max_files_per_trigger)

    def refresh(batch: DataFrame, _epoch: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()

        def land_kind(kind: str) -> list[int]:
            table, schema, _ = LANDED_KINDS[kind]
            rows = batch.filter(F.col(KIND_COL) == kind).select(*schema.fieldNames())
            return raw_zone.land(session, rows, f"{work_dir}/raw/{table}", schema)

        touched = {d for days in run_concurrently(land_kind, list(LANDED_KINDS)) for d in days}
        batch.unpersist()
        refresh_days(session, work_dir, _real_days(sorted(touched)), markets)

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation",
                                                             checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_leaderboards(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored leaderboards in the long layout."""
    return read_core_table(spark, f"{work_dir}/leaderboards", BOARD_TABLE, LEADERBOARD_LONG)
