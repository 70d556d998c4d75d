"""Jobs over raw landing files: reading a day, listing damage, landing days, refreshing the leaderboards.

The raw zone written here is partitioned by the day that a file's name tells, then by kind:
``fetched_day=<yyyyMMdd>/kind=<kind>/``.  The records keep their own ``date`` as written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.plans.publish import boards_long, write_boards
from searchlens.schemas import LANDED_KINDS
from searchlens.session import run_dir
from searchlens.sources.fs import exists
from searchlens.sources.landing_text import RECORDS, judge_landings, newest_landings, records_of
from searchlens.sources.tables import read_table

DAY_COL = "fetched_day"
# Day read by the registered scan, and the days that the registered conversion lands, in order.
SCAN_DAY = 20250115
CONVERTED_DAYS = (20250114, 20250115, 20250115)

log = logging.getLogger(__name__)


def sound_landings(files: DataFrame, day: int) -> DataFrame | None:
    """The landings of one fetched day, refetches included; None, with a warning, if there are none.

    Raises ValueError if one of them is damaged.
    """
    landings = judge_landings(files.filter(F.col("source_file").startswith(str(day))))
    found = landings.agg(F.count(F.lit(1)).alias("landings"), F.count("reason").alias("damaged"),
                         F.min(F.when(F.col("reason").isNotNull(), F.struct("source_file", "reason"))).alias("first")).first()
    if found.damaged:
        raise ValueError(f"{found.damaged} damaged landing(s) on {day}, first {found.first.source_file}: {found.first.reason}")
    if not found.landings:
        log.warning("no landing files for %s", day)
        return None
    return landings


def scan_day(files: DataFrame, day: int) -> DataFrame:
    """Every record of one day's landing files; no files give an empty table, a damaged one an error."""
    landings = sound_landings(files, day)
    return files.sparkSession.createDataFrame([], RECORDS) if landings is None else records_of(landings)


def landing_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all landing files fetched for 2025-01-15."""
    return scan_day(read_table(spark, tables_dir, "landing_files"), SCAN_DAY)


def quarantine_damaged(files: DataFrame, folder: str) -> DataFrame:
    """Copy damaged landings, text unchanged, to a new ``folder``; return them with their reason."""
    damaged = judge_landings(files).filter(F.col("reason").isNotNull())
    damaged.select("kind", "source_file", "loaded_at", "reason", "content").write.parquet(folder)
    return files.sparkSession.read.parquet(folder).drop("content")


def damaged_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landings that can't be read, with the reason; their text is kept in quarantine."""
    return quarantine_damaged(read_table(spark, tables_dir, "landing_files"),
                              f"{run_dir(spark, 'damaged_landing_files')}/quarantine")


def land_day(files: DataFrame, zone_dir: str, day: int) -> None:
    """Replace one day of the raw zone by the distinct records of its files' latest landings.

    Other days are not touched. Nothing changes if a file of the day is damaged (an error) or
    the day has no files (a warning).
    """
    landings = sound_landings(files, day)
    if landings is not None:
        (records_of(newest_landings(landings)).dropDuplicates().hint("rebalance", "kind")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("kind").parquet(f"{zone_dir}/{DAY_COL}={day}"))


def read_records(spark: SparkSession, zone_dir: str) -> DataFrame:
    """The raw zone's records of all kinds; empty if nothing has landed yet."""
    if not exists(spark, zone_dir):
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).parquet(zone_dir).select(*RECORDS.fieldNames())


def csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land two days' files in a fresh raw zone, the second day twice, and read the zone back."""
    zone = f"{run_dir(spark, 'csv_to_parquet')}/raw"
    for day in CONVERTED_DAYS:
        land_day(read_table(spark, tables_dir, "landing_files"), zone, day)
    return read_records(spark, zone)


def refresh_boards(spark: SparkSession, files: DataFrame, markets: DataFrame, work_dir: str) -> DataFrame:
    """Turn all landing files into the six leaderboards, written to a new ``work_dir``.

    Damaged landings go to ``quarantine/``, so an older sound landing stands when its refetch is damaged;
    the records of each file's latest sound landing go to ``raw/``, the leaderboards to ``core/``.
    """
    quarantine_damaged(files, f"{work_dir}/quarantine")
    sound = judge_landings(files).filter(F.col("reason").isNull())
    (records_of(newest_landings(sound)).dropDuplicates()
     .withColumn(DAY_COL, F.substring("source_file", 1, 8)).hint("rebalance", DAY_COL, "kind")
     .write.partitionBy(DAY_COL, "kind").parquet(f"{work_dir}/raw"))
    records = read_records(spark, f"{work_dir}/raw")
    landed = [records.filter(F.col("kind") == kind).select(*LANDED_KINDS[kind][1].fieldNames())
              for kind in ("trends", "related_queries", "related_topics")]
    write_boards(*landed, markets, f"{work_dir}/core", deduplicated=True)
    return boards_long(spark, work_dir, markets)


def refresh_from_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six leaderboards of the whole backlog of landing files, in the long layout."""
    return refresh_boards(spark, read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "markets"),
                          run_dir(spark, "refresh_from_landing_files"))
