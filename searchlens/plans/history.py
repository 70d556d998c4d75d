"""Every version of the region-interest readings, with the time for which it was in force.

The history is stored by day, as the raw zone is. A run takes in what landed since the last one: it builds the
versions of the days these landings belong to anew from all their landings, and leaves other days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from searchlens.functions.dates import wall_clock
from searchlens.schemas import TREND_REGIONS
from searchlens.session import run_dir
from searchlens.sources.fs import exists
from searchlens.sources.raw_zone import touched_days
from searchlens.sources.tables import read_table

READING = ("geoName", "value", "date", "hl", "search_term")
HISTORY = StructType([*(TREND_REGIONS[name] for name in ("source_file", "geoCode", *READING)),
                      StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType())])


def region_versions(trend_regions: DataFrame) -> DataFrame:
    """One row per version of each file's country: opened by the landing that brought it, closed by the first that lacks or changes it."""
    rows = trend_regions.select("source_file", "geoCode", *READING, "loaded_at").distinct()
    # A file lands a few times at most.
    landings = trend_regions.groupBy("source_file").agg(F.sort_array(F.collect_set("loaded_at")).alias("landings"))
    at = F.array_position("landings", F.col("loaded_at")).cast("int")
    placed = rows.join(landings, "source_file").withColumns({
        "at": at, "closed": F.get("landings", at), "reading": F.struct(*READING)})
    by_landing = Window.partitionBy("source_file", "geoCode").orderBy("at")
    stays = (F.lag("at").over(by_landing) == F.col("at") - 1) & F.lag("reading").over(by_landing).eqNullSafe(F.col("reading"))
    numbered = placed.withColumn("opens", F.when(stays, 0).otherwise(1)).withColumn("version", F.sum("opens").over(by_landing))
    versions = numbered.groupBy("source_file", "geoCode", "version").agg(
        F.first("reading").alias("reading"), F.min("loaded_at").alias("valid_from"), F.max_by("closed", "at").alias("valid_to"))
    return versions.select("source_file", "geoCode", "reading.*", "valid_from", "valid_to")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history; empty if there is none yet."""
    return spark.read.schema(HISTORY).parquet(path).select(*HISTORY.names) if exists(spark, path) else spark.createDataFrame([], HISTORY)


def extend_history(spark: SparkSession, trend_regions: DataFrame, path: str) -> list[int]:
    """Take landings later than any in the history into it; return the days whose versions were built anew.

    ``trend_regions`` holds all landings, earlier ones too. Without new landings nothing is written.
    """
    latest = read_history(spark, path).agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    new = trend_regions.filter(F.col("loaded_at") > wall_clock(latest)) if latest else trend_regions
    days = touched_days(new)
    if days:
        rows = trend_regions.filter(F.col("date").isin(days)) if latest else trend_regions
        (region_versions(rows).hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(path))
    return days


def snapshot_region_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of all landed region interest and read it back."""
    path = f"{run_dir(spark, 'region_history')}/history"
    extend_history(spark, read_table(spark, tables_dir, "trend_regions"), path)
    return read_history(spark, path)


# Reference SQL (DuckDB): a version opens where the file's landing before lacks the reading, and closes at the first
# later landing that lacks it.
SNAPSHOT_REGION_INTEREST_SQL = """
WITH r AS (SELECT DISTINCT source_file, geoCode, geoName, value, date, hl, search_term, loaded_at FROM trend_regions),
l AS (SELECT source_file, loaded_at, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS n
      FROM (SELECT DISTINCT source_file, loaded_at FROM r)),
p AS (SELECT r.*, l.n FROM r JOIN l USING (source_file, loaded_at)),
o AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.source_file = p.source_file AND q.geoCode = p.geoCode
      AND q.n = p.n - 1 AND q.geoName IS NOT DISTINCT FROM p.geoName AND q.value IS NOT DISTINCT FROM p.value
      AND q.date = p.date AND q.hl IS NOT DISTINCT FROM p.hl AND q.search_term IS NOT DISTINCT FROM p.search_term))
SELECT source_file, geoCode, geoName, value, date, hl, search_term, loaded_at AS valid_from,
  (SELECT min(l.loaded_at) FROM l WHERE l.source_file = o.source_file AND l.n > o.n AND NOT EXISTS (
     SELECT 1 FROM p q WHERE q.source_file = o.source_file AND q.geoCode = o.geoCode AND q.n = l.n
      AND q.geoName IS NOT DISTINCT FROM o.geoName AND q.value IS NOT DISTINCT FROM o.value
      AND q.date = o.date AND q.hl IS NOT DISTINCT FROM o.hl AND q.search_term IS NOT DISTINCT FROM o.search_term)) AS valid_to
FROM o
"""
