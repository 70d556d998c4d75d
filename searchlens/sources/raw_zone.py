"""The raw zone: landed rows as Parquet partitioned by the fetched day.

`land` merges new landings into the zone.  For every day a batch touches it
rewrites that day's partition whole, with the current landing of each file
among the rows already there and the new ones, so:

* a refetched file replaces its earlier landing, whatever order batches arrive in;
* a file landed twice with identical rows is stored once;
* days the batch does not touch are never rewritten (dynamic partition overwrite);
* landing the same rows again changes nothing.

The merge reads the partitions that it replaces: a dynamic partition overwrite
puts its files in place only after all of them are written.
The day list used for partition pruning is the distinct ``date`` values of the
batch, bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from searchlens.operators.ranking import current_landings
from searchlens.sources.catalog import add_partitions, offer_folder
from searchlens.sources.fs import exists, list_subdirs

PARTITION_COL = "date"


def read_zone(spark: SparkSession, path: str, schema: StructType,
              days: list[int] | None = None) -> DataFrame:
    """Read a raw zone with its declared schema, columns in schema order.

    With ``days``, only those day folders are listed and read: the zone's top
    folder is listed once and the matching partition paths are passed to the
    reader, so a merge touching a few days never lists the whole history.
    """
    reader = spark.read.schema(schema)
    if days is None:
        return reader.parquet(path).select(*schema.fieldNames())
    present = set(list_subdirs(spark, path))
    folders = [f"{path.rstrip('/')}/{PARTITION_COL}={d}" for d in days
               if f"{PARTITION_COL}={d}" in present]
    if not folders:
        return spark.createDataFrame([], schema)
    return reader.option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def touched_days(batch: DataFrame) -> list[int]:
    """The distinct fetched days present in a batch."""
    return sorted(r[0] for r in batch.select(PARTITION_COL).distinct().collect()
                  if r[0] is not None)


def zone_days(spark: SparkSession, path: str) -> list[int]:
    """The day partitions present in a zone (one listing of its top folder)."""
    prefix = f"{PARTITION_COL}="
    return sorted(int(name[len(prefix):]) for name in list_subdirs(spark, path)
                  if name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit())


def _write(rows: DataFrame, path: str, metrics: tuple[Observation, list[Column]] | None) -> None:
    if metrics:
        rows = rows.observe(metrics[0], *metrics[1])
    (rows.hint("rebalance", PARTITION_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL)
        .parquet(path))


def land(spark: SparkSession, batch: DataFrame, path: str, schema: StructType,
         metrics: tuple[Observation, list[Column]] | None = None) -> list[int]:
    """Merge a batch of landed rows into the zone at ``path``; return the days rewritten.

    ``metrics`` are aggregates over all rows of these days, filled into the observation as they are written. Without days, it
    stays unfilled.

    Into a new zone the batch is written in one pass and the days are read
    from the folders written.  Into an existing zone the batch's days are
    collected first, to read back exactly those stored partitions.
    """
    batch = batch.select(*schema.fieldNames())
    if not exists(spark, path):
        _write(current_landings(batch), path, metrics)
        return zone_days(spark, path)
    days = touched_days(batch)
    if not days:
        return []
    stored = read_zone(spark, path, schema, days)
    _write(current_landings(stored.unionByName(batch)), path, metrics)
    return days


def register(spark: SparkSession, table: str, path: str, schema: StructType, days: list[int]) -> None:
    """Expose the zone as an unmanaged catalog table partitioned by day.

    Once the table stands over the zone, only ``days``, those landed since, are added, and no folder is listed.
    """
    new = offer_folder(spark, table, path, schema, PARTITION_COL)
    add_partitions(spark, table, PARTITION_COL, zone_days(spark, path) if new else days)


def read_registered(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A registered zone, columns in schema order."""
    return spark.table(table).select(*schema.fieldNames())
