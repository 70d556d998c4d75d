"""Core tables: published together, in versions that appear all at once.

    <store>/data/<publish>/<table>/[date_month=<d>/]   rows of one publish, never changed afterwards
    <store>/versions/<number>.json                     the folders that make up every table

A publish first writes its rows to new folders.  It commits by creating the next version file, which
names the folder in force of every table and month; months that it didn't rebuild keep theirs.  Readers take the newest
version.  A publish that stops anywhere, between two tables too, therefore leaves readers on the old ones, and readers of
an older version are never disturbed.  Nothing is deleted: old versions stay readable until someone clears them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.session import run_concurrently
from searchlens.sources.fs import create_file, list_names, list_subdirs, read_file

MONTH_COL = "date_month"
# Stands for the month of tables that aren't partitioned.
WHOLE = ""


@dataclass(frozen=True)
class Version:
    """The folders that each table consists of, by month, and notes that were committed with them."""

    number: int = 0
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


def _version_file(store: str, number: int) -> str:
    return f"{store}/versions/{number:012d}.json"


def versions(spark: SparkSession, store: str) -> list[int]:
    """The numbers of all committed versions, oldest first."""
    return sorted(int(name[:-5]) for name in list_names(spark, f"{store}/versions") if name.endswith(".json") and name[:-5].isdigit())


def read_version(spark: SparkSession, store: str, number: int | None = None) -> Version:
    """One version of a store, by default the newest; an empty one if nothing was published yet."""
    number = number or max(versions(spark, store), default=0)
    return Version(**json.loads(read_file(spark, _version_file(store, number)))) if number else Version()


def _write(table: DataFrame, folder: str, monthly: bool) -> dict[str, str]:
    """Write one table to a new folder; return the folder of each month."""
    if not monthly:
        table.hint("rebalance").write.parquet(folder)
        return {WHOLE: folder}
    # Rebalance groups rows by month without a single task per month:
    # AQE splits large months and merges small ones into few files.
    table.withColumn(MONTH_COL, F.trunc("date", "month")).hint("rebalance", MONTH_COL).write.partitionBy(MONTH_COL).parquet(folder)
    return {name.split("=", 1)[1]: f"{folder}/{name}" for name in list_subdirs(spark=table.sparkSession, path=folder) if "=" in name}


def publish_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame], months: Iterable[dt.date] | None = None,
                   whole: Collection[str] = (), notes: dict[str, str] | None = None) -> Version:
    """Publish ``tables`` as the next version of the store.

    With ``months`` the frames hold these months whole, and other months stay; a month without rows ends up
    empty.  Without it, each table is replaced.  Tables named in ``whole`` aren't partitioned.  ``notes`` are added to those
    of earlier versions.
    """
    folder = f"{store}/data/{uuid.uuid4().hex[:12]}"
    written = dict(run_concurrently(lambda name: (name, _write(tables[name], f"{folder}/{name}", name not in whole)), list(tables)))
    rebuilt = None if months is None else {month.isoformat() for month in months}
    while True:
        # Another publish may commit first: then this one goes on top of it.
        last = read_version(spark, store)
        folders = dict(last.folders)
        for name, found in written.items():
            kept = {} if rebuilt is None or name in whole else {m: f for m, f in folders.get(name, {}).items() if m not in rebuilt}
            folders[name] = kept | found
        version = Version(last.number + 1, folders, last.notes | (notes or {}))
        if create_file(spark, _version_file(store, version.number), json.dumps(vars(version))):
            return version


def read_core_table(spark: SparkSession, store: str, name: str, schema: StructType, days: tuple[dt.date, dt.date] | None = None,
                    version: Version | None = None) -> DataFrame:
    """A table of the newest version, or of the one given, with its declared columns; empty if it was never published.

    With ``days``, the first and last of a range, only months of that range are opened.
    """
    folders = (version or read_version(spark, store)).folders.get(name, {})
    if days:
        first, last = days
        folders = {month: folder for month, folder in folders.items()
                   if month == WHOLE or first.replace(day=1).isoformat() <= month <= last.isoformat()}
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders.values())
    return rows.filter(F.col("date").between(*map(F.lit, days))) if days else rows
