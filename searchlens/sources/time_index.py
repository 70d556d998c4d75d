"""An index of a table's files by the times they hold, so that a load by period opens few of them.

Parquet's own statistics let Spark skip the row groups of a file, but every scan still plans and opens
all files. The index keeps each file's lowest and highest time. It is a small table of its own: a run adds only the files
that arrived since the last one, each of which is read once, in one column.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.functions.dates import wall_clock
from searchlens.sources.fs import exists, is_folder

INDEX = "file string, lowest timestamp_ntz, highest timestamp_ntz"


class TimeIndexedTable:
    """A Parquet table whose files are indexed by ``column``, a timestamp without zone.

    ``index_dir`` belongs to the index. Files are known by their path: one rewritten under its old name isn't read again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str, index_dir: str):
        self.spark, self.path, self.schema, self.column, self.index_dir = spark, path, schema, column, index_dir
        self._add_new_files()

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if is_folder(self.spark, self.path):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(unquote, files))

    def index(self) -> DataFrame:
        """``(file, lowest, highest)``; files without any time aren't listed."""
        if not exists(self.spark, self.index_dir):
            return self.spark.createDataFrame([], INDEX)
        return self.spark.read.schema(INDEX).parquet(self.index_dir).dropDuplicates(["file"]).filter("lowest is not null")

    def _add_new_files(self) -> None:
        known = exists(self.spark, self.index_dir)
        present = self.spark.read.schema(self.schema).parquet(self.path).inputFiles()
        files = self.spark.createDataFrame([(file,) for file in present], "file string")
        if known:
            files = files.join(self.spark.read.schema(INDEX).parquet(self.index_dir), "file", "left_anti")
        new = [row.file for row in files.collect()]
        if new:
            times = self._read(new).groupBy(F.input_file_name().alias("file")).agg(F.min(self.column).alias("lowest"), F.max(self.column).alias("highest"))
            times.coalesce(1).write.mode("append").parquet(self.index_dir)

    def between(self, after: dt.datetime, until: dt.datetime) -> DataFrame:
        """Rows with after < time <= until, from the files that can hold any."""
        low, high = wall_clock(after), wall_clock(until)
        files = self.index().filter((F.col("highest") > low) & (F.col("lowest") <= high)).select("file").collect()
        time = F.col(self.column)
        return self._read([row.file for row in files]).filter((time > low) & (time <= high))

    def latest(self, after: dt.datetime, before: dt.datetime) -> dt.datetime | None:
        """The last time between two others, both excluded; only files that reach beyond ``before`` are opened."""
        low, high = wall_clock(after), wall_clock(before)
        within = self.index().filter((F.col("highest") > low) & (F.col("lowest") < high))
        known = within.filter(F.col("highest") < high).agg(F.max("highest")).first()[0]
        across = [row.file for row in within.filter(F.col("highest") >= high).collect()]
        time = F.col(self.column)
        found = self._read(across).filter((time > low) & (time < high)).agg(F.max(time)).first()[0] if across else None
        return max(filter(None, (known, found)), default=None)
