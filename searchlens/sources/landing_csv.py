"""Landing files as the fetcher writes them: ';'-separated CSV with a header.

File names are ``{yyyyMMdd}{GEO}_..._{kind suffix}``; text fields may hold ';'
and '"' (quoted, with doubled quotes), so the reader declares ``escape='"'``:
with Spark's default escape such a row would silently shift its columns.
Malformed rows fail the read (``FAILFAST``).  The country code ``NA`` stays a
string because the schema is declared.  Landing times are written and read
with microseconds.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.functions.dates import wall_clock
from searchlens.schemas import LANDED_KINDS
from searchlens.sources.fs import exists

# Columns a landing file may leave out: they come from the file itself.
FILE_COLUMNS = ("source_file", "loaded_at")

CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
               # Landing times keep their microseconds; text keeps its outer spaces.
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
SUFFIX = {"trends": "_trends.csv", "related_queries": "_related_queries.csv",
          "related_topics": "_related_topics.csv"}

log = logging.getLogger(__name__)


def read_landing_csv(spark: SparkSession, folder: str, kind: str, day: int | None = None,
                     recursive: bool = True, pattern: str | None = None,
                     from_file: bool = False) -> DataFrame:
    """Read the landing files of one kind (optionally only those of one day).

    Files are picked by name: ``{day}*{kind suffix}``; ``pattern`` replaces
    that glob for folders laid out otherwise.  With ``from_file`` the files
    hold only the fetched columns, and ``source_file`` / ``loaded_at`` are the
    file's name and modification time (as UTC wall clock, millisecond
    precision).  A missing folder or no matching file logs a warning and gives
    an empty frame with the kind's schema.
    """
    _, schema, _ = LANDED_KINDS[kind]
    file_schema = (StructType([f for f in schema.fields if f.name not in FILE_COLUMNS])
                   if from_file else schema)
    pattern = pattern or f"{day if day is not None else ''}*{SUFFIX[kind]}"
    if not exists(spark, folder):
        log.warning("no landing folder %s", folder)
        return spark.createDataFrame([], schema)
    reader = (spark.read.schema(file_schema).options(**CSV_OPTIONS)
              .option("pathGlobFilter", pattern))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    rows = reader.csv(folder)
    if not from_file:
        return rows
    landed_at = F.timestamp_add("MICROSECOND",
                                F.unix_micros(F.col("_metadata.file_modification_time")),
                                wall_clock(dt.datetime(1970, 1, 1)))
    return rows.select(*[F.col(c) for c in file_schema.fieldNames()],
                       F.col("_metadata.file_name").alias("source_file"),
                       landed_at.alias("loaded_at")).select(*schema.fieldNames())


def write_landing_csv(df: DataFrame, folder: str) -> None:
    """Write rows as ';'-separated CSV with a header, quoting as the reader expects."""
    (df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
     .option("quoteAll", "false").csv(folder))
