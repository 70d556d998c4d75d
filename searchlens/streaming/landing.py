"""Continuous landing: new landing files are merged into the raw zone as they arrive.

A file stream (declared schema, no inference) feeds ``foreachBatch``, which
merges each micro-batch with `sources.raw_zone.land`.  The merge keeps, per
landing file, only its latest landing, and rewrites only the days a batch
touches, so it is idempotent: a micro-batch replayed after a failure, or files
split into batches in any way, leave the same zone.  Progress lives in the
stream's checkpoint folder; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from searchlens.sources import raw_zone


def landing_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """A stream of landed rows from the files arriving in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source_dir)


def start_landing(spark: SparkSession, source_dir: str, zone_path: str, checkpoint_dir: str,
                  schema: StructType, available_now: bool = True,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> StreamingQuery:
    """Start landing the files of ``source_dir`` into the zone at ``zone_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on the default trigger.
    """
    stream = landing_stream(spark, source_dir, schema, fmt, max_files_per_trigger, options)

    def merge(batch: DataFrame, _epoch: int) -> None:
        raw_zone.land(batch.sparkSession, batch, zone_path, schema)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
