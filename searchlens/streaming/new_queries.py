"""A feed of related queries that turn up in a market for the first time.

The stream's state holds one small row per query and market ever seen, so no batch looks at stored history.
Each batch writes what it announces to a folder of its own: replayed after a stop, it writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.text import normalize_text
from searchlens.schemas import RELATED_QUERIES
from searchlens.sources.fs import is_committed, list_subdirs
from searchlens.streaming.landing import landing_stream

FEED = "geo string, query_norm string, first_loaded_at timestamp_ntz, search_term string"


def start_new_query_feed(spark: SparkSession, source_dir: str, feed_dir: str, checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Announce every query once, with the term of its earliest landing (of several the smallest).

    Files have to arrive in the order of their landing times, those with equal times together. Case and extra spaces
    don't make a query new.
    """
    stream = landing_stream(spark, source_dir, RELATED_QUERIES, max_files_per_trigger=max_files_per_trigger)
    # The current time is the same for all rows of a batch, and kept with its progress for a replay.
    seen = stream.withColumn("batch", F.current_timestamp()).groupBy("geo", normalize_text("query").alias("query_norm")).agg(
        F.min(F.struct("loaded_at", "search_term")).alias("first"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))

    def announce(batch: DataFrame, number: int) -> None:
        new = batch.filter(F.col("first_batch") == F.col("last_batch"))
        new.select("geo", "query_norm", F.col("first.loaded_at").alias("first_loaded_at"), "first.search_term").write.mode("overwrite").parquet(
            f"{feed_dir}/batch={number}")

    writer = seen.writeStream.outputMode("update").foreachBatch(announce).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_new_query_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Everything announced so far."""
    batches = [f"{feed_dir}/{name}" for name in list_subdirs(spark, feed_dir) if is_committed(spark, f"{feed_dir}/{name}")]
    return spark.read.schema(FEED).parquet(*batches) if batches else spark.createDataFrame([], FEED)


# Reference SQL (DuckDB): the whole feed from the landed table.
NEW_QUERY_FEED_SQL = """
SELECT geo, query_norm, first_loaded_at, min(search_term) AS search_term FROM (
  SELECT geo, lower(regexp_replace(regexp_replace(query, '[\\s\\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')) AS query_norm, search_term, loaded_at,
         min(loaded_at) OVER (PARTITION BY geo, query_norm) AS first_loaded_at FROM related_queries)
WHERE loaded_at = first_loaded_at GROUP BY geo, query_norm, first_loaded_at
"""
