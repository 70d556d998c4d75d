"""Quality selection by importance resampling.

A document's weight is how much likelier its n-grams are in good text than in the
whole corpus. The best documents are drawn without replacement by adding Gumbel
noise to the log weights and keeping the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.columns import free_name
from searchlens.llm.text_arrays import hashed_tokens, mixed, text_groups

BUCKETS = 10_000
# Longest and smallest share of labelled rows that the fit takes.
MAX_LABELLED = 20_000
SMOOTHING = 1.0
RADIX_BITS = 16


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For groups of texts: first index, number of texts, and text and bucket of each uni- and bigram."""
    for first, data, offsets in text_groups(texts):
        text, hashes, _ = hashed_tokens(data, offsets)
        same = text[1:] == text[:-1]
        pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[same]
        grams = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
        yield first, len(offsets) - 1, np.concatenate([text, text[1:][same]]), grams.astype(np.int64)


def fit_log_ratio(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Log ratio of n-gram probabilities, good text to all text, and the share of good labelled rows.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (1 is good, NULL unknown).
    All documents count for the raw model; those among at most MAX_LABELLED labelled rows,
    chosen by hash, with quality 1 count for the target model.
    """
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("int"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("place"))
    # Twice the rows needed, by hash, so that the tasks don't each send as many as all need together.
    share = 2 * MAX_LABELLED / max(known.count(), 1)
    chosen = known.filter(F.col("place") < share * (1 << 30)).orderBy("place", "doc_id", "quality").limit(MAX_LABELLED).toPandas()
    good = np.unique(chosen.loc[chosen["quality"] == 1, "doc_id"].to_numpy(np.int64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            is_good = np.isin(batch.column(0).to_numpy(zero_copy_only=False), good)
            for first, size, text, grams in _ngram_buckets(batch.column(1)):
                raw += np.bincount(grams, minlength=BUCKETS)
                target += np.bincount(grams[is_good[first:first + size][text]], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "bucket long, raw long, target long")
    table = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    model = np.zeros((2, BUCKETS))
    model[:, table["bucket"]] = table[["target", "raw"]].to_numpy().T
    if not model[0].sum():
        return np.zeros(BUCKETS), 1.0
    model = (model + SMOOTHING) / (model.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    return np.log(model[0] / model[1]), float((chosen["quality"] == 1).mean())


def with_keys(docs: DataFrame, log_ratio: np.ndarray, seed: int) -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw_key``, whose order is that of log weight plus Gumbel noise."""
    noise = free_name(docs, "noise")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            for first, size, text, grams in _ngram_buckets(batch.column("text")):
                weight[first:first + size] = np.bincount(text, log_ratio[grams], minlength=size)
            uniform = (batch.column(noise).to_numpy(zero_copy_only=False) + 0.5) / (1 << 52)
            key = (weight - np.log(-np.log(uniform))).view(np.int64)
            key = np.where(key < 0, key ^ np.int64(0x7FFFFFFFFFFFFFFF), key)
            names = [name for name in batch.schema.names if name != noise]
            yield pa.record_batch([*(batch.column(name) for name in names), pa.array(weight), pa.array(key)],
                                  [*names, "log_weight", "draw_key"])

    docs = docs.drop("log_weight", "draw_key")
    schema = T.StructType(list(docs.schema.fields)).add("log_weight", "double").add("draw_key", "long")
    return docs.withColumn(noise, F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12)).mapInArrow(weighed, schema)


def kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest ``draw_key``, by counting keys 16 bits at a time; no sort."""
    prefix, shift = None, 64
    while shift:
        inside = keys if prefix is None else keys.filter(F.shiftright("draw_key", shift) == prefix)
        shift -= RADIX_BITS
        counts = inside.groupBy(F.shiftright("draw_key", shift).alias("bucket")).count().toPandas().sort_values(
            "bucket", ascending=False)
        upto = counts["count"].cumsum()
        at = int((upto >= k).to_numpy().argmax())
        k -= int(upto.iloc[at] - counts["count"].iloc[at])
        prefix = int(counts["bucket"].iloc[at])
    return prefix


def resample(docs: DataFrame, labels: DataFrame, keep_share: float | None = None, seed: int = 23) -> DataFrame:
    """``docs`` (with ``doc_id, text``) plus ``log_weight, draw_key`` and ``kept``.

    Keeps ``keep_share`` of the documents, by default the share of good rows among the
    labelled ones. NULL and empty texts have log weight 0. Rows with equal ids and texts
    share a draw and stay or go together. Without labels of quality 1, or
    without rows, everything is kept. Columns that bear the three names are replaced.
    """
    log_ratio, share = fit_log_ratio(docs, labels)
    keyed = with_keys(docs.drop("kept"), log_ratio, seed)
    rows = docs.count()
    wanted = min(rows, round(rows * (share if keep_share is None else keep_share)))
    if wanted == rows:
        return keyed.withColumn("kept", F.lit(True))
    if not wanted:
        return keyed.withColumn("kept", F.lit(False))
    keys = with_keys(docs.select("doc_id", "text"), log_ratio, seed).select("draw_key").persist()
    try:
        return keyed.withColumn("kept", F.col("draw_key") >= kth_largest(keys, wanted))
    finally:
        keys.unpersist()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log weight and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return resample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).select("doc_id", "log_weight", "kept")
