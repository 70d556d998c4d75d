"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes becomes a few summed rows in a folder named for the batch. Totals
are the sum over all committed batches, so deletes and revisions need no recount.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.token_encoder import encoder, tokenizer_file
from searchlens.session import run_dir
from searchlens.sources.fs import is_committed, list_subdirs

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, tokenizer_json: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, tokens)`` for every row. NULL and empty texts have 0 tokens."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        for batch in batches:
            counts = np.array([len(encode(text.as_py())) // 4 for text in batch.column(3)], np.int64)
            yield pa.record_batch([*batch.columns[:3], pa.array(counts)], ["doc_id", "source", "lang", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(
        counted, "doc_id long, source string, lang string, tokens long").withColumn("tokenizer", F.lit(tokenizer))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents counted anew, whose source or language may have changed as well."""
    return deleted(before).union(inserted(after))


def commit_batch(changes: DataFrame, ledger_dir: str, batch: str) -> bool:
    """Add a batch of changes to the ledger. False if that batch is already in.

    A stopped write leaves no committed folder and can be repeated; so can the whole call.
    """
    path = f"{ledger_dir}/batch={batch}"
    if is_committed(changes.sparkSession, path):
        return False
    changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter(
        "documents <> 0 or tokens <> 0").write.mode("overwrite").parquet(path)
    return True


def token_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches.

    NULL sources and languages are groups of their own; groups without documents are left
    out; an empty ledger has no rows.
    """
    batches = [f"{ledger_dir}/{name}" for name in list_subdirs(spark, ledger_dir) if is_committed(spark, f"{ledger_dir}/{name}")]
    rows = spark.read.schema(TOTALS).parquet(*batches) if batches else spark.createDataFrame([], TOTALS)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0")


def document_token_totals(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k") -> DataFrame:
    """Count all ``documents`` into a new ledger and return its totals."""
    ledger = run_dir(spark, "token-counts")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    commit_batch(inserted(count_tokens(docs, tokenizer, tokenizer_file(f"{tokenizer}.json"))), ledger, "first-load")
    return token_totals(spark, ledger)
