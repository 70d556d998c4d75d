"""From raw documents to training tokens: select, identify, de-duplicate, mix, encode.

Every stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.language_id import UNKNOWN, identify_language, is_held_out, train
from searchlens.llm.piece_lattice import encode_documents, model_file
from searchlens.llm.quality_classifier import resample
from searchlens.llm.simhash import one_per_group
from searchlens.llm.source_mix import mix_sources
from searchlens.session import run_dir


# Of the share of documents labelled other than good, the part that the quality stage keeps as well. Short texts have weights
# near 0, where good and other documents meet: without it a quarter or more of the good ones under 20 words go.
SPARED = 0.2
# The least score of a text in a learned language. One word scores 0.2 or more; other scripts and random letters stay below 0.15.
MIN_SCORE = 0.15


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that resampling towards good text draws: the labelled share of good ones, and SPARED of the rest."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    keep_share = good + SPARED * (1 - good) if good else None
    return resample(docs, labels, keep_share).filter("kept").select(docs.columns)


def select_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents in a learned language: texts without letters, in other scripts or of random letters go."""
    model = train(docs.filter(~is_held_out(F.col("doc_id"))))
    return identify_language(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near-duplicates."""
    return one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_documents(docs, model_file())


STAGES = [
    ("quality classifier", select_quality),
    ("language identification", select_language),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to a new shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
