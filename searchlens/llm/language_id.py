"""Language identification with string kernels.

Two texts are as alike as the share of byte n-grams (one to four bytes) that both
hold. Kernel ridge regression on a few landmark texts (Nystroem's approximation)
learns one score per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.columns import free_name
from searchlens.llm.text_arrays import BYTE_CLASS, LOWER, WORD, mixed, text_groups

UNKNOWN = "und"
MAX_ORDER = 4
FEATURES = 1 << 15
# Texts per matrix product: 64 rows of FEATURES bytes stay in cache.
ROWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """``weights[f, l]``: what n-gram bucket f adds to language l's score, before the length norm."""

    languages: list[str]
    weights: np.ndarray


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: which buckets of hashed n-grams it holds. Case and punctuation don't count."""
    letters = np.where(BYTE_CLASS[data] == WORD, LOWER[data], np.uint8(0x20)).astype(np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = np.zeros((len(offsets) - 1, FEATURES), np.uint8)
    codes = np.zeros(len(letters), np.uint64)
    for order in range(1, MAX_ORDER + 1):
        codes = codes[:len(letters) - order + 1] * np.uint64(257) + letters[order - 1:] + np.uint64(1)
        if not len(codes):
            break
        whole = text[:len(codes)] == text[order - 1:]
        found[text[:len(codes)][whole], (mixed(codes[whole]) % np.uint64(FEATURES)).astype(np.int64)] = 1
    return found


def presence_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """The presence rows of a batch, at most ROWS texts at a time."""
    for _, data, offsets in text_groups(texts):
        for start in range(0, len(offsets) - 1, ROWS):
            part = offsets[start:start + ROWS + 1]
            yield _presence(data[part[0]:part[-1]], part - part[0])


def _unit(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True, dtype=np.float32), 1))


def train(examples: DataFrame, per_language: int = 1000, landmarks: int = 400, ridge: float = 1e-2) -> LanguageModel:
    """Fit on ``examples(doc_id, text, lang)``, rows without a language or a letter left out.

    The fit takes about ``per_language`` rows of each language, chosen by the hash of
    their id, and as landmarks the first ``landmarks`` of them by the same hash. Only their
    packed n-gram rows come to the driver: 4 KB for each row. Without examples
    every text is later found unknown.
    """
    usable = examples.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    rank = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n))), F.col("lang"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(row).tobytes() for found in presence_rows(batch.column(2)) for row in found]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["rank", "lang", "found"])

    sample = usable.select(rank.alias("rank"), "lang", "text").filter(F.col("rank") < share).mapInArrow(
        packed, "rank double, lang string, found binary").toPandas().sort_values(["rank", "lang"])
    packed_rows = np.frombuffer(b"".join(sample["found"]), np.uint8).reshape(len(sample), -1)
    marks = _unit(np.unpackbits(packed_rows[:landmarks], axis=1))
    # Few rows at a time: unpacked, the whole sample would take hundreds of megabytes.
    kernel = np.concatenate([_unit(np.unpackbits(packed_rows[i:i + ROWS], axis=1)) @ marks.T
                             for i in range(0, len(packed_rows), ROWS)]).astype(np.float64)
    languages = sorted(counts)
    truth = (sample["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(np.float64)
    # Rows of a frequent language don't outweigh those of a rare one.
    weight = np.sqrt(len(truth) / (len(languages) * np.maximum(truth.sum(axis=0), 1)))[truth.argmax(axis=1)][:, None]
    inner = kernel[:landmarks]
    left = (kernel * weight).T @ (kernel * weight) + ridge * len(truth) / 100 * inner + 1e-6 * np.eye(len(inner))
    alpha = np.linalg.solve(left, (kernel * weight).T @ (truth * weight))
    return LanguageModel(languages, marks.T @ alpha.astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0. Ties go to the
    language first in order. Every row stays, repeated or not; columns that already
    bear the two names are replaced.
    """
    languages, weights, flag = [*model.languages, UNKNOWN], model.weights, free_name(docs, "has_letter")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for found in presence_rows(batch.column("text")):
                values = _unit(found) @ weights if len(languages) > 1 else np.full((len(found), 1), -1.0)
                best.append(values.argmax(axis=1))
                score.append(np.clip(values.max(axis=1), 0, 1))
            letters = batch.column(flag).to_numpy(zero_copy_only=False)
            known = letters & (len(languages) > 1)
            best, score = np.where(known, np.concatenate(best), len(languages) - 1), np.where(known, np.concatenate(score), 0.0)
            kept = [i for i, name in enumerate(batch.schema.names) if name != flag]
            yield pa.record_batch([*(batch.column(i) for i in kept), pa.array([languages[i] for i in best], pa.string()),
                                   pa.array(score.astype(np.float64))],
                                  [*(batch.schema.names[i] for i in kept), "lang_pred", "score"])

    out = docs.drop("lang_pred", "score")
    schema = T.StructType(list(out.schema.fields)).add("lang_pred", "string").add("score", "double")
    return out.withColumn(flag, has_letter(F.col("text"))).mapInArrow(scored, schema)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.filter(~is_held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
