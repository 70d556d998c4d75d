"""Whitening of embeddings: leading principal components, scaled to unit variance.

Entries become integers first, so that means and deviations are exact at any number of rows. Spark sums
the covariance from the tasks' shares; the eigenpairs of that one small matrix come from `spectrum`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.spectrum import leading_eigenpairs
from searchlens.llm.vectors import commonest_length, is_complete, matrix

# An entry c counts as floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
# Entries from here on have no exact integer in double precision.
LIMIT = float(2**53 // SCALE)
# A component whose share of the variance is smaller can't be told from rounding.
LEAST_SHARE = 1e-13


@dataclass
class Whitening:
    """Means and leading components of integer vectors; ``components`` are unit vectors as rows."""

    rows: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centre(self) -> np.ndarray:
        """The integers nearest to the means."""
        return np.array([round(s / self.rows) for s in self.sums], np.float64)

    def rest(self) -> np.ndarray:
        """What the means have beyond ``centre``."""
        return np.array([(s - self.rows * round(s / self.rows)) / self.rows for s in self.sums])


def _integers(column: pa.Array) -> np.ndarray:
    """Entries as whole numbers in double precision."""
    return np.floor(SCALE * matrix(column)) + OFFSET


def _total(shares: DataFrame) -> np.ndarray:
    """The sum of the tasks' ``(row, entries)`` matrices; its size is that of one matrix."""
    sums = shares.select("row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("sum"))
    found = sums.toPandas()
    if found.empty:
        return np.zeros((0, 0))
    total = np.zeros((found["row"].max() + 1, found["column"].max() + 1), found["sum"].dtype)
    total[found["row"], found["column"]] = found["sum"]
    return total


def _product_sums(vectors: DataFrame, centre: np.ndarray, convert=matrix) -> np.ndarray:
    """Sum over all rows of (x - centre) times its transpose."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                away = convert(batch.column("vec")) - centre
                total += away.T @ away
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "entries"])

    return _total(vectors.select("vec").mapInArrow(of_task, "row int, entries array<double>"))


def complete_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that whitening takes."""
    small = F.forall(vector_col, lambda x: F.abs(x) < LIMIT)
    kept = vectors.filter(is_complete(F.col(vector_col)) & small)
    return kept.filter(F.size(vector_col) == F.lit(commonest_length(kept, vector_col)))


def fit_whitening(vectors: DataFrame, components: int, vector_col: str = "embedding") -> Whitening | None:
    """Learn from all rows of ``vectors`` (see `complete_vectors`); None for an empty table."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, 0
        for batch in batches:
            if len(batch):
                rows, total = rows + len(batch), total + _integers(batch.column("vec")).astype(np.int64).sum(axis=0)
        if rows:
            yield pa.record_batch([pa.array([0], pa.int32()), pa.array([[rows, *total.tolist()]], pa.list_(pa.int64()))], ["row", "entries"])

    vectors = vectors.select(F.col(vector_col).alias("vec"))
    found = _total(vectors.mapInArrow(of_task, "row int, entries array<long>"))
    if not found.size:
        return None
    rows, *sums = map(int, found[0])
    learned = Whitening(rows, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    # Whole numbers away from whole centres: these sums are exact, and what the means have beyond them is small.
    covariance = _product_sums(vectors, learned.centre(), _integers) / rows - np.outer(learned.rest(), learned.rest())
    variances, directions = leading_eigenpairs(covariance, components)
    learned.total_variance = float(np.trace(covariance))
    told_apart = variances > LEAST_SHARE * learned.total_variance
    learned.variances, learned.components = variances[told_apart], directions[told_apart]
    return learned


def apply_whitening(vectors: DataFrame, learned: Whitening, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, one entry a component, and ``deviation``, the exact sum of (rows * x - sums) squared.

    The deviation is NULL where it exceeds 64 bits.
    """
    centre, rest, rows = learned.centre(), learned.rest(), learned.rows
    beyond = np.array([s - rows * round(s / rows) for s in learned.sums], np.int64)
    scaled = learned.components.T / np.sqrt(learned.variances)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _integers(batch.column(vector_col)) - centre
            about = ((rows * away - beyond) ** 2).sum(axis=1)
            exact = ((rows * away.astype(np.int64) - beyond) ** 2).sum(axis=1)
            whitened = (away - rest) @ scaled
            yield pa.record_batch([*batch.columns, pa.array(list(whitened), pa.list_(pa.float64())), pa.array(exact, mask=about > 2.0**63 * (1 - 1e-9))],
                                  [*batch.schema.names, "whitened", "deviation"])

    vectors = vectors.drop("whitened", "deviation")
    return vectors.mapInArrow(of_batches, T.StructType([
        *vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity, over all rows."""
    # A leading 1 gives the number of rows and the sums along with the products; the means are all but 0.
    vectors = whitened.select(F.concat(F.array(F.lit(1.0)), "whitened").alias("vec"))
    moments = _product_sums(vectors, np.zeros(components + 1))
    means = moments[0] / moments[0, 0]
    return float(np.abs(moments / moments[0, 0] - np.outer(means, means) - np.diag([0.0, *[1.0] * components])).max())


def whitened_components(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: one row per vector and component.

    Components are numbered from 1 by falling variance; ``explained`` is a component's share of it. Left out are vectors
    that are NULL or empty, hold a NULL or non-finite entry or one of 8.7e12 or more, or don't have the
    commonest length. Components without variance are left out too, so a table of equal vectors gives no rows, as an
    empty one does. Repeated rows and NULL ids stay, and count.
    """
    spark = vectors.sparkSession
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    kept = complete_vectors(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding")))
    learned = fit_whitening(kept, components)
    if learned is None or not len(learned.variances):
        return spark.createDataFrame([], result)
    whitened = apply_whitening(kept, learned)
    shares = F.array(*(F.lit(float(v / learned.total_variance)) for v in learned.variances))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learned.rows).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(whitened, len(learned.variances))).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading components of all ``embeddings``, whitened."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
