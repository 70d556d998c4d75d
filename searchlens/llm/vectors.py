"""Vectors stored as arrays: which of them can be computed with, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vec: Column) -> Column:
    """True for vectors with at least one entry and without NULL or non-finite ones, else false."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vec) > 0), F.lit(False))


def commonest_length(vectors: DataFrame, vector_col: str) -> int | None:
    """The length that most vectors have, of several the greatest; None for an empty table."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).agg(F.count("*").alias("rows"))
    found = lengths.agg(F.max_by("length", F.struct("rows", "length"))).first()[0]
    return found


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)
