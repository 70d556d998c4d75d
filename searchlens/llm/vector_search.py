"""Nearest neighbours by inner product: a block matrix join with quantised products.

Queries and candidates are dealt into blocks, and every pair of blocks is a tile that one task
multiplies. Vectors are rounded to 8-bit integers first. The rounding errors bound how far such a
product can be from the true one, so only pairs that may still be among the nearest are computed again from the original
vectors. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.vectors import is_complete, matrix
from searchlens.session import checkpointed

# Rows of a block, and entries if the vectors are long: a tile of 8-byte entries has to fit into a task.
QUERY_ROWS = 16384
CANDIDATE_ROWS = 8192
BLOCK_ENTRIES = 1 << 23
# Rows of a tile that are multiplied at a time, and pairs that are computed again at a time.
STRIP = 1024
PAIRS = 1 << 16
# Sums of so many products of 8-bit integers are exact in single precision.
EXACT_TERMS = 1024


class _Quantised:
    """Rows as 8-bit integers times a scale, with the length of what the rounding took away."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.maximum(np.abs(rows).max(axis=1) / 127, np.finfo(np.float64).tiny)
        codes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        self.codes = codes.astype(np.float32)
        self.error = np.linalg.norm(rows - codes * self.scale[:, None], axis=1)
        self.length = np.linalg.norm(rows, axis=1)

    def products(self, some: slice, other: _Quantised, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest values that the inner products can have."""
        a, b = self.codes[some], other.codes[others]
        exact = sum((a[:, i:i + EXACT_TERMS] @ b[:, i:i + EXACT_TERMS].T).astype(np.float64) for i in range(0, a.shape[1], EXACT_TERMS))
        about = exact * self.scale[some, None] * other.scale[others]
        # |q.c - q'.c'| <= |q'| |c - c'| + |q - q'| |c|; the small share covers the rounding of these sums.
        length, error = self.length[some, None], self.error[some, None]
        slack = (length + error) * other.error[others] + error * other.length[others] + 1e-12 * length * other.length[others]
        return about - slack, about + slack


def _best_of_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates of every query of a tile, by score and then by smaller id."""
    if not len(queries) or not len(candidates):
        return pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))})
    left, right = matrix(queries.column("vec")), matrix(candidates.column("vec"))
    ids = candidates.column("id").to_numpy()
    coarse_left, coarse_right = _Quantised(left), _Quantised(right)
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(left))]
    for first in range(0, len(left), STRIP):
        some = slice(first, min(first + STRIP, len(left)))
        # The score that a candidate has to reach.
        floor = np.full(some.stop - first, -np.inf)
        for start in range(0, len(right), STRIP):
            least, most = coarse_left.products(some, coarse_right, slice(start, start + STRIP))
            if start == 0 and least.shape[1] >= k:
                floor = np.partition(least, -k, axis=1)[:, -k]
            rows, columns = np.nonzero(~(most < floor[:, None]))
            for i in range(0, len(rows), PAIRS):
                of, to = rows[i:i + PAIRS] + first, columns[i:i + PAIRS] + start
                scores = (left[of] * right[to]).sum(axis=1)
                for query, score, number in zip(of.tolist(), scores.tolist(), ids[to].tolist()):
                    heap = heaps[query]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -number))
                    elif (score, -number) > heap[0]:
                        heapq.heapreplace(heap, (score, -number))
            full = [heap[0][0] if len(heap) == k else -np.inf for heap in heaps[some]]
            floor = np.maximum(floor, full)
    offsets = np.cumsum([0, *map(len, heaps)], dtype=np.int32)
    flat = [pair for heap in heaps for pair in heap]
    found = pa.StructArray.from_arrays([pa.array([s for s, _ in flat], pa.float64()), pa.array([-i for _, i in flat], pa.int64())], ["score", "id"])
    return pa.table({"query": queries.column("id"), "found": pa.ListArray.from_arrays(offsets, found)})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest inner product for every query row.

    ``is_query`` is a condition on the columns of ``vectors``. Candidates are all rows but those with the query's own id,
    or fewer than ``k`` if there are no more; equal scores go by smaller id. Rows without an id take no part, nor do
    vectors that are NULL, empty or zero or hold NULL or non-finite entries; vectors of different
    length are never compared. Repeated rows count once. An empty table gives an empty result.
    """
    vec = F.col(vector_col)
    rows = vectors.filter(is_complete(vec) & F.exists(vec, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), vec.alias("vec"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.max(F.size("vec")).alias("length")).first()
    of_queries, of_candidates = (max(1, -(-count // max(1, min(most, BLOCK_ENTRIES // (size.length or 1))))) for count, most in (
        (size.queries, QUERY_ROWS), (size.rows, CANDIDATE_ROWS)))

    # Equal vectors have equal scores: the k + 1 with the smallest ids are enough, one of which may be the query itself.
    copies = Window.partitionBy("vec").orderBy("id")
    candidates = rows.select("id", "vec").withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1).dropDuplicates(["vec", "id"])
    asked = checkpointed(rows.filter("asks").groupBy("vec").agg(F.min("id").alias("id")))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiles = ["length", "row", "column"]
    left = asked.select("id", "vec", F.size("vec").alias("length"), block(of_queries).alias("row"), every(of_candidates).alias("column"))
    right = candidates.select("id", "vec", F.size("vec").alias("length"), every(of_queries).alias("row"), block(of_candidates).alias("column"))
    found = left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInArrow(
        lambda queries, others: _best_of_tile(queries, others, k + 1), "query long, found array<struct<score: double, id: long>>")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.select("query", F.inline("found")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("found"))
    answers = rows.filter("asks").select(F.col("id").alias("query_id"), "vec").distinct().join(
        asked.withColumnRenamed("id", "query"), "vec").join(lists, "query")
    others = F.slice(F.filter("found", lambda near: near.id != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias("vec_id"), F.col("near.score").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
