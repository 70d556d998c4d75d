"""Near-duplicate embeddings: p-stable hashing finds candidates, exact cosines decide.

Unit vectors at cosine 0.95 lie 0.32 apart. A quantised random projection puts
two such vectors in one cell far more often than two unrelated ones. Several projections
make a table's bucket, and enough tables make a miss rarer than one in 10,000 pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.components import connected_components
from searchlens.session import checkpointed

MISS = 1e-4
CELLS = 8.0  # Cell width as a multiple of the distance at the threshold.
BUCKET_ROWS = 200  # Expected size of a bucket of unrelated vectors.
BLOCK_ROWS = 2048  # A larger bucket is compared block by block, each pair of blocks in a task of its own.


def collision(cells: float) -> float:
    """Chance that a projection with cells this many distances wide keeps two vectors together."""
    tail = 0.5 * math.erfc(cells / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * cells) * (1 - math.exp(-cells * cells / 2))


def table_sizes(rows: int, min_cosine: float) -> tuple[int, int, float]:
    """Projections per table, tables, and cell width for so many vectors."""
    distance = math.sqrt(2 - 2 * min_cosine)
    width = CELLS * distance
    near, far = collision(CELLS), collision(width / math.sqrt(2))
    projections = max(1, round(math.log(max(rows, 1) / BUCKET_ROWS) / -math.log(far)))
    tables = math.ceil(math.log(MISS) / math.log(1 - near ** projections))
    return projections, tables, width


def _usable(vectors: DataFrame) -> DataFrame:
    """``(id, vec)``; ``vec`` is NULL where a vector can't be compared."""
    vec = F.col("vec")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Entries keep their type, as single precision takes half the space; -0.0 becomes 0.0, so that equal vectors have equal bits.
    zero = F.lit(0).cast(vectors.schema["vec"].dataType.elementType)
    plain = F.transform(vec, lambda x: F.when(x == 0, zero).otherwise(x))
    return vectors.withColumn("vec", F.when(finite & F.exists(vec, lambda x: x != 0), plain))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each, from vectors of equal length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(classes: DataFrame, projections: int, tables: int, width: float, seed: int) -> DataFrame:
    """Add ``buckets``: the bucket of each table, a hash of 32 bits."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        mixer = np.random.default_rng(seed).integers(1, 1 << 62, projections) * 2 + 1
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            buckets = np.zeros((len(batch), tables), np.int64)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                if dims not in planes:
                    draw = np.random.default_rng([seed, int(dims)])
                    planes[dims] = draw.standard_normal((int(dims), tables * projections)), draw.random(tables * projections)
                directions, shifts = planes[dims]
                cells = np.floor(_matrix(batch.column("vec").take(pa.array(rows))) @ directions / width + shifts).astype(np.int64)
                buckets[rows] = (cells.reshape(len(rows), tables, projections) * mixer).sum(axis=2) * 31 + dims
            short = (buckets ^ buckets >> 32).astype(np.int32).ravel()
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), short)],
                [*batch.schema.names, "buckets"])

    return classes.mapInArrow(of_batches, T.StructType([*classes.schema.fields, T.StructField("buckets", T.ArrayType(T.IntegerType()))]))


def _linked(group: pa.Table, min_cosine: float) -> pa.Table:
    """Links inside one bucket, or between two of its blocks: per vector their number and one linked root.

    A pair counts only in the first table in which it meets, so tables add up.
    """
    table, left, right = (group.column(name)[0].as_py() for name in ("table", "left", "right"))
    vectors, node = _matrix(group.column("vec").combine_chunks()), group.column("node").to_numpy()
    copies, block = group.column("copies").to_numpy(), group.column("block").to_numpy()
    earlier = np.asarray(group.column("earlier").combine_chunks().flatten()).reshape(len(node), table)
    root = np.arange(len(node))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = np.zeros(len(node), np.int64)
    for start in range(0, len(node), 512):
        here = slice(start, start + 512)
        a, b = np.nonzero(vectors[here] @ vectors.T >= min_cosine)
        a += start
        fresh = (a < b) & ((left == right) | (block[a] != block[b]))
        a, b = a[fresh], b[fresh]
        for t in range(table):
            apart = earlier[a, t] != earlier[b, t]
            a, b = a[apart], b[apart]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        # Within a stretch of equal a, joining each b to a is enough.
        for i, j in zip(a.tolist(), b.tolist()):
            i, j = find(i), find(j)
            if i != j:
                root[max(i, j)] = min(i, j)
    found = np.flatnonzero(links)
    roots = np.array([find(i) for i in found.tolist()], np.int64)
    return pa.table({"node": node[found], "links": links[found], "root": node[roots] if len(roots) else node[:0]})


def embedding_near_duplicates(vectors: DataFrame, min_cosine: float = 0.95, seed: int = 29,
                              id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link if the cosine of their vectors, in double precision, is at least
    ``min_cosine``. ``component_id`` is the smallest id that links reach. NULL, empty
    or zero vectors and those with NULL or non-finite parts link with nothing, and vectors of different
    length never do. Equal vectors are compared once and count as links of each other. An
    empty table gives an empty result.
    """
    rows = _usable(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec")))
    classes = checkpointed(rows.filter("vec is not null").groupBy("vec").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")).withColumn("dims", F.size("vec")))
    projections, tables, width = table_sizes(classes.count(), min_cosine)
    hashed = checkpointed(_hashed(classes, projections, tables, width, seed))
    keyed = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    crowded = keyed.groupBy("table", "bucket").agg(F.count("*").alias("members")).filter("members > 1").withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK_ROWS).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    placed = keyed.join(crowded, ["table", "bucket"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("pair", F.explode(pairs)).select(
        "node", "copies", "vec", F.slice("buckets", 1, F.col("table")).alias("earlier"), "table", "bucket", "block", "pair.left", "pair.right")
    found = checkpointed(placed.groupBy("table", "bucket", "left", "right").applyInArrow(
        lambda group: _linked(group, min_cosine), "node long, links long, root long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("vec").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    return rows.join(known, F.col("vec") == F.col("of"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at cosine 0.95."""
    return embedding_near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
