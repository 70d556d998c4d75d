"""Vector codes: each part of a vector becomes the index of its nearest codebook entry.

Lloyd's rounds work on cover trees. Every task builds trees of the parts it holds, once. A node covers
nearby parts. If the triangle inequality leaves one nearest entry for all that a node covers, the node is assigned
whole, with its sum taken from cumulative sums; only the parts of the lowest nodes that stay ambiguous are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.vectors import commonest_length, is_complete, matrix
from searchlens.session import checkpointed

# An entry x counts as floor(SCALE * x).
SCALE = 256
# Squared distances of greater entries may exceed 64 bits.
LIMIT = float(1 << 20)
# Vectors whose parts share their trees, and parts that a node keeps without children.
TREE_ROWS = 8192
LEAF = 16
# Columns of a tree's nodes: the part at the centre, the range of places covered, the first child and the
# number of children, and the squared distance of the furthest part covered.
CENTRE, FIRST, END, CHILD, CHILDREN, REACH = range(6)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, nodes)`` of a cover tree of integer points: a node covers ``points[order[first:end]]``.

    Centres of a node's children lie more than half its reach apart, and no child reaches further than that.
    """
    order, nodes, at = np.arange(len(points)), [[0, 0, len(points), 0, 0, 0]], 0
    while at < len(nodes):
        node = nodes[at]
        left = order[node[FIRST]:node[END]].copy()
        node[REACH] = int(((points[left] - points[node[CENTRE]]) ** 2).sum(axis=1).max())
        if len(left) > LEAF and node[REACH]:
            node[CHILD], start = len(nodes), node[FIRST]
            while len(left):
                near = 4 * ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= node[REACH]
                child = left[near]
                order[start:start + len(child)] = child
                nodes.append([int(child[0]), start, start + len(child), 0, 0, 0])
                left, start = left[~near], start + len(child)
            node[CHILDREN] = len(nodes) - node[CHILD]
        at += 1
    return order, np.array(nodes, np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def nearest_entries(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(whole, single)``: nodes assigned whole as rows of (entry, first place, end), and the entry of every other place, else -1.

    Of entries equally near, that with the lower index counts.
    """
    whole, single, level = [np.zeros((0, 3), np.int64)], np.full(len(points), -1), np.array([0])
    while len(level):
        here = nodes[level]
        distances = np.sqrt(_squares(points[here[:, CENTRE]], entries))
        reach = np.sqrt(here[:, REACH])
        # For a part that a node covers, an entry can be nearest only if it is at most two reaches further from the centre.
        rivals = (distances * (1 - 1e-12) <= (distances.min(axis=1) + 2 * reach)[:, None]).sum(axis=1)
        sure = (rivals == 1) | (reach == 0)
        whole.append(np.column_stack([distances.argmin(axis=1), here[:, FIRST], here[:, END]])[sure])
        leaves, parents = (here[~sure & (here[:, CHILDREN] == 0)], here[~sure & (here[:, CHILDREN] > 0)])
        places = _ranges(leaves[:, FIRST], leaves[:, END] - leaves[:, FIRST])
        single[places] = _squares(points[order[places]], entries).argmin(axis=1)
        level = _ranges(parents[:, CHILD], parents[:, CHILDREN])
    return np.concatenate(whole), single


class _Trees:
    """The trees of one row that `plant_trees` made: one for each part position."""

    SCHEMA = "points array<long>, orders array<int>, nodes array<long>, sizes array<int>"

    def __init__(self, row: dict, parts: int):
        self.orders = row["orders"].reshape(parts, -1)
        self.points = row["points"].reshape(parts, self.orders.shape[1], -1)
        self.nodes = np.split(row["nodes"].reshape(-1, 6), np.cumsum(row["sizes"])[:-1])

    def sums(self, codebooks: np.ndarray) -> np.ndarray:
        """Sum of the points assigned to each entry, with their number behind it, by part."""
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for part, (points, order, nodes, entries) in enumerate(zip(self.points, self.orders, self.nodes, codebooks)):
            whole, single = nearest_entries(points, order, nodes, entries)
            counted = np.column_stack([points[order], np.ones(len(order), np.int64)])
            until = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), counted.cumsum(axis=0)])
            np.add.at(total[part], whole[:, 0], until[whole[:, 2]] - until[whole[:, 1]])
            np.add.at(total[part], single[single >= 0], counted[single >= 0])
        return total

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of every vector's parts, and the vector's squared distances to them, summed."""
        codes = np.zeros((self.orders.shape[1], len(self.orders)), np.int64)
        errors = np.zeros(len(codes), np.int64)
        for part, (points, order, nodes, entries) in enumerate(zip(self.points, self.orders, self.nodes, codebooks)):
            whole, single = nearest_entries(points, order, nodes, entries)
            lengths = whole[:, 2] - whole[:, 1]
            single[_ranges(whole[:, 1], lengths)] = np.repeat(whole[:, 0], lengths)
            codes[order, part] = single
            errors[order] += ((points[order] - entries[single]) ** 2).sum(axis=1)
        return codes, errors


def _parts_of(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Integer vectors cut into equal parts, part by part; zeros fill up a length that can't be divided."""
    whole = np.floor(SCALE * vectors).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1).swapaxes(0, 1)


def _rows_of(batch: pa.RecordBatch, names: list[str]) -> Iterator[dict]:
    columns = [batch.column(name) for name in names]
    for i in range(len(batch)):
        yield {name: np.asarray(column[i].values) for name, column in zip(names, columns)}


def plant_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Up to TREE_ROWS rows of ``vectors`` in one: their trees, and all columns but ``vec`` as lists."""
    kept = [field for field in vectors.schema.fields if field.name != "vec"]

    def planted(rows: pa.Table) -> pa.RecordBatch:
        points = _parts_of(matrix(rows.column("vec")), parts)
        trees = [build_tree(part) for part in points]
        lists = [rows.column(field.name).combine_chunks() for field in kept]
        lists += [pa.array(values) for values in (points.ravel(), np.concatenate([order for order, _ in trees]).astype(np.int32),
                                                  np.concatenate([nodes for _, nodes in trees]).ravel(),
                                                  np.array([len(nodes) for _, nodes in trees], np.int32))]
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists],
                               [*(field.name for field in kept), "points", "orders", "nodes", "sizes"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held, count = [*held, batch], count + len(batch)
            if count >= TREE_ROWS:
                rows = pa.Table.from_batches(held)
                whole = count - count % TREE_ROWS
                yield from (planted(rows.slice(i, TREE_ROWS)) for i in range(0, whole, TREE_ROWS))
                held, count = rows.slice(whole).to_batches(), count - whole
        if count:
            yield planted(pa.Table.from_batches(held))

    lists = [T.StructField(field.name, T.ArrayType(field.dataType)) for field in kept]
    return vectors.mapInArrow(of_task, T.StructType([*lists, *T.StructType.fromDDL(_Trees.SCHEMA)]))


TREE_COLUMNS = ["points", "orders", "nodes", "sizes"]


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: each entry becomes the floor of the mean of its parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in _rows_of(batch, TREE_COLUMNS):
                total += _Trees(row, parts).sums(codebooks)
        part, entry = np.nonzero(total[:, :, -1])
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
                              ["part", "entry", "sums"])

    shares = trees.select(*TREE_COLUMNS).mapInArrow(of_task, "part int, entry int, sums array<long>")
    moved = codebooks.copy()
    for part, entry, *sums in shares.groupBy("part", "entry").agg(*(F.sum(F.get("sums", F.lit(i))) for i in range(width + 1))).collect():
        moved[part, entry] = [total // sums[-1] for total in sums[:-1]]
    return moved


def learn_codebooks(vectors: DataFrame, trees: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks by part, entry and position, from the ``entries`` vectors with the smallest ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vec").limit(entries).select("vec").collect()
    codebooks = _parts_of(np.array([row.vec for row in first], np.float64), parts)
    for _ in range(rounds):
        codebooks = _moved(trees, codebooks)
    return codebooks


def _coded(trees: DataFrame, codebooks: np.ndarray, label_type: T.DataType) -> DataFrame:
    """``(vec_id, label, code, error)`` of every vector."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_rows_of(batch, TREE_COLUMNS)):
                codes, errors = _Trees(row, len(codebooks)).codes(codebooks)
                digits, width = codes.astype(np.uint8).tobytes().hex(), 2 * len(codebooks)
                yield pa.record_batch([batch.column("vec_id")[i].values, batch.column("label")[i].values,
                                       pa.array([digits[at:at + width] for at in range(0, len(digits), width)], pa.string()), pa.array(errors)],
                                      ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(of_batches, T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", label_type),
                                                      T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for every vector.

    ``code`` holds two hexadecimal digits per part, so at most 256 ``entries`` are possible; ``error`` is the vector's squared
    distance to what its code stands for, and ``label_error`` the sum over all vectors with an equal label, NULLs together. The
    hash is that of the final codebooks' numbers by part, entry and position. Left out are vectors that are
    NULL or empty, hold a NULL or non-finite entry or one of a million or more, or don't have the commonest length.
    Repeated rows and NULL ids stay. Fewer vectors than ``entries`` make smaller codebooks, and an empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    vec = F.col(vector_col)
    kept = vectors.filter(is_complete(vec) & F.forall(vec, lambda x: F.abs(x) < LIMIT)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), vec.alias("vec"))
    length = commonest_length(kept, "vec")
    if length is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    kept = kept.filter(F.size("vec") == length)
    trees = checkpointed(plant_trees(kept, parts))
    codebooks = learn_codebooks(kept, trees, parts, entries, rounds)
    coded = checkpointed(_coded(trees, codebooks, kept.schema["label"].dataType))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` as 16 codes each, from codebooks of 64 entries after two rounds."""
    return compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
