"""Vector search, whitening and code compression against brute-force versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm.code_compression import build_tree, compress_vectors, nearest_entries
from searchlens.llm.spectrum import counter_above, leading_eigenpairs
from searchlens.llm.vector_search import nearest_vectors
from searchlens.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int, found string, place int"
NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, []), (9003, [1.0] * 7 + [None]), (9004, [1.0] * 7 + [NAN]), (9005, [INF] + [0.0] * 7)]


def table(spark, vectors: dict[int, list[float]], odd: bool = True):
    """The vectors with every third label NULL, columns whose names the operators use, and odd rows."""
    rows = [(i, v, None if i % 3 == 0 else i % 2, "x", 1) for i, v in vectors.items()]
    return spark.createDataFrame(rows + [(i, v, 0, None, None) for i, v in ODD if odd], SCHEMA)


def random_vectors(rows: int, length: int = 8, seed: int = 3) -> dict[int, list[float]]:
    draw = np.random.default_rng(seed).standard_normal((rows, length)).astype(np.float32)
    return {7 * i - 50: row.tolist() for i, row in enumerate(draw)}


def nearest_by_hand(vectors: dict[int, list[float]], k: int) -> set[tuple]:
    known = {i: np.array(v, np.float64) for i, v in vectors.items() if any(v)}
    found = set()
    for query in (i for i in known if i % 20 == 0):
        near = sorted((-round(float(known[query] @ v), 9), i) for i, v in known.items() if i != query)[:k]
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("blocks", [(16384, 8192, 1024), (7, 40, 16)])
def test_nearest_vectors(spark, monkeypatch, blocks):
    for name, value in zip(("QUERY_ROWS", "CANDIDATE_ROWS", "STRIP"), blocks):
        monkeypatch.setattr(f"searchlens.llm.vector_search.{name}", value)
    vectors = random_vectors(300)
    # Copies of one vector, more than are asked for, some of them queries; a zero vector takes no part.
    vectors |= {i: vectors[-50] for i in range(5000, 5100)} | {6000: [0.0] * 8, 6020: [2.0**-9] * 8}
    frame = table(spark, vectors)
    found = {(q, r, i, round(s, 9)) for q, r, i, s in nearest_vectors(frame.union(frame.limit(50)), F.col("vec_id") % 20 == 0, 5).collect()}
    assert found == nearest_by_hand(vectors, 5)


def test_nearest_vectors_of_few(spark):
    is_query = F.col("vec_id") % 20 == 0
    assert nearest_vectors(table(spark, {}), is_query).count() == 0
    assert nearest_vectors(table(spark, {20: [1.0]}), is_query).count() == 0
    mixed = {20: [1.0, 2.0], 21: [2.0, 1.0], 40: [1.0], 41: [-3.0]}
    assert sorted(map(tuple, nearest_vectors(table(spark, mixed), is_query).collect())) == [(20, 1, 21, 4.0), (40, 1, 41, -3.0)]


@pytest.mark.parametrize("values", [[5.0, 5.0, 5.0, 2.0, 2.0, 1.0, 0.5, 0.0], list(range(40)), [1e6, 1.0, 1e-3, 0.0, -4.0], [3.0], [0.0, 0.0]])
def test_leading_eigenpairs(values):
    turned = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))[0]
    matrix = turned @ np.diag(np.array(values, np.float64)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    size = max(map(abs, values)) or 1.0
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * size)
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-13 * size
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert counter_above(matrix)(1.5) == sum(v > 1.5 for v in values)


def test_whitened_components(spark):
    vectors = random_vectors(400)
    vectors = {i: [x * (j + 1) for j, x in enumerate(v)] for i, v in vectors.items()}
    rows = whitened_components(table(spark, vectors), 3).collect()
    whole = np.array([[math.floor(1024 * x) + 100_000 for x in v] for v in np.array(list(vectors.values()), np.float32).astype(float).tolist()], object)
    n, sums = len(whole), whole.sum(axis=0)
    away = (whole - sums / n).astype(np.float64)
    variances, directions = np.linalg.eigh(away.T @ away / n)
    assert len(rows) == 3 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    deviation = dict(zip(vectors, ((n * whole - sums) ** 2).sum(axis=1)))
    assert all(r.deviation == deviation[r.vec_id] for r in rows)
    for component in (1, 2, 3):
        expected = away @ directions[:, -component] / math.sqrt(variances[-component])
        found = np.array([{r.vec_id: r.whitened for r in rows if r.component == component}[i] for i in vectors])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert {round(r.explained, 12) for r in rows if r.component == component} == {round(variances[-component] / variances.sum(), 12)}


def test_whitening_without_variance(spark):
    assert whitened_components(table(spark, {})).count() == 0
    assert whitened_components(table(spark, {1: [1.0, 2.0], 2: [1.0, 2.0]}, odd=False)).count() == 0
    # Two equal columns have one component; rows of another length and repeated rows.
    line = table(spark, {i: [float(i), float(i)] for i in range(9)} | {50: [1.0]}, odd=False)
    rows = whitened_components(line.union(line.filter("vec_id = 1"))).collect()
    assert len(rows) == 10 and {r.component for r in rows} == {1} and abs(rows[0].explained - 1) < 1e-12


def codes_by_hand(vectors: dict[int, list[float]], parts: int, entries: int) -> tuple[dict, str]:
    whole = {i: np.array([math.floor(256 * x) for x in v]).reshape(parts, -1) for i, v in vectors.items()}
    codebooks = np.array([whole[i] for i in sorted(whole)[:entries]]).swapaxes(0, 1)

    def nearest(vector):
        distances = ((codebooks - vector[:, None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1).sum()

    for _ in range(2):
        taken = {i: nearest(v)[0] for i, v in whole.items()}
        moved = codebooks.copy()
        for part in range(parts):
            for entry in range(codebooks.shape[1]):
                if inside := [v[part] for i, v in whole.items() if taken[i][part] == entry]:
                    moved[part, entry] = sum(inside) // len(inside)
        codebooks = moved
    coded = {i: ("".join(f"{c:02x}" for c in nearest(v)[0]), int(nearest(v)[1])) for i, v in whole.items()}
    return coded, hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


@pytest.mark.parametrize("tree_rows", [8192, 70])
def test_compress_vectors(spark, monkeypatch, tree_rows):
    monkeypatch.setattr("searchlens.llm.code_compression.TREE_ROWS", tree_rows)
    vectors = random_vectors(600)
    # Copies among the first entries make ties.
    vectors |= {i: vectors[-50] for i in (*range(-60, -55), *range(9100, 9200))}
    rows = compress_vectors(table(spark, vectors), parts=4, entries=20).collect()
    coded, digest = codes_by_hand(vectors, 4, 20)
    assert {r.vec_id: (r.code, r.error) for r in rows} == coded and len(rows) == len(vectors)
    assert {r.codebooks_sha256 for r in rows} == {digest}
    label = {i: None if i % 3 == 0 else i % 2 for i in vectors}
    total = {of: sum(coded[i][1] for i in vectors if label[i] == of) for of in (None, 0, 1)}
    assert all(r.label_error == total[label[r.vec_id]] for r in rows)


def test_compress_few_vectors(spark):
    assert compress_vectors(table(spark, {})).count() == 0
    twice = table(spark, {1: [0.5] * 5, 2: [-0.5] * 5}, odd=False)
    rows = compress_vectors(twice.union(twice), parts=2).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in rows) == [(1, "0000", 0)] * 2 + [(2, "0202", 0)] * 2


def test_tree_covers_and_separates():
    points = np.random.default_rng(2).integers(-40, 40, (900, 3))
    order, nodes = build_tree(points)
    assert sorted(order.tolist()) == list(range(900))
    for centre, first, end, child, children, reach in nodes.tolist():
        assert ((points[order[first:end]] - points[centre]) ** 2).sum(axis=1).max() == reach
        centres = points[nodes[child:child + children, 0]]
        apart = ((centres[:, None] - centres[None]) ** 2).sum(axis=2)[~np.eye(children, dtype=bool)]
        assert children == 0 or (4 * apart > reach).all() and (4 * nodes[child:child + children, 5] <= reach).all()
    whole, single = nearest_entries(points, order, nodes, points[:3])
    assert len(whole) and (single >= 0).sum() + (whole[:, 2] - whole[:, 1]).sum() == 900
