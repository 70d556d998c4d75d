"""SimHash groups and embedding groups against brute force on small rows."""

from __future__ import annotations

import numpy as np
import xxhash

from searchlens.llm import embedding_dedup
from searchlens.llm.components import connected_components
from searchlens.llm.embedding_dedup import embedding_near_duplicates
from searchlens.llm.simhash import close_fingerprints, simhash_near_duplicates


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base, base.upper(), base + " extra", base.replace("word7 ", "other "), None, "", "  \n", "one", "one two",
             "a b c", "d e f " * 500, "é ü ñ 漢字"]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp int, node string")
    found = {r.doc_id: r for r in simhash_near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{fp:016x}" for i, fp in prints.items()}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert simhash_near_duplicates(docs.limit(0)).count() == 0


def test_close_fingerprints_miss_no_pair(spark):
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)]
    for fp in prints[:40]:
        flips = sum(1 << int(b) for b in rng.choice(63, int(rng.integers(1, 6)), replace=False))
        prints.append(fp ^ flips)
    prints = sorted(set(prints))
    distinct = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    found = {frozenset((r.a, r.b)) for r in close_fingerprints(distinct, 3).collect()}
    expected = {frozenset((a, b)) for a in range(len(prints)) for b in range(a)
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3}
    assert found == expected and expected


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(3, 3), (None, 4), (100, 99), (100, 99)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, 99: 99, 100: 99}


def test_embedding_groups(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    near = base[:30] + rng.standard_normal((30, 16)) * rng.choice([0.05, 0.3], (30, 1))
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([base, near, base[:5], base[:5] * 2])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in embedding_near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    expected = smallest_reachable(list(range(len(vectors))), lambda a, b: linked[a, b])
    assert all(found[i].component_id == expected[i] and found[i].kept == (expected[i] == i) for i in expected)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(vectors), len(rows)))


def test_planted_pairs_are_found_at_several_projections(spark, monkeypatch):
    """With small buckets a table needs several projections, as it does for millions of vectors."""
    monkeypatch.setattr("searchlens.llm.embedding_dedup.BUCKET_ROWS", 5)
    rng = np.random.default_rng(11)
    base = rng.standard_normal((3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = rng.standard_normal((3000, 64))
    away -= (away * base).sum(axis=1, keepdims=True) * base
    near = 0.951 * base + (1 - 0.951**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
    assert embedding_dedup.table_sizes(6000, 0.95)[0] >= 3
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))], "vec_id long, embedding array<double>")
    found = embedding_near_duplicates(frame).filter("vec_id >= 3000 and component_id = vec_id - 3000 and n_links >= 1").count()
    assert found >= 2998
