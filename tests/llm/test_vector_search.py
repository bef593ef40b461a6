"""Both vector searches against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from weblex.llm import vector_search
from weblex.llm.bit_sliced import BitSlicedIndex, top_k
from weblex.llm.neighbours import ProjectedTree, chi_square, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark):
    """Clustered vectors, repeated ones, and some that take no part."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.3 * rng.normal(size=16)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[40][1]) for i in range(30)]
    rows += [(2000, None), (2020, []), (2040, [1.0, None] * 8), (2060, [math.nan] * 16), (2080, [math.inf] * 16), (2100, [0.0] * 16)]
    rows += [(3000, [1.0, 2.0]), (3020, [2.0, -1.0]), (3001, [-3.0, 0.5])]
    return rows, spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(3)


def best(rows, query, k, number):
    """Scores of other rows as long as the query's vector, best first."""
    vectors = {i: np.array([number(np.float32(x)) for x in v]) for i, v in rows
               if v and all(x is not None and math.isfinite(x) for x in v)}
    own = vectors[query]
    found = [(-(v @ own).item(), i) for i, v in vectors.items() if i != query and len(v) == len(own)]
    return [(i, -s) for s, i in sorted(found)[:k]]


def results(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_search, "CHUNK_QUERIES", 20)
    rows, df = table(spark)
    got = results(top_k(df, df.where("vec_id % 20 = 0"), 5))
    asked = [i for i, _ in rows if i % 20 == 0 and i not in (2000, 2020, 2040, 2060, 2080)]
    assert sorted(got) == sorted(asked)
    assert got == {q: best(rows, q, 5, lambda x: math.floor(256 * float(x))) for q in asked}


def test_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    rows, df = table(spark)
    rows = [r for r in rows if r[0] != 2100]
    got = results(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20))
    want = {q: best(rows, q, 20, float) for q, _ in rows if q % 20 == 0 and q not in (2000, 2020, 2040, 2060, 2080)}
    assert sorted(got) == sorted(want) and all(len(got[q]) == len(want[q]) for q in want)
    pairs = [(q, i) for q in want for i, _ in want[q]]
    assert np.mean([i in dict(got[q]) for q, i in pairs]) >= 0.9
    assert all(abs(dict(want[q]).get(i, s) - s) < 1e-9 for q in want for i, s in got[q])


def test_no_vectors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert top_k(df, df, 5).count() == 0 and nearest_neighbours(df, df, 5).count() == 0


def test_blocks_of_any_number_of_rows():
    rng = np.random.default_rng(4)
    for n in range(1, 131):
        rows = rng.integers(-9, 9, (n, 3))
        weights = np.array([2, -1, 3])
        index = BitSlicedIndex(rows)
        want = np.lexsort((np.arange(n), -(rows @ weights)))[:5]
        assert sorted(index.top(weights, 5, index.all)) == sorted(want)


def test_sums_of_slices_and_ties():
    rng = np.random.default_rng(0)
    rows = rng.integers(-40, 300, (500, 7))
    rows[100:200] = rows[0]
    index = BitSlicedIndex(rows)
    for weights in ([0] * 7, [1, -1, 0, 5, 300, -7, 2], [-9] * 7):
        at = index.top(np.array(weights), 8, index.all)
        want = np.lexsort((np.arange(500), -(rows @ weights)))[:8]
        assert sorted(at) == sorted(want)


@pytest.mark.parametrize("lengths", [0.3, 1, 3, "mixed", "one long"])
def test_neighbours_are_found_at_any_length(lengths):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(8000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if lengths == "mixed":
        rows *= rng.uniform(0.3, 3, size=(8000, 1))
    elif lengths == "one long":
        rows[0] *= 3
    else:
        rows *= lengths
    tree = ProjectedTree(rows)
    found = [len(set(tree.nearest(q, 10, 0.9)[0]) & set(np.argsort(-(rows @ q))[:10])) for q in rows[::200]]
    assert len(tree.leaves) > 30 and np.mean(found) >= 9


def test_the_search_stops_early_on_clustered_rows():
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.normal(size=(40, 24)), 200, axis=0) + 0.05 * rng.normal(size=(8000, 24))
    tree, seen = ProjectedTree(rows), []
    tree.rows = [type("Leaf", (), {"__matmul__": lambda s, q, leaf=leaf: seen.append(len(leaf)) or leaf @ q})() for leaf in tree.rows]
    at, _ = tree.nearest(rows[5], 20, 0.9)
    assert sum(seen) < 4000 and len(set(at) & set(np.argsort(-(rows @ rows[5]))[:20])) >= 18
    assert abs(chi_square(15.507) - 0.95) < 1e-4
