"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from weblex.llm.whitening import by_component, deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def check(spark, rows, width):
    got = by_component(whiten(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(3))).collect()
    kept = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in rows
            if v and len(v) == width and all(c is not None and math.isfinite(c) for c in v)}
    points = np.unique(np.array(list(kept.values())), axis=0)
    n, sums = len(points), points.sum(axis=0)
    values, axes = np.linalg.eigh((points - sums / n).T @ (points - sums / n) / n)
    values, axes = values[::-1], axes[:, ::-1]
    m = min(16, int((values > 1e-9 * values[0]).sum())) if values[0] > 1e-9 else 0
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c + 1) for i in kept for c in range(m))
    table = np.zeros((len(kept), m))
    place = {i: k for k, i in enumerate(kept)}
    for r in got:
        table[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * kept[r.vec_id].astype(object) - sums)
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    return kept, values, axes, sums / n, table


def test_components_of_ordinary_vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(400, 24)) * np.linspace(1, 0.1, 24)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[7].tolist()) for i in range(50)]
    rows += [(2000, None), (2001, []), (2002, [1.0, None] * 12), (2003, [math.nan] * 24), (2004, [math.inf] * 24), (2005, [1.0, 2.0])]
    kept, values, axes, mean, table = check(spark, rows, 24)
    want = (np.array(list(kept.values())) - mean) @ axes[:, :16] / np.sqrt(values[:16])
    sign = np.sign((want * table).sum(axis=0))
    assert np.abs(want * sign - table).max() < 1e-8


@pytest.mark.parametrize("rows", [
    [(i, [float(i == k) for k in range(6)]) for i in range(6)],  # five equal eigenvalues
    [(1, [0.5, 1.0, 2.0]), (2, [1.5, 1.0, 0.0])],
    [(1, [0.5, 1.0]), (2, [0.5, 1.0])],
])
def test_equal_eigenvalues_and_few_vectors(spark, rows):
    check(spark, rows, len(rows[0][1]))


def test_no_vectors(spark):
    assert by_component(whiten(spark.createDataFrame([], SCHEMA))).count() == 0


def test_deviations_beyond_64_bits():
    assert deviations(np.array([[1 << 40], [0]]), 1000, [0]) == [None, 0]
