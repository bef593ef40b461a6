"""Approximate nearest neighbours by inner product, with stable projections.

Vectors get one more component so that all are equally long; then a larger
inner product is the same as a smaller distance.  Random normal projections
bring them down to a few dimensions, where a kd-tree gives rows in order of
projected distance.  Squared, that distance over the true one follows a
chi-square distribution, whatever the data.  So when the search has reached
a projected distance ``p`` and the worst of the best rows found is at the
true distance ``d``, a better row would have turned up already with the
probability that such a variable is at most ``p² / d²``; the search ends
once that is high enough.  Leaves whose rows all lie too far from the query
for a larger inner product, by their centre and radius, are passed over.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.vector_search import search, usable

#: Projected dimensions; even, so that the distribution has a closed form.
PROJECTED = 8
LEAF_ROWS = 256


def chi_square(x: float) -> float:
    """The share of a chi-square distribution with ``PROJECTED`` degrees below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(PROJECTED // 2))


class ProjectedTree:
    """The leaves of a kd-tree over projected rows."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        self.length = np.sqrt((rows ** 2).sum(axis=1).max())
        fill = np.sqrt(np.maximum(self.length ** 2 - (rows ** 2).sum(axis=1), 0))
        self.directions = np.random.default_rng(seed).normal(size=(rows.shape[1] + 1, PROJECTED))
        points = np.column_stack([rows, fill]) @ self.directions
        leaves, split = [], [np.arange(len(rows))]
        while split:
            node = split.pop()
            if len(node) <= LEAF_ROWS:
                leaves.append(node)
                continue
            widest = np.ptp(points[node], axis=0).argmax()
            node = node[np.argsort(points[node, widest])]
            # At the widest gap in the middle half, so that clusters stay whole.
            first = len(node) // 4
            cut = first + 1 + np.diff(points[node[first:-first], widest]).argmax()
            split += [node[:cut], node[cut:]]
        self.leaves, self.rows = leaves, [rows[leaf] for leaf in leaves]
        self.low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        self.centres = np.array([part.mean(axis=0) for part in self.rows])
        # A little more than the largest distance from the centre, for rounding.
        self.radii = 1e-9 * self.length + np.array([
            np.sqrt(((part - centre) ** 2).sum(axis=1).max()) for part, centre in zip(self.rows, self.centres, strict=True)])

    def nearest(self, query: np.ndarray, k: int, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of about the ``k`` rows nearest to ``query``."""
        scale = self.length / np.sqrt(query @ query)
        point = query * scale @ self.directions[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        reached = (gap ** 2).sum(axis=1)
        most = self.centres @ query + self.radii * np.sqrt(query @ query)
        at, score, worst = np.empty(0, np.int64), np.empty(0), -np.inf
        for leaf in np.argsort(reached):
            if len(at) == k:
                distance = 2 * (self.length ** 2 - scale * worst)
                if distance <= 0 or chi_square(reached[leaf] / distance) >= sure:
                    break
                if most[leaf] < worst:
                    continue
            new = self.rows[leaf] @ query
            good = np.flatnonzero(new >= worst)
            at, score = np.concatenate([at, self.leaves[leaf][good]]), np.concatenate([score, new[good]])
            if len(at) >= k:
                best = np.lexsort((at, -score))[:k]
                at, score = at[best], score[best]
                worst = score[-1]
        return at, score


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, sure: float = 0.9) -> DataFrame:
    """About the ``k`` largest inner products of each query with other rows.

    Both tables have ``vec_id`` and ``embedding``.  ``sure`` is the
    probability of the stopping test; about that share of the true
    neighbours is found.  Scores are exact.  Vectors that are null, empty,
    zero or hold a null or non-finite component take no part, nor do rows
    with the query's own id.
    """

    def searcher(ids: np.ndarray, rows: np.ndarray):
        tree = ProjectedTree(rows)

        def best(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = int(np.searchsorted(ids, query, "right") - np.searchsorted(ids, query))
            at, score = tree.nearest(vector, k + own, sure)
            other = ids[at] != query
            return at[other], score[other]

        return best

    def doubles(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.where(usable(vector) & F.exists(vector, lambda x: x != 0)).select(F.col("vec_id").cast("long"), vector.alias("vector"))

    return search(doubles(vectors), doubles(queries), searcher, k, "double")
