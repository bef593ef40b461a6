"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Components are put on a grid first, so that equal vectors can be told and
sums are exact.  The mean and the directions are fitted on each distinct
vector once.  The right singular vectors of the centred rows ``X`` are the
eigenvectors of their covariance.  Starting from one direction ``v``, the
products ``u = X v`` and ``X' u`` are formed in turn, each orthogonalised
against all before it, until the rows are reduced to a small matrix with two
diagonals.  Its singular value decomposition gives the components.

A vector ``u`` has one entry for each row.  It is never stored: it equals
``X w`` for a short ``w``, so each task computes its entries anew.  One step
is therefore one pass over the rows that brings back a few hundred sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.shared import written
from weblex.llm.vector_search import usable

#: Directions whose share of the largest singular value is below this are rounding.
TINY = 1e-12


@dataclass
class Whitening:
    """``axes`` has a column for each component, ``variances`` their eigenvalues."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.axes / np.sqrt(self.variances)


def on_grid(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the components as ``floor(scale * c)``, of usable vectors."""
    return vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all batches of ``part(batch)``, added up by Spark entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(matrix(batch["x"]))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"entry": np.arange(len(total)), "value": total})

    found = rows.select("x").mapInArrow(run, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value")).collect()
    return np.array([v for _, v in sorted(found)])


def fit(points: DataFrame, components: int = 16, seed: int = 0) -> Whitening | None:
    """The first ``components`` directions of ``points`` (distinct rows ``x`` of one length).

    Directions without variance have no place in the result, so it may have
    fewer.  None if there are no points.
    """
    counted = summed(points, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    *sums, n = map(int, counted)
    mean, size = np.array([s / n for s in sums]), len(sums)
    energy = float(summed(points, lambda x: np.array([((x - mean) ** 2).sum()]))[0])
    random = np.random.default_rng(seed)
    # Columns v, w with u = X w, and X' u; the small matrix has alpha on and beta above its diagonal.
    v, w, back = np.zeros((3, size, 0))
    small = np.zeros((size, size))

    def fresh() -> np.ndarray:
        new = random.normal(size=size)
        for _ in range(3):
            new -= v @ (v.T @ new)
            new /= np.linalg.norm(new)
        return new

    new, beta = fresh(), 0.0
    for k in range(size if energy else 0):
        v = np.column_stack([v, new])
        aim = new - (beta * w[:, -1] if k else 0)
        before = w

        def products(x: np.ndarray, aim=aim, before=before) -> np.ndarray:
            centred = x - mean
            u = centred @ aim
            return np.concatenate([[u @ u], u @ centred, (centred @ before).T @ u])

        got = summed(points, products)
        square, reached, overlap = got[0], got[1:size + 1], got[size + 1:]
        # What is left of u after taking off its overlap with the vectors before it.
        aim, reached = aim - w @ overlap, reached - back @ overlap
        alpha = np.sqrt(max(square - overlap @ overlap, 0.0))
        alive = alpha > TINY * np.sqrt(energy)
        small[k, k] = alpha if alive else 0.0
        w = np.column_stack([w, aim / alpha if alive else np.zeros(size)])
        back = np.column_stack([back, reached / alpha if alive else np.zeros(size)])
        rest = back[:, -1].copy()
        for _ in range(2):
            rest -= v @ (v.T @ rest)
        beta = float(np.linalg.norm(rest))
        if k + 1 == size:
            break
        left, values, _ = np.linalg.svd(small[:k + 1, :k + 1])
        last = values[min(components, k + 1) - 1]
        # Settled: the wanted values no longer move, and no larger one can hide in what is left.
        if k + 1 > components and (beta * np.abs(left[-1, :components]) < 1e-15 * values[0]).all() \
                and energy - (values ** 2).sum() < last ** 2 / 2:
            break
        if beta > TINY * np.sqrt(energy):
            new = rest / beta
            small[k, k + 1] = beta
        else:
            new, beta = fresh(), 0.0
    used = v.shape[1]
    _, values, right = np.linalg.svd(small[:used, :used])
    keep = (values > TINY * max(values.max(initial=0.0), 1e-300)) & (np.arange(used) < components)
    model = Whitening(n, sums, v @ right.T[:, keep], values[keep] ** 2 / n, energy / n)
    if keep.any():
        width = int(keep.sum())
        spread = summed(points, lambda x: (model.apply(x).T @ model.apply(x)).ravel()).reshape(width, width) / n
        model.identity_error = float(np.abs(spread - np.eye(width)).max())
    return model


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row the exact sum of ``(n * x - sum)²``; None where it passes 64 bits."""
    most = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if rows.shape[1] * most ** 2 < 1 << 63 else object
    apart = rows.astype(kind) * n - np.array(sums, kind)
    return [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, *, components: int = 16, scale: int = 64) -> DataFrame:
    """Each vector in directions that are uncorrelated and have variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are
    ignored.  Returns per usable row ``vec_id``, ``whitened`` (an array with
    an entry for each component), ``explained`` (each one's share of the
    total variance), ``n`` (distinct vectors), ``deviation`` (exact squared
    distance from the mean, times ``n²``) and ``identity_error``, which says
    how far the whitened vectors are from being uncorrelated.

    Vectors that are null, empty or hold a null or non-finite component take
    no part.  If lengths differ, only vectors of the most frequent length
    do.  Repeated vectors count once in the fit, and each row stays.  If all
    vectors are equal, there is no component.
    """
    rows = written(on_grid(vectors, scale), "grid-vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (length["length"] if length else 0))
    model = fit(written(rows.select("x").distinct(), "distinct-vectors"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not batch.num_rows:
                continue
            x = matrix(batch["x"])
            out = model.apply(x)
            m = out.shape[1]
            offsets = np.arange(len(x) + 1, dtype=np.int32) * m
            share = np.tile(model.variances / (model.total_variance or 1.0), len(x))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.ListArray.from_arrays(offsets, out.ravel()), pa.ListArray.from_arrays(offsets, share),
                pa.array([model.n] * len(x), pa.int64()), pa.array(deviations(x, model.n, model.sums), pa.int64()),
                pa.array([model.identity_error] * len(x))],
                ["vec_id", "whitened", "explained", "n", "deviation", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, whitened array<double>, explained array<double>, n long, deviation long, identity_error double")


def by_component(whitened: DataFrame) -> DataFrame:
    """One row for each vector and component, numbered from 1."""
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return whitened.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
