"""Exact top-k search by inner product over a bit-sliced index.

Each attribute of the vectors is an integer.  Slice ``b`` of an attribute is
a bitmap: bit ``b`` of that attribute for all rows.  A query's scores are
the sum of slices, each shifted by the weights of the query, and bitmaps are
added like columns of binary digits, for 64 rows in one step.  The best rows
are then read off the sum from its most significant slice downward.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.vector_search import search, usable


def packed(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words over the last axis."""
    pad = -bits.shape[-1] % 64
    bits = np.concatenate([bits, np.zeros((*bits.shape[:-1], pad), bits.dtype)], axis=-1)
    # The result may keep the column order of its parts, which has no 64-bit view.
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(np.uint64)


def places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Slices of the rows of an integer matrix, less its smallest value."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        shifted = (rows - rows.min()).T
        self.width = max(1, int(shifted.max()).bit_length())
        self.slices = np.stack([packed((shifted >> b) & 1 == 1) for b in range(self.width)], axis=1)
        self.all = packed(np.ones(len(rows), bool))

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """The slices of the sum, least significant first, up to a constant.

        For a negative weight the complement of an attribute is added.
        """
        slices = self.slices ^ np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
        weights = np.abs(weights)
        out: list[np.ndarray] = []
        carried = slices[:0, 0]
        top = int(weights.max()).bit_length()
        while len(out) < top + self.width - 1 or len(carried):
            w = len(out)
            column = [carried] + [slices[(weights >> t) & 1 == 1, w - t] for t in range(max(0, w - self.width + 1), min(top, w + 1))]
            digits, carries = np.concatenate(column), []
            while len(digits) > 1:
                if len(digits) == 2:
                    carries.append(digits[:1] & digits[1:])
                    digits = digits[:1] ^ digits[1:]
                    break
                whole = len(digits) // 3 * 3
                a, b, c = digits[0:whole:3], digits[1:whole:3], digits[2:whole:3]
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                digits = np.concatenate([odd ^ c, digits[whole:]])
            carried = np.concatenate([slices[:0, 0], *carries])
            out.append(digits[0] if len(digits) else np.zeros_like(self.all))
        return out

    def top(self, weights: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """The ``k`` rows of bitmap ``among`` with the largest sums, ties to the first rows."""
        sure, tied = np.zeros_like(among), among
        for digit in reversed(self.weighted_sum(weights) if weights.any() else []):
            better = sure | (tied & digit)
            if int(np.bitwise_count(better).sum()) > k:
                tied = tied & digit
            else:
                sure, tied = better, tied & ~digit
        sure = places(sure)
        return np.concatenate([sure, places(tied)[:k - len(sure)]])


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest integer inner products with other rows.

    Both tables have ``vec_id`` and ``embedding``.  A component ``x`` counts
    as ``floor(scale * x)``.  Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows with the query's own id.
    """

    def searcher(ids: np.ndarray, rows: np.ndarray):
        index = BitSlicedIndex(rows)

        def best(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = index.top(vector, k, index.all & ~packed(ids == query))
            return at, rows[at] @ vector

        return best

    def integers(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    return search(integers(vectors), integers(queries), searcher, k, "long")
