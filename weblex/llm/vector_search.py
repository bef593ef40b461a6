"""Searching all vectors of a table for the best matches of many queries.

Vectors are dealt into blocks of bounded size, queries into chunks, and
each pair of block and chunk is searched as one piece of work.  Nothing is
broadcast, and no task holds more than a block and a chunk.  The best of
all blocks are then ranked for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, CHUNK_QUERIES = 8192, 20_000
#: Given ids and matrix of a block, a function from a query's id and vector
#: to the places and scores of its best rows.
Searcher = Callable[[np.ndarray, np.ndarray], Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def search(vectors: DataFrame, queries: DataFrame, searcher: Searcher, k: int, score: str) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Both tables have a bigint ``vec_id`` and ``vector``.  A query meets the
    vectors of its own length; higher scores are better, ties go to the
    smaller ``vec_id``.  Of queries with one id, one is searched for.
    """
    queries = queries.dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    chunks = max(1, math.ceil(queries.count() / CHUNK_QUERIES))
    place = F.xxhash64("vec_id", "vector")
    length = F.size("vector").alias("length")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["length", "block", "chunk"]
    rows = vectors.select("vec_id", "vector", length, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk"))
    asked = queries.select("vec_id", "vector", length, F.pmod(place, F.lit(chunks)).cast("int").alias("chunk"), every(blocks).alias("block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return ids[order], flat.reshape(len(ids), -1)[order]

    def run(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if block.num_rows and chunk.num_rows:
            ids, data = matrix(block)
            best = searcher(ids, data)
            for query, vector in zip(*matrix(chunk), strict=True):
                at, scores = best(query, vector)
                found.append((query, ids[at], scores))
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.empty(0, np.int64), *(i for _, i, _ in found)])),
            "score": pa.array(np.concatenate([np.empty(0, np.int64 if score == "long" else np.float64), *(s for _, _, s in found)])),
        })

    n = 2 * blocks * chunks
    pairs = rows.repartition(n, *keys).groupBy(*keys).cogroup(asked.repartition(n, *keys).groupBy(*keys))
    found = pairs.applyInArrow(run, f"query_id long, vec_id long, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

