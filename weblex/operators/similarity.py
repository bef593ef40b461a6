"""Similar works: cosines of all pairs, block by block.

Works are numbered and put into blocks of :data:`BLOCK`.  Each pair of
blocks is a group of rows, one for each word that both hold, and its cosines
are a sum of matrix products over these words.  So a word that most works
share costs one row for each pair of blocks, not for each pair of works, and
a task's memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Works in a block.
BLOCK = 512
#: Words in a matrix product.
WORDS = 512
#: About how many works are numbered together.
NUMBERED = 1 << 16


def numbered_works(weights: DataFrame) -> DataFrame:
    """``work, length, block, place`` of each work in ``weights`` (``work, word, score``)."""
    works = weights.groupBy("work").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"))
    parts = works.select(F.floor(F.count("*") / NUMBERED) + 1).scalar()
    part = F.pmod(F.xxhash64("work"), parts)
    number = F.row_number().over(Window.partitionBy("part").orderBy("work")) - 1
    return works.withColumn("part", part).withColumn("number", number).select(
        "work", "length", (F.col("part") * (1 << 32) + F.floor(F.col("number") / BLOCK)).alias("block"), (F.col("number") % BLOCK).alias("place"))


def nearest_works(weights: DataFrame, works: DataFrame, k: int) -> DataFrame:
    """``work, other_work, similarity``: at least the ``k`` nearest of each work, with ties, and few more."""
    unit = weights.join(works, "work").select("word", "block", "place", (F.col("score") / F.col("length")).alias("unit"))
    held = unit.groupBy("word", "block").agg(F.collect_list(F.struct("place", "unit")).alias("held"))
    held = held.select("word", "block", F.col("held.place").alias("places"), F.col("held.unit").alias("units"))
    other = held.toDF("word", "other_block", "other_places", "other_units")
    pairs = held.join(other, "word").where("block <= other_block").drop("word").groupBy("block", "other_block")
    found = pairs.applyInArrow(_nearest(k), "block long, place int, other_block long, other_place int, similarity double")
    names = works.select("block", "place", "work")
    return found.join(names, ["block", "place"]).join(names.toDF("other_block", "other_place", "other_work"), ["other_block", "other_place"]).select(
        "work", "other_work", "similarity")


def _nearest(k: int) -> Callable:
    def matrix(places: pa.ListArray, units: pa.ListArray) -> np.ndarray:
        """A row for each word, with the weight that it has in each work of the block."""
        out = np.zeros((len(places), BLOCK))
        out[np.repeat(np.arange(len(places)), np.diff(places.offsets)), places.flatten()] = units.flatten()
        return out

    def near(cosines: np.ndarray, block: int, other: int) -> pa.RecordBatch:
        # Similarities are compared to 12 digits, so ties may lie this far apart.
        least = np.partition(cosines, -min(k, BLOCK), axis=1)[:, -min(k, BLOCK)] - 2e-12
        i, j = np.nonzero((cosines > 0) & (cosines >= least[:, None]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), block)), pa.array(i.astype(np.int32)), pa.array(np.full(len(i), other)), pa.array(j.astype(np.int32)), pa.array(cosines[i, j])],
            ["block", "place", "other_block", "other_place", "similarity"])

    def run(key: tuple[Any, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, other = (x.as_py() for x in key)
        cosines = np.zeros((BLOCK, BLOCK))
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS):
                words = batch.slice(start, WORDS)
                cosines += matrix(words["places"], words["units"]).T @ matrix(words["other_places"], words["other_units"])
        if block == other:
            # Each pair is taken once, so that it is the same both ways.
            cosines = np.triu(cosines, 1)
            yield near(cosines + cosines.T, block, block)
        else:
            yield near(cosines, block, other)
            yield near(cosines.T, other, block)

    return run
