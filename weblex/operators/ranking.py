"""Top-k rows by competition rank, ties at the cut kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    k: int,
    by: str,
    *,
    partition_by: Sequence[str] = (),
    rank_col: str = "rnk",
) -> DataFrame:
    """Rows whose competition rank by ``by`` descending is at most ``k``.

    The rank is 1 plus the number of rows (within the partition) with a
    larger value, so ties at the cut are all kept.  Rows with a null
    ``by`` are never ranked.  Each task cuts its rows to its own top k
    before they are shuffled, so what meets in one task is small.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = Window.partitionBy(*partition_by).orderBy(F.col(by).desc())
    return df.filter(F.col(by).isNotNull()).withColumn(rank_col, F.rank().over(order)).filter(F.col(rank_col) <= k)
