"""Approximate and heavy-hitter summaries.

Distinct counts use Spark's HLL sketch aggregate (Apache DataSketches):
one pass, a compact binary sketch per task, merged across tasks, so the
estimate does not depend on how the input is split.  Quantiles use Spark's mergeable quantile
summaries.  Heavy hitters are found exactly: counts are partially
aggregated per task, so the shuffle carries one row per key and task, and
the cut at a share of the total uses a scalar subquery instead of a
driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.operators.logs import ip_count, ip_count_by_month, request_time_buckets
from weblex.operators.text import word_count, words

# log2 of the sketch size.  The relative standard error is about
# 1.04 / sqrt(2^lg_k): 0.4 % at 16 (a 2 % bound is 5 sigma) and 0.8 % at 14
# (a 5 % bound is 6 sigma).  Sketches stay below 64 KB per group.
WORDS_LG_K = 16
CLIENTS_LG_K = 14


def distinct_sketch(text: F.Column, lg_k: int) -> F.Column:
    """A sketch of the distinct values of ``text``, '' included.

    Sketches ignore empty text, so each value gets a letter in front.
    """
    return F.hll_sketch_agg(F.concat(F.lit("v"), text), lg_k)


def _approx_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(distinct_sketch(F.col(col), lg_k)).cast("double")


def approx_distinct_word_count(df: DataFrame, lg_k: int = WORDS_LG_K) -> DataFrame:
    """One row: ``approx_words``, the estimated number of distinct tokens."""
    est = words(df).agg(_approx_distinct("word", lg_k).alias("approx_words"))
    return est.select(F.coalesce("approx_words", F.lit(0.0)).alias("approx_words"))


def approx_distinct_clients_per_month(df: DataFrame, lg_k: int = CLIENTS_LG_K) -> DataFrame:
    """Per month of year, estimated distinct clients: ``month, approx_clients``."""
    b = request_time_buckets(df).filter(F.col("month").isNotNull())
    return b.groupBy("month").agg(_approx_distinct("ip", lg_k).alias("approx_clients"))


def _heavy_hitters(counts: DataFrame, key: str, share: float) -> DataFrame:
    total = counts.select(F.sum("cnt")).scalar()
    return counts.filter(F.col("cnt") >= F.lit(share) * total).select(
        key, F.col("cnt").cast("double").alias("est_cnt")
    )


def approx_top_words(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of all token occurrences: ``word, est_cnt``."""
    return _heavy_hitters(word_count(df), "word", share)


def approx_top_clients(df: DataFrame, share: float = 0.01) -> DataFrame:
    """IPv4-shaped clients with at least ``share`` of kept requests: ``ip, est_cnt``."""
    return _heavy_hitters(ip_count(df), "ip", share)


def approx_client_activity_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, p50, p90 and p99 of requests per client.

    Per-client counts are aggregated first; the percentiles come from a
    mergeable summary whose rank error is at most 1/accuracy of n.
    """
    per_client = ip_count_by_month(df)
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return per_client.groupBy("month").agg(q.alias("_q")).select(
        "month",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
