"""Client sessions: runs of requests with no gap over a threshold.

A session starts at a client's first request and at every request that
follows the client's previous one by more than ``gap_minutes``.

Ordering all of a client's requests in one window would put a busy client
(a proxy can send a tenth of all traffic) into a single task.  Instead
requests are first counted by second, and ordered only within (client,
hour) buckets, so that no window has more than 3,600 rows.  What crosses bucket edges (the
previous request and the current session start) comes from a per-bucket
summary with one row per active client-hour, carried forward by a window
over those summaries and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblex.operators.logs import timed_requests


def sessionize(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``ip, instant, requests, session_start`` for each instant with requests (``ip, instant``).

    ``session_start`` is the first instant of the session.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    t = requests.groupBy("ip", "instant").agg(F.count("*").alias("requests")).withColumn("_bucket", F.date_trunc("hour", "instant"))
    in_bucket = Window.partitionBy("ip", "_bucket").orderBy("instant")
    t = t.withColumn("_prev", F.lag("instant").over(in_bucket))

    # One row per client-hour: its last instant, and its last session start.
    t = t.withColumn(
        "_starts_here",
        F.col("_prev").isNotNull()
        & (F.unix_micros("instant") - F.unix_micros("_prev") > gap_us),
    )
    buckets = t.groupBy("ip", "_bucket").agg(
        F.max("instant").alias("_last"),
        F.max(F.when(F.col("_starts_here"), F.col("instant"))).alias("_last_inner_start"),
        F.min("instant").alias("_first"),
    )
    over_buckets = Window.partitionBy("ip").orderBy("_bucket")
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(over_buckets)
    first_starts = prev_last.isNull() | (
        F.unix_micros("_first") - F.unix_micros(prev_last) > gap_us)
    buckets = buckets.withColumn("_prev_bucket_last", prev_last).withColumn(
        "_bucket_start", F.when(first_starts, F.col("_first")))
    # The latest session start in any earlier bucket, carried forward.
    last_start = F.coalesce(F.col("_last_inner_start"), F.col("_bucket_start"))
    buckets = buckets.withColumn("_carried_start", F.max(last_start).over(before))

    joined = t.join(
        buckets.select("ip", "_bucket", "_prev_bucket_last", "_bucket_start", "_carried_start"),
        ["ip", "_bucket"],
    )
    is_start = F.col("_starts_here") | (
        F.col("_prev").isNull() & F.col("_bucket_start").isNotNull())
    start_so_far = F.max(F.when(is_start, F.col("instant"))).over(
        in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        "ip", "instant", "requests",
        F.coalesce(start_so_far, F.col("_carried_start")).alias("session_start"),
    )


def client_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per client session: ``ip, session_start, session_end, requests, duration_s``.

    Requests are the timed log rows (request instant in UTC), replays
    removed by line_id; the client is field 1 as text.
    """
    t = timed_requests(log.select("line_id", "line")).select("line_id", "ip", "instant")
    once = t.dropDuplicates(["line_id"])
    tagged = sessionize(once, gap_minutes)
    return tagged.groupBy("ip", "session_start").agg(
        F.max("instant").alias("session_end"),
        F.sum("requests").alias("requests"),
    ).select(
        "ip", "session_start", "session_end", "requests",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
        .cast("bigint").alias("duration_s"),
    )
