"""Traffic over time: unusual hours, and summaries with subtotals that later loads add to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.functions import image_category, month_of_year, status_field
from weblex.operators.logs import LINE, timed_requests
from weblex.operators.sketches import CLIENTS_LG_K, distinct_sketch

WEEK = 7 * 24


def requests_by_hour(log: DataFrame) -> DataFrame:
    """``hour, cnt``: requests for each UTC hour, counted from 1970; copies of a shipped line count once."""
    hour = F.floor(F.unix_seconds("instant") / 3600).alias("hour")
    once = timed_requests(log.select("line_id", LINE)).select("line_id", hour).dropDuplicates(["line_id"])
    return once.groupBy("hour").agg(F.count("*").alias("cnt"))


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def traffic_anomalies(hours: DataFrame, weeks: int = 8, times: float = 5) -> DataFrame:
    """``hour_start, cnt, expected, spread`` of hours far from the same hour in the weeks around.

    ``hours`` comes from :func:`requests_by_hour`; missing hours between the
    first and the last count as 0.  ``expected`` is the median of up to
    ``weeks`` weeks on either side and ``spread`` the median distance from
    it.  An hour is listed if it is over ``times`` the spread away (a spread
    under 1 counts as 1).  Hours without any other week to compare are not.
    """
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    each_week = span.select("*", F.explode(F.sequence(F.floor(F.col("first") / WEEK), F.floor(F.col("last") / WEEK))).alias("week"))
    every = each_week.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot")).select(
        "week", "slot", (F.col("week") * WEEK + F.col("slot")).alias("hour"), "first", "last").where("hour between first and last")
    same_hour = Window.partitionBy("slot").orderBy("week")
    around = F.concat(F.collect_list("cnt").over(same_hour.rowsBetween(-weeks, -1)), F.collect_list("cnt").over(same_hour.rowsBetween(1, weeks)))
    known = every.join(hours, "hour", "left").select("hour", "week", "slot", F.coalesce("cnt", F.lit(0)).alias("cnt"))
    judged = known.withColumn("around", around).where(F.size("around") > 0).withColumn("expected", _median(F.col("around")))
    judged = judged.withColumn("spread", _median(F.transform("around", lambda c: F.abs(c - F.col("expected")))))
    far = F.abs(F.col("cnt") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0))
    return judged.where(far).select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "cnt", "expected", "spread")


def traffic_groups(log: DataFrame) -> DataFrame:
    """``month, status, category, requests, clients``: requests and a sketch of their clients.

    Lines without a month, a status or a requested target are left out.  Such
    rows of several loads add up (see :func:`traffic_rollup`).
    """
    client = F.substring_index(LINE, " ", 1)
    rows = log.select(month_of_year(LINE).alias("month"), status_field(LINE).alias("status"), image_category(LINE).alias("category"), client.alias("client"))
    return rows.dropna().groupBy("month", "status", "category").agg(
        F.count("*").alias("requests"), distinct_sketch(F.col("client"), CLIENTS_LG_K).alias("clients"))


def traffic_rollup(groups: DataFrame) -> DataFrame:
    """``month, status, category, requests, approx_clients`` with all subtotals.

    ``groups`` holds rows of :func:`traffic_groups` from any number of loads.
    In a subtotal, the columns summed over are null.
    """
    clients = F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double")
    return groups.cube("month", "status", "category").agg(F.sum("requests").alias("requests"), clients.alias("approx_clients"))
