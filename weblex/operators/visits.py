"""How clients come back, and how fast they ask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.operators.logs import timed_requests


def _utc_month(instant: Column) -> Column:
    """The first day of the instant's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def client_retention_by_month(log: DataFrame) -> DataFrame:
    """``cohort, months_later, clients``: clients by first month that are back later.

    A client's cohort is the month of its first timed request.  A client is
    one row with its months, so a busy one weighs no more than another.
    """
    months = timed_requests(log.select("line")).groupBy("ip").agg(F.collect_set(_utc_month(F.col("instant"))).alias("months"))
    visits = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = F.round(F.months_between("month", "cohort")).cast("int")
    return visits.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("clients"))


def client_peak_minute(log: DataFrame, seconds: int = 60) -> DataFrame:
    """``ip, peak, peak_start``: the most requests of a client within ``seconds``.

    A window starts at a request and is open at its end; of equal peaks the
    first is given.  Copies of a shipped line count once.  Requests are
    counted by second and looked at hour by hour; an hour also gets what the
    windows that start in it reach of the next, so no task needs all
    requests of a busy client.
    """
    once = timed_requests(log.select("line_id", "line")).select("line_id", "ip", F.unix_seconds("instant").alias("second"))
    counts = once.dropDuplicates(["line_id"]).groupBy("ip", "second").agg(F.count("*").alias("n"))
    hour = F.floor(F.col("second") / 3600)
    before = F.floor((F.col("second") - seconds + 1) / 3600)
    near = counts.select("*", F.explode(F.array_distinct(F.array(hour, before))).alias("hour"))
    ahead = Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(0, seconds - 1)
    sums = near.withColumn("peak", F.sum("n").over(ahead)).filter(F.col("hour") == hour)
    best = sums.groupBy("ip").agg(F.max(F.struct("peak", (-F.col("second")).alias("back"))).alias("best"))
    return best.select("ip", F.col("best.peak").alias("peak"), F.timestamp_seconds(-F.col("best.back")).alias("peak_start"))
