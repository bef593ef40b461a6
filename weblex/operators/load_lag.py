"""How long requests took from the log to the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblex.operators.documents import REQUEST_FIELDS, requests_from_json
from weblex.operators.logs import parse_access_log


def load_lag_by_document(dump: DataFrame, log: DataFrame) -> DataFrame:
    """Per stored document the latest equal request received before it was loaded.

    Returns ``object_id, collection, line_id, received_at, lag_s``.  Requests
    are equal if all four fields are; a missing field equals nothing.  Of
    lines received at the same time the smallest ``line_id`` is taken.
    Documents without such a line stay, with nulls.

    Lines and documents of one request are put in order of time together, so
    that each document meets the line just before it.  A request may be made
    very often, so each day is ordered for itself; what was received on
    earlier days comes from a summary with one row for each request and day.
    Both read the same shuffled rows.
    """
    keys = list(REQUEST_FIELDS)
    # The greatest is the latest line, and of those the one with the smallest line_id.
    line = F.struct("received_at", F.bitwise_not("line_id").alias("not_line_id"))
    lines = parse_access_log(log, keep=("line_id", "received_at")).select(*keys, F.col("received_at").alias("at"), line.alias("line"))
    docs = requests_from_json(dump.select("object_id", "collection", "loaded_at", "doc")).where("object_id is not null").select(
        *keys, F.col("loaded_at").alias("at"), F.struct("object_id", "collection").alias("document"))
    # No field of a line has a space, so one stands for a missing field.  Without nulls in
    # the keys, the join below adds no filter that would keep the shuffle from being shared.
    events = lines.unionByName(docs, allowMissingColumns=True).withColumns(
        {k: F.coalesce(k, F.lit(" ")) for k in keys} | {"day": F.date_trunc("day", "at")})

    # At the same time, lines come before documents.
    so_far = Window.partitionBy(*keys, "day").orderBy("at", F.col("document").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    met = events.withColumn("line", F.max("line").over(so_far))
    days = met.groupBy(*keys, "day").agg(F.max("line").alias("latest"), F.count("document").alias("documents"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.max("latest").over(before)).where("documents > 0").select(
        *(F.col(k).alias(f"day_{k}") for k in keys), F.col("day").alias("day_day"), "earlier")
    same = [met[k] == days[f"day_{k}"] for k in [*keys, "day"]]
    found = met.where("document is not null").join(days, same, "left").select("document.*", "at", F.coalesce("line", "earlier").alias("line"))
    lag = F.floor((F.unix_micros("at") - F.unix_micros("line.received_at")) / 1_000_000)
    return found.select("object_id", "collection", F.bitwise_not("line.not_line_id").alias("line_id"), "line.received_at", lag.alias("lag_s"))
