"""Kinds of pages: URIs that differ only in a varying part become one template."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uri_templates(uris: DataFrame, keep: Callable[[DataFrame], DataFrame], most: int = 50) -> DataFrame:
    """``template, requests, uris`` from ``uri`` values, one for each request.

    The path is cut at each ``/``.  From the left, segment by segment, look at
    all requests that share the template so far: if more than ``most``
    different segments follow, those that under one in ``most`` of these
    requests have become ``*``, and go on together.

    Equal URIs are added up first.  Each step takes one more segment and
    leaves at most ``most`` literal ones under a template, so what is joined
    back to the URIs stays small.  ``keep`` stores the rows between steps.
    """
    path = F.split(F.regexp_extract("uri", r"(?s)\A[^?#]*", 0), "/", -1)
    left = keep(uris.where("uri is not null").groupBy("uri").agg(F.count("*").alias("cnt")).select(
        path.alias("segments"), "cnt", F.lit("").alias("template")))
    done, depth = None, 0
    while not left.isEmpty():
        segment = F.get("segments", F.lit(depth))
        follow = left.groupBy("template", segment.alias("segment")).agg(F.sum("cnt").alias("cnt"))
        sizes = follow.groupBy("template").agg(F.sum("cnt").alias("all"), F.count("*").alias("different")).where(F.col("different") > most)
        common = follow.join(sizes, "template").groupBy("template").agg(
            F.collect_list(F.when(F.col("cnt") * most >= F.col("all"), F.col("segment"))).alias("common"))
        named = F.when(F.col("common").isNull() | F.array_contains("common", segment), segment).otherwise("*")
        grown = F.concat("template", F.lit("/" if depth else ""), named)
        left = keep(left.join(common, "template", "left").select("segments", "cnt", grown.alias("template")))
        depth += 1
        ended = left.where(F.size("segments") == depth).groupBy("template").agg(
            F.sum("cnt").alias("requests"), F.count("*").alias("uris"))
        done = ended if done is None else done.union(ended)
        left = left.where(F.size("segments") > depth)
    return done if done is not None else left.select("template", F.col("cnt").alias("requests"), F.col("cnt").alias("uris"))
