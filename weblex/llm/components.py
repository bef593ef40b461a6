"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach.

    ``links`` has two bigint columns; nodes without a link don't occur in
    the result.  In each round every node takes the smallest label among
    its neighbours, and then the label of that label, which halves the way
    left to go.  Rounds are written out, so a lost executor costs at most
    one.  Node labels are summed task by task before they are shuffled, and
    a node with very many links is split by Spark's skew join.
    """
    a, b = links.columns
    ways = written(links.select(F.col(a).alias("node"), F.col(b).alias("next"))
                   .union(links.select(b, a)).where("node != next").distinct(), "links")
    labels = written(ways.groupBy("node").agg(F.least("node", F.min("next")).alias("component"),
                                              F.lit(True).alias("changed")), "labels")
    while labels.where("changed").limit(1).count():
        near = (ways.join(labels.select(F.col("node").alias("next"), "component"), "next")
                .groupBy("node").agg(F.min("component").alias("near")))
        moved = labels.select("node", "component").join(near, "node").withColumn("new", F.least("component", "near"))
        further = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        labels = written(moved.join(further, "new").select(
            "node", F.least("new", "further").alias("component"),
            (F.least("new", "further") != F.col("component")).alias("changed")), "labels")
    return labels.select("node", "component")
