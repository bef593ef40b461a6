"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to
``repeats`` times.  A document's virtual finish time is the number of words
its source has sent by then, divided by the source's target: sources with
larger targets send more words in the same virtual time.  Ordering all
documents by finish time interleaves the sources evenly, and cutting that
order at the total budget leaves each source near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.llm.shared import unused, written

#: White space separates words; anything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a shuffled source whose running sums are taken apart, as one task each.
PARTS = 256
#: Ranges in a unit of virtual time; only the one where the budget ends is sorted.
RANGES = 1 << 14
#: The whole order of all copies.
ORDER = ("finish", "doc_id", "size", "copy")
ORDER_TYPE = "struct<finish: double, doc_id: bigint, size: bigint, copy: int>"


def targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes by weight.  None gets more than ``repeats``
    times its own size; the others share what is over, by weight again.

    The shares that this ends in are ``level * weight``, with one level for
    all sources below their limit.  In order of limit per weight, the level
    is that of the first source which it leaves below its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("limit", repeats * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
            F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(every)["level"])
        .select("source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("limit").cast("double")).alias("target"))
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns per row of
    it ``doc_id``, ``source``, ``size`` (words; null text: 0), ``source_size``,
    ``target``, ``first_finish`` (virtual finish time of its first copy),
    ``copies`` and ``taken`` (words of all copies).  Documents without words
    are never taken.  The order depends on ``doc_id`` and ``seed`` alone, so
    reruns agree; rows of equal ``doc_id`` are told apart by their size.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                F.xxhash64("doc_id", F.lit(seed)).alias("at")), "mixing-sizes")
    part = F.shiftright("at", 56).alias("part")
    before = F.coalesce(F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("source", part).agg(F.sum("size").alias("part_size")).withColumn("before", before)
    shares = targets(sizes, weights, repeats)
    parts = parts.join(shares, parts["source"].eqNullSafe(shares["source"])).select(
        parts["source"].alias("part_source"), parts["part"].alias("part_no"), "before", "source_size", "target")
    running = F.sum("size").over(Window.partitionBy("source", "part").orderBy("at", "doc_id", "size")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    queued = written(
        sizes.select("*", part).withColumn("running", running)
        .join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("running")).alias("sent")),
        "mixing-queue")

    def finish(copy: Column) -> Column:
        return F.when(F.col("size") > 0, (copy * F.col("source_size") + F.col("sent")) / F.col("target"))

    copies = queued.where("size > 0").select(
        "doc_id", "size", F.posexplode(F.array(*(finish(F.lit(i)) for i in range(repeats)))).alias("copy", "finish"))
    copies = copies.withColumn("range", F.least(F.floor(F.col("finish") * RANGES), F.lit(4 * RANGES)))
    # The first range with which the budget is spent, and what is left for it.
    ended = F.sum("words").over(Window.orderBy("range"))
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    last = (copies.groupBy("range").agg(F.sum("size").alias("words")).withColumn("ended", ended)
            .where(F.col("ended") >= budget).orderBy("range").limit(1).first())
    if last is None:
        return queued.select("doc_id", "source", "size", "source_size", "target", F.lit(None).cast("double").alias("first_finish"),
                             F.lit(0).alias("copies"), F.lit(0).cast("long").alias("taken"))
    left = budget - (last["ended"] - last["words"])
    cut = (copies.where(F.col("range") == last["range"])
           .withColumn("spent", F.sum("size").over(Window.orderBy(*ORDER)
                                                   .rowsBetween(Window.unboundedPreceding, 0)))
           .where(F.col("spent") <= left).agg(F.max(F.struct(*ORDER))).first()[0])

    def taken(copy: int) -> Column:
        at = finish(F.lit(copy))
        early = F.floor(at * RANGES) < last["range"]
        if cut is not None:
            early |= F.struct(at, "doc_id", "size", F.lit(copy)).cast(ORDER_TYPE) <= F.struct(*map(F.lit, cut)).cast(ORDER_TYPE)
        return F.coalesce(early, F.lit(False)).cast("int")

    count = sum((taken(i) for i in range(1, repeats)), taken(0))
    return queued.select("doc_id", "source", "size", "source_size", "target", finish(F.lit(0)).alias("first_finish"),
                         count.alias("copies"), (count * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them.

    ``doc_id`` must be unique here.  Rows come in order of finish time, so
    any stretch of the result holds the sources in about the target shares.
    """
    chosen = mix(docs, weights, repeats, seed).where("copies > 0")
    lap = F.col("source_size") / F.col("target")
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: F.col("first_finish") + i * lap)
    doc, finish = unused("doc", docs), unused("finish", docs)
    chosen = chosen.select(F.col("doc_id").alias(doc), times.alias(finish))
    rows = docs.join(chosen, F.col("doc_id") == F.col(doc)).select(*docs.columns, F.explode(finish).alias(finish))
    return rows.orderBy(finish, "doc_id").select(*docs.columns)
