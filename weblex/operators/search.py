"""Ranked search in lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblex.operators.text import LINE, tokens


def phrase_queries(vocab: DataFrame) -> DataFrame:
    """``query, word``: the distinct words of each vocabulary entry of two or more tokens."""
    words = F.transform(tokens(F.col("entry")), F.lower)
    asked = vocab.select(words.alias("words")).where(F.size("words") >= 2).select(
        F.array_join("words", " ").alias("query"), F.array_distinct("words").alias("words")).distinct()
    return asked.select("query", F.explode("words").alias("word"))


def ranked_line_search(df: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines that fit each query best: ``query, rnk, line_id, line, score``.

    ``df`` has unique ``line_id`` values and ``line``; ``queries`` has
    ``query`` and ``word``.  Lines are scored by BM25 (k1 1.2, b 0.75):
    words that few lines hold weigh more, repeated words count less each
    time, and long lines less.  Only words that some query asks for leave
    the lines, and only the best rows read the text again.
    """
    lines = df.select("line_id", F.transform(tokens(F.col(LINE)), F.lower).alias("words"))
    lines = lines.select("line_id", "words", F.size("words").alias("len")).where("len > 0")
    totals = lines.agg(F.count("*").alias("lines"), F.avg("len").alias("mean")).first()
    n, mean = totals["lines"], totals["mean"] or 1.0
    asked = queries.select("word").distinct()
    postings = lines.select("line_id", "len", F.explode("words").alias("word")).join(asked, "word", "left_semi").groupBy(
        "word", "line_id", "len").agg(F.count("*").alias("tf"))
    held = postings.groupBy("word").agg(F.count("*").alias("df"))
    rarity = F.ln(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("len") / mean)
    weighed = postings.join(held, "word").select("word", "line_id", weight.alias("weight"))
    scores = weighed.join(queries, "word").groupBy("query", "line_id").agg(F.round(F.sum("weight"), 9).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "line_id"))
    best = scores.withColumn("rnk", rank).where(F.col("rnk") <= k)
    return best.join(df.select("line_id", LINE), "line_id").select("query", "rnk", "line_id", LINE, "score")
