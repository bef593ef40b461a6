"""Text operators: tokens, word frequencies and vocabulary matching.

Input is a corpus DataFrame with a ``line`` column (and ``line_id`` and
``work`` where an operator needs them).  Tokens follow
:mod:`weblex.functions.tokens`.  Counting always aggregates per word
before any join, so a very frequent word (``the``) reaches a join as one
pre-summed row, never as a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblex.functions import CONTROL_CHARS, strip_controls, tokens
from weblex.operators.ranking import top_k_with_ties
from weblex.operators.similarity import nearest_works, numbered_works

LINE = "line"


def tokenize(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: ``*keep, pos, word`` (pos is 0-based)."""
    return df.select(*keep, F.posexplode(tokens(F.col(LINE))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def words(df: DataFrame, *keep: str, lower: bool = False) -> DataFrame:
    """One row per token occurrence with only ``keep`` columns and ``word``."""
    w = F.explode(tokens(F.col(LINE))).alias("word")
    out = df.select(*keep, w)
    return out.withColumn("word", F.lower("word")) if lower else out


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(df: DataFrame, lower: bool = False) -> DataFrame:
    """Word frequencies, case-sensitive or of lower-cased words: ``word, cnt``."""
    return _count(words(df, lower=lower), "word")


def long_word_count(df: DataFrame, min_length: int = 4) -> DataFrame:
    """Frequencies of lower-cased tokens of ``min_length`` or more characters."""
    w = words(df).filter(F.length("word") >= min_length).select(F.lower("word").alias("word"))
    return _count(w, "word")


def word_count_by_work(df: DataFrame) -> DataFrame:
    """Case-sensitive word frequencies per work: ``work, word, cnt``."""
    return _count(words(df, "work"), "work", "word")


def top_words(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-sensitive words with rank, ties kept."""
    return top_k_with_ties(word_count(df), k, "cnt").select("word", "cnt", "rnk")


def word_document_frequency(df: DataFrame) -> DataFrame:
    """Per lower-cased word: number of works it occurs in and total count.

    Aggregates (work, word) first, so each work contributes one row per
    word to the second aggregation.
    """
    per_work = _count(words(df, "work", lower=True), "work", "word")
    return per_work.groupBy("word").agg(
        F.count(F.lit(1)).alias("works"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def word_bigram_count(df: DataFrame) -> DataFrame:
    """Adjacent lower-cased token pairs within a line: ``first, second, cnt``."""
    # Exploded on its own first, the token array is built once for each line.
    lines = df.select(F.explode(F.array(F.transform(tokens(F.col(LINE)), F.lower))).alias("t"))
    after = F.greatest(F.array_size("t") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("t", 1, after).alias("first"), F.slice("t", 2, after).alias("second"))
    p = lines.select(F.inline(pairs))
    return _count(p, "first", "second")


def _tfidf(df: DataFrame) -> DataFrame:
    """``work, word, score`` for each lower-cased word of a work.

    tf = occurrences in the work / tokens of the work; df = works holding
    the word; N = works with a token; score = tf * ln(N / df).
    """
    tf = _count(words(df, "work", lower=True), "work", "word")
    work_tokens = tf.groupBy("work").agg(F.sum("cnt").alias("_work_tokens"))
    doc_freq = tf.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_works = work_tokens.select(F.count(F.lit(1))).scalar()
    return (
        tf.join(work_tokens, "work")
        .join(doc_freq, "word")
        .select(
            "work",
            "word",
            ((F.col("cnt") / F.col("_work_tokens")) * F.ln(n_works / F.col("_df"))).alias("score"),
        )
    )


def tfidf_top_words_per_work(df: DataFrame, k: int = 10) -> DataFrame:
    """Per work, the ``k`` lower-cased words with highest tf-idf, ties kept."""
    ranked = top_k_with_ties(_tfidf(df), k, "score", partition_by=["work"])
    return ranked.select("work", "word", "score", "rnk")


def distinct_word_count(df: DataFrame) -> DataFrame:
    """One row: ``tokens`` occurrences, distinct ``words``, non-null ``lines``."""
    per_line = df.filter(F.col(LINE).isNotNull()).select(F.size(tokens(F.col(LINE))).alias("_k"))
    totals = per_line.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("lines"),
    )
    distinct = word_count(df).agg(F.count(F.lit(1)).alias("words"))
    return totals.select("tokens", distinct.scalar().alias("words"), "lines")


def corpus_quality_summary(df: DataFrame) -> DataFrame:
    """Per work: all, null, empty, blank and CR-ended lines, tokens, longest line."""
    line = F.col(LINE)
    blank = (line != "") & (F.btrim(line, F.lit(CONTROL_CHARS)) == "")
    return df.groupBy("work").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line.isNull()).alias("null_lines"),
        F.count_if(line == "").alias("empty_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(line.endswith("\r")).alias("cr_lines"),
        F.coalesce(F.sum(F.array_size(tokens(line))), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.max(F.length(line)), F.lit(0)).cast("bigint").alias("max_chars"),
    )


# ---------------------------------------------------------------- vocabulary


def normalize_vocabulary(vocab: DataFrame, col: str = "entry", *keep: str) -> DataFrame:
    """Whole-line entries, control characters stripped, lower-cased, deduplicated.

    Returns ``*keep, word``; with ``keep`` (such as ``list_name``)
    entries are deduplicated within each value of those columns.
    """
    w = F.lower(strip_controls(F.col(col))).alias("word")
    return vocab.select(*keep, w).filter(F.col("word") != "").distinct()


def self_vocabulary(df: DataFrame) -> DataFrame:
    """The corpus used as its own vocabulary: each non-null line, normalized."""
    return normalize_vocabulary(df.filter(F.col(LINE).isNotNull()), LINE)


def vocabulary_word_count(df: DataFrame, vocabulary: DataFrame, *keys: str) -> DataFrame:
    """Occurrences of lower-cased tokens equal to a vocabulary entry: ``*keys, word, cnt``.

    ``vocabulary`` has a ``word`` column of normalized entries.  Duplicate
    entries never multiply counts (semi-join); unmatched entries give no
    row; phrases never match a single token.  Words are counted before the
    join, so a frequent word meets it as one row for each of ``keys``, and
    Spark chooses the join by the size of the vocabulary in bytes.
    """
    counts = _count(words(df, *keys, lower=True), *keys, "word")
    return counts.join(vocabulary.select("word"), "word", "left_semi").select(*keys, "word", "cnt")


def vocabulary_word_count_by_work(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Vocabulary word counts per work: ``work, word, cnt``."""
    return vocabulary_word_count(df, vocabulary, "work")


def vocabulary_misses(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Normalized entries equal to no lower-cased corpus token: ``word``."""
    counts = _count(words(df, lower=True), "word")
    return vocabulary.select("word").distinct().join(counts, "word", "left_anti")


def vocabulary_hits_per_list(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per list: distinct entries, entries matched, and token hits.

    ``vocab`` is the raw table (``list_name, entry``).  Hits count each
    token occurrence once per list holding it.
    """
    per_list = normalize_vocabulary(vocab, "entry", "list_name")
    counts = _count(words(df, lower=True), "word")
    hits = counts.join(per_list, "word").groupBy("list_name").agg(
        F.count(F.lit(1)).alias("matched"), F.sum("cnt").cast("bigint").alias("hits")
    )
    entries = per_list.groupBy("list_name").agg(F.count(F.lit(1)).alias("entries"))
    return entries.join(hits, "list_name", "left").select(
        "list_name",
        "entries",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def vocabulary_phrase_count(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Occurrences of vocabulary entries of two or more tokens: ``phrase, cnt``.

    ``vocab`` is the raw table (``entry``).  A phrase occurs where its tokens
    follow each other in a line, whatever stands between them; overlapping
    occurrences all count.  Lines are cut into runs as long as some phrase.
    """
    phrases = vocab.select(F.explode(F.array(F.transform(tokens(F.col("entry")), F.lower))).alias("t")).filter(F.size("t") >= 2)
    phrases = phrases.select(F.size("t").alias("n"), F.array_join("t", " ").alias("phrase")).distinct()
    lengths = sorted(r.n for r in phrases.select("n").distinct().collect())
    lines = df.select(F.explode(F.array(F.transform(tokens(F.col(LINE)), F.lower))).alias("t"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("t") >= n, F.sequence(F.lit(1), F.size("t") - n + 1))
        return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice("t", i, F.lit(n)), " ")), F.array().cast("array<string>"))

    every = F.flatten(F.array(*map(runs, lengths))) if lengths else F.array().cast("array<string>")
    return _count(lines.select(F.explode(every).alias("phrase")), "phrase").join(phrases.select("phrase"), "phrase", "left_semi")


def inverted_word_index(df: DataFrame) -> DataFrame:
    """Where each lower-cased word stands: ``word, work, cnt, line_nos`` (ascending)."""
    lines = _count(words(df, "work", "line_no", lower=True), "word", "work", "line_no")
    return lines.groupBy("word", "work").agg(
        F.sum("cnt").alias("cnt"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def similar_works(df: DataFrame, k: int = 5, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Per work the ``k`` works nearest in vocabulary: ``work, other_work, similarity, rnk``.

    The similarity is the cosine of the works' tf-idf weights.  Words of all
    works weigh nothing and are left out.  All pairs of works are compared,
    see :mod:`weblex.operators.similarity`.  Similarities that differ by
    rounding alone share a rank.  ``store`` keeps rows that are read several
    times.
    """
    weights = store(_tfidf(df).filter(F.col("score") > 0))
    near = nearest_works(weights, store(numbered_works(weights)), k)
    ranked = near.withColumn("_rounded", F.round("similarity", 12))
    return top_k_with_ties(ranked, k, "_rounded", partition_by=["work"]).drop("_rounded")
