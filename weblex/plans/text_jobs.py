"""Word-frequency and vocabulary jobs over the ``corpus_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblex.operators import search, sketches, spelling, text
from weblex.session import fresh_path
from weblex.sources.reports import read_counts, write_counts
from weblex.sources.tables import read_table, stored


def _corpus(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines", [*cols, "line"])


def _vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.normalize_vocabulary(read_table(spark, tables_dir, "vocabulary", ["entry"]))


def _report(spark: SparkSession, counts: DataFrame, name: str, out_dir: str | None,
            single_file: bool) -> DataFrame:
    out = out_dir or fresh_path(spark, name)
    write_counts(counts, out, "word", single_file=single_file)
    return read_counts(spark, out, "word")


def word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                      single_file: bool = False) -> DataFrame:
    """Count every token case-sensitively and write a sorted ``word<TAB>cnt`` report."""
    counts = text.word_count(_corpus(spark, tables_dir))
    return _report(spark, counts, "word_count_report", out_dir, single_file)


def long_word_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                           min_length: int = 4, single_file: bool = False) -> DataFrame:
    """Count lower-cased tokens of four or more characters into a sorted report."""
    counts = text.long_word_count(_corpus(spark, tables_dir), min_length)
    return _report(spark, counts, "long_word_count_report", out_dir, single_file)


def vocabulary_word_count_report(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None, *,
                                 single_file: bool = False) -> DataFrame:
    """Count lower-cased tokens found in the vocabulary lists into a sorted report."""
    vocab = _vocabulary(spark, tables_dir)
    counts = text.vocabulary_word_count(_corpus(spark, tables_dir), vocab)
    return _report(spark, counts, "vocabulary_word_count_report", out_dir, single_file)


def self_vocabulary_word_count_report(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None, *,
                                      single_file: bool = False) -> DataFrame:
    """The corpus as its own vocabulary: count tokens that also stand alone as a line."""
    corpus = _corpus(spark, tables_dir)
    counts = text.vocabulary_word_count(corpus, text.self_vocabulary(corpus))
    return _report(spark, counts, "self_vocabulary_word_count_report", out_dir, single_file)


def normalized_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vocabulary lists as one clean set of entries: ``word``."""
    return _vocabulary(spark, tables_dir)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``line_id, pos, word``."""
    return text.tokenize(_corpus(spark, tables_dir, "line_id"))


def word_count_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word frequencies per work."""
    return text.word_count_by_work(_corpus(spark, tables_dir, "work"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-sensitive words with rank, ties kept."""
    return text.top_words(_corpus(spark, tables_dir), k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased word: works it occurs in and total occurrences."""
    return text.word_document_frequency(_corpus(spark, tables_dir, "work"))


def word_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of adjacent lower-cased word pairs within a line."""
    return text.word_bigram_count(_corpus(spark, tables_dir))


def tfidf_top_words_per_work(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each work's ``k`` most characteristic words by tf-idf, ties kept."""
    return text.tfidf_top_words_per_work(_corpus(spark, tables_dir, "work"), k)


def vocabulary_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized vocabulary entries that match no corpus word."""
    vocab = _vocabulary(spark, tables_dir)
    return text.vocabulary_misses(_corpus(spark, tables_dir), vocab)


def vocabulary_word_count_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary word counts per work."""
    vocab = _vocabulary(spark, tables_dir)
    return text.vocabulary_word_count_by_work(_corpus(spark, tables_dir, "work"), vocab)


def vocabulary_hits_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary list: entries, entries matched and token hits."""
    raw = read_table(spark, tables_dir, "vocabulary", ["list_name", "entry"])
    return text.vocabulary_hits_per_list(_corpus(spark, tables_dir), raw)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: token occurrences, distinct words and non-null lines."""
    return text.distinct_word_count(_corpus(spark, tables_dir))


def corpus_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per work: null, empty, blank and CR-ended lines, tokens, longest line."""
    return text.corpus_quality_summary(_corpus(spark, tables_dir, "work"))


def approx_distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct case-sensitive words (HLL sketch)."""
    return sketches.approx_distinct_word_count(_corpus(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of all token occurrences."""
    return sketches.approx_top_words(_corpus(spark, tables_dir), share)


def vocabulary_phrase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of vocabulary entries of several words, such as ``of the``."""
    return text.vocabulary_phrase_count(
        _corpus(spark, tables_dir), read_table(spark, tables_dir, "vocabulary", ["entry"]))


def inverted_word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an index of where each word stands, and return it.

    Its files are ranges of words, sorted, so a reader that filters on
    ``word`` skips all but the part that can hold it.
    """
    out = out_dir or fresh_path(spark, "word-index")
    index = text.inverted_word_index(_corpus(spark, tables_dir, "work", "line_no"))
    index.orderBy("word", "work").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def similar_works(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each work, the ``k`` works most like it in vocabulary, ties kept."""
    return text.similar_works(_corpus(spark, tables_dir, "work"), k, lambda df: stored(df, "similar-works"))


def vocabulary_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For vocabulary entries that never occur, the corpus words they may be a misspelling of."""
    counts = text.word_count(_corpus(spark, tables_dir), lower=True)
    misses = _vocabulary(spark, tables_dir).join(counts, "word", "left_anti")
    return spelling.spelling_suggestions(misses, counts)


def ranked_line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten corpus lines that fit each vocabulary entry of several words best."""
    queries = search.phrase_queries(read_table(spark, tables_dir, "vocabulary", ["entry"]))
    return search.ranked_line_search(_corpus(spark, tables_dir, "line_id"), queries)
