"""The classic jobs over text files: ``job input output [argument]``.

Each function reads plain (or compressed) text files, runs the same
operators as the table jobs and writes the same outputs.  They are also
reachable from the command line, see ``weblex.__main__``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import documents as docs
from weblex.operators import logs, text
from weblex.plans.log_jobs import write_reports
from weblex.sources.document_store import (
    DEFAULT_BATCH_SIZE,
    JsonCollectionStore,
    load_requests,
    load_requests_by_month,
)
from weblex.sources.reports import read_bucketed_counts, read_counts, write_bucketed_counts, write_counts
from weblex.sources.sequence_files import (
    sequence_file_to_text,
    text_to_compressed_sequence_file,
    text_to_sequence_file,
)
from weblex.sources.text_files import read_lines, read_vocabulary

REJECTED = "_rejected"


def _lines(spark: SparkSession, src: str) -> DataFrame:
    return read_lines(spark, src)


def word_count(spark: SparkSession, src: str, dst: str, *, single_file: bool = False
               ) -> DataFrame:
    """Case-sensitive word counts, written as a sorted ``word<TAB>cnt`` report."""
    write_counts(text.word_count(_lines(spark, src)), dst, "word", single_file=single_file)
    return read_counts(spark, dst, "word")


def long_word_count(spark: SparkSession, src: str, dst: str, *, min_length: int = 4,
                    single_file: bool = False) -> DataFrame:
    """Lower-cased counts of words of ``min_length`` or more characters."""
    counts = text.long_word_count(_lines(spark, src), min_length)
    write_counts(counts, dst, "word", single_file=single_file)
    return read_counts(spark, dst, "word")


def vocabulary_word_count(spark: SparkSession, src: str, dst: str,
                          vocabulary: str | list[str] | None = None, *,
                          single_file: bool = False) -> DataFrame:
    """Counts of lower-cased words found in vocabulary files (the corpus itself by default)."""
    corpus = _lines(spark, src)
    counts = text.vocabulary_word_count(corpus, read_vocabulary(spark, vocabulary or src))
    write_counts(counts, dst, "word", single_file=single_file)
    return read_counts(spark, dst, "word")


def ip_count(spark: SparkSession, src: str, dst: str, *, single_file: bool = False
             ) -> DataFrame:
    """Requests per IPv4-shaped client, written as ``ip<TAB>cnt``."""
    write_counts(logs.ip_count(_lines(spark, src)), dst, "ip", single_file=single_file)
    return read_counts(spark, dst, "ip")


def status_count(spark: SparkSession, src: str, dst: str, code: str = "200", *,
                 mode: str = "token") -> DataFrame:
    """Lines with the requested status, written as ``code<TAB>cnt``; rejects beside it."""
    lines = _lines(spark, src)
    write_counts(logs.status_count(lines, code, mode), dst, "status", single_file=True)
    logs.rejected_lines(lines, ("status",), keep=()).write.parquet(f"{dst}/{REJECTED}")
    return read_counts(spark, dst, "status")


def all_reports(spark: SparkSession, src: str, dst: str, *, strict: bool = False) -> DataFrame:
    """Every count report of the log at once; see :func:`weblex.plans.log_jobs.write_reports`."""
    lines = _lines(spark, src).select(F.monotonically_increasing_id().alias("line_id"), "line")
    return write_reports(spark, lines, dst, strict=strict)


def image_count(spark: SparkSession, src: str) -> DataFrame:
    """The jpg, gif and other request counts (three rows)."""
    return logs.image_request_count(_lines(spark, src))


def _bucket_report(spark: SparkSession, src: str, dst: str, bucket: str) -> DataFrame:
    lines = _lines(spark, src)
    counts = logs.bucket_requests(lines, bucket).groupBy(bucket, "ip").count() \
        .withColumnRenamed("count", "cnt")
    write_bucketed_counts(counts, dst, bucket)
    logs.rejected_lines(lines, (bucket,), keep=()).write.parquet(f"{dst}/{REJECTED}")
    return read_bucketed_counts(spark, dst, bucket)


def month_log(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Requests per client per month, one ip-sorted report per month."""
    return _bucket_report(spark, src, dst, "month")


def time_log(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Requests per client per hour of day, one ip-sorted report per hour."""
    return _bucket_report(spark, src, dst, "hour")


def create_sequence_file(spark: SparkSession, src: str, dst: str, *,
                         codec: str | None = None) -> None:
    """Archive text files as ``(offset, line)`` SequenceFiles (``codec='snappy'`` to compress)."""
    if codec:
        text_to_compressed_sequence_file(spark, src, dst, codec=codec)
    else:
        text_to_sequence_file(spark, src, dst)


def read_sequence_file_as_text(spark: SparkSession, src: str, dst: str) -> None:
    """Write each archive record as ``offset<TAB>line``."""
    sequence_file_to_text(spark, src, dst)


def access_log_load(spark: SparkSession, src: str, store_root: str, *,
                    batch_size: int = DEFAULT_BATCH_SIZE) -> str:
    """Append parsed requests to ``ACCESS_LOG`` in a JSON collection store; returns the run id."""
    store = JsonCollectionStore(spark, store_root, docs.REQUEST_FIELDS)
    lines = _lines(spark, src)
    run = load_requests(logs.parse_access_log(lines, keep=()), store, batch_size=batch_size)
    logs.rejected_lines(lines, ("parse",), keep=()).write.parquet(
        f"{store_root}/{REJECTED}/load={run}")
    return run


def month_log_load(spark: SparkSession, src: str, store_root: str, *,
                   batch_size: int = DEFAULT_BATCH_SIZE) -> str:
    """Route parsed requests to ``LOG_01`` ... ``LOG_12``; returns the run id."""
    store = JsonCollectionStore(spark, store_root, docs.REQUEST_FIELDS)
    lines = _lines(spark, src)
    run = load_requests_by_month(logs.parse_access_log(lines, keep=()), store,
                                 batch_size=batch_size)
    logs.rejected_lines(lines, ("parse",), keep=()).write.parquet(
        f"{store_root}/{REJECTED}/load={run}")
    return run
