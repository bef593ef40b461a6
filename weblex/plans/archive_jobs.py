"""Archive jobs: text files to SequenceFiles and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblex.session import fresh_path
from weblex.sources.sequence_files import (
    read_sequence_file,
    sequence_file_to_text,
    text_to_sequence_file,
)


def archive_text(spark: SparkSession, src: str, dst: str | None = None, *,
                 codec: str | None = None, line_end: str | None = None) -> DataFrame:
    """Archive the text files at ``src`` (folder or glob) keyed by byte offset.

    LF, CR and CRLF end a line unless ``line_end`` names what does.
    Returns the archive read back as ``offset, line``.
    """
    out = dst or fresh_path(spark, "sequence_archive")
    text_to_sequence_file(spark, src, out, codec=codec, line_end=line_end)
    return read_sequence_file(spark, out)


def export_archive(spark: SparkSession, src: str, dst: str | None = None) -> DataFrame:
    """Write each record of the archive at ``src`` as ``offset<TAB>line``; returns ``text``."""
    out = dst or fresh_path(spark, "archive_text")
    sequence_file_to_text(spark, src, out)
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "text")
