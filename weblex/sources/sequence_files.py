"""Archive text files as Hadoop SequenceFiles of ``(offset, line)``.

An archive record's key is the 64-bit byte offset of the line in its
source file and its value is the line.  Writing keeps the records inside
the JVM, from Hadoop's text reader straight into the SequenceFile
writer: PySpark's own pair-RDD writer turns small Python ints into 32-bit
keys, which would change the archive's key type.  Reading takes codec and
types from each file's header, so plain and compressed archives read alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblex.session import fresh_path
from weblex.sources.text_files import (
    LONG_WRITABLE,
    SNAPPY,
    TEXT,
    TEXT_INPUT_FORMAT,
    hadoop_io,
    read_offset_lines,
    write_offset_lines,
)

SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
SEQUENCE_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
CODECS = {
    "snappy": SNAPPY,
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
}


def text_to_sequence_file(spark: SparkSession, src: str, dst: str, *,
                          codec: str | None = None, compression_type: str = "BLOCK",
                          line_end: str | None = None) -> None:
    """Convert text under ``src`` into a SequenceFile archive at ``dst``.

    Map-only: one archive file per input split, no shuffle.  ``codec``
    (``'snappy'``, ``'gzip'`` or ``'deflate'``) compresses with the given
    type (``BLOCK`` or ``RECORD``).  LF, CR and CRLF end a line unless
    ``line_end`` names what does.  Fails if ``dst`` exists.
    """
    jsc, conf, cls = hadoop_io(spark)
    if line_end:
        conf.set("textinputformat.record.delimiter", line_end)
    if codec:
        conf.set("mapreduce.output.fileoutputformat.compress", "true")
        conf.set("mapreduce.output.fileoutputformat.compress.codec", CODECS[codec])
        conf.set("mapreduce.output.fileoutputformat.compress.type", compression_type)
    else:
        conf.set("mapreduce.output.fileoutputformat.compress", "false")
    pairs = jsc.newAPIHadoopFile(src, cls(TEXT_INPUT_FORMAT), cls(LONG_WRITABLE), cls(TEXT), conf)
    pairs.saveAsNewAPIHadoopFile(dst, cls(LONG_WRITABLE), cls(TEXT),
                                 cls(SEQUENCE_OUTPUT_FORMAT), conf)


def text_to_compressed_sequence_file(spark: SparkSession, src: str, dst: str, *,
                                     codec: str = "snappy") -> None:
    """Block-compressed archive (Snappy by default); see :func:`text_to_sequence_file`."""
    text_to_sequence_file(spark, src, dst, codec=codec, compression_type="BLOCK")


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Records of a (plain or compressed) ``LongWritable, Text`` archive: ``offset, line``.

    They are exported as text first, so no record passes through Python.
    """
    out = fresh_path(spark, "archive-lines")
    write_offset_lines(spark, path, out, SEQUENCE_INPUT_FORMAT, compress=True)
    return read_offset_lines(spark, out)


def sequence_file_to_text(spark: SparkSession, src: str, dst: str) -> None:
    """Write each archive record as ``offset<TAB>line`` text, unquoted and untrimmed.

    Map-only and inside the JVM; codec and types come from each file's
    header.  Fails if ``dst`` exists.
    """
    write_offset_lines(spark, src, dst, SEQUENCE_INPUT_FORMAT)
