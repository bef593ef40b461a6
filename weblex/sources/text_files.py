"""Plain text files: one row per line.

LF, CR and CRLF all end a line, and compressed files are decoded by
extension, as in Hadoop's text input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators.text import normalize_vocabulary
from weblex.session import fresh_path

TEXT_INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
TEXT_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.TextOutputFormat"
LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
SNAPPY = "org.apache.hadoop.io.compress.SnappyCodec"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of a file, folder or glob as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def hadoop_io(spark: SparkSession) -> tuple:
    """The JVM handles for Hadoop's typed file formats: context, a copy of
    the configuration, and a function from a class name to the class."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())

    def cls(name: str):
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        return jvm.java.lang.Class.forName(name, True, loader)

    return sc._jsc, conf, cls


def write_offset_lines(spark: SparkSession, src: str, dst: str, input_format: str = TEXT_INPUT_FORMAT, *, compress: bool = False) -> None:
    """Write records of ``(offset, line)`` as ``offset<TAB>line`` text, inside the JVM.

    ``compress`` makes Snappy files, a third of the size, for text that only
    :func:`read_offset_lines` reads.
    """
    jsc, conf, cls = hadoop_io(spark)
    conf.set("mapreduce.output.fileoutputformat.compress", str(compress).lower())
    conf.set("mapreduce.output.fileoutputformat.compress.codec", SNAPPY)
    pairs = jsc.newAPIHadoopFile(src, cls(input_format), cls(LONG_WRITABLE), cls(TEXT), conf)
    pairs.saveAsNewAPIHadoopFile(dst, cls(LONG_WRITABLE), cls(TEXT), cls(TEXT_OUTPUT_FORMAT), conf)


def read_offset_lines(spark: SparkSession, path: str) -> DataFrame:
    """``offset, line`` from ``offset<TAB>line`` text; only a line feed ends a line."""
    value = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        F.substring_index(value, "\t", 1).cast("bigint").alias("offset"), F.substr(value, F.instr(value, "\t") + 1).alias("line"))


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the byte offset where each starts in its file: ``offset, line``.

    Spark's text source carries no offsets, so Hadoop's text reader writes
    them out beside the lines first.  Offsets restart at 0 in every file.
    """
    out = fresh_path(spark, "offset-lines")
    write_offset_lines(spark, path, out, compress=True)
    return read_offset_lines(spark, out)


def read_vocabulary(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Vocabulary list files as one clean set: ``word``.

    Each whole line is an entry: control characters stripped at both ends,
    lower-cased, blanks dropped, deduplicated across all files.
    """
    return normalize_vocabulary(read_lines(spark, paths), "line")
