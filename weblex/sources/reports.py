"""Sorted ``key<TAB>count`` text reports.

Reports are sorted ascending by key in UTF-8 byte order, Spark's default
string order.  By default the sort is a range-partitioned global sort, so
the part files, read in name order, form one sorted report and no single
task writes everything; ``single_file=True`` gives one file when a
consumer needs it.  Writing never overwrites an existing path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _report_lines(df: DataFrame, key: str, value: str, *extra: str) -> DataFrame:
    return df.select(
        *extra, key, F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")
    )


def write_counts(
    df: DataFrame, path: str, key: str, value: str = "cnt", *, single_file: bool = False
) -> None:
    """Write ``key<TAB>value`` lines sorted by key; fail if ``path`` exists."""
    lines = _report_lines(df, key, value)
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions(key)
    else:
        lines = lines.orderBy(key)
    lines.select("value").write.mode("errorifexists").text(path)


def write_bucketed_counts(
    df: DataFrame,
    path: str,
    bucket: str,
    key: str = "ip",
    value: str = "cnt",
    *,
    single_file_per_bucket: bool = False,
) -> None:
    """One sorted ``key<TAB>value`` report per bucket value, in ``bucket=V`` folders.

    Rows are range-partitioned on (bucket, key) and sorted within each
    task, so each folder holds name-ordered, sorted parts and a busy
    bucket is split over many tasks.  Empty buckets get no folder.
    """
    lines = _report_lines(df, key, value, bucket)
    if single_file_per_bucket:
        lines = lines.repartition(F.col(bucket))
    else:
        lines = lines.repartitionByRange(F.col(bucket), F.col(key))
    (
        lines.sortWithinPartitions(bucket, key)
        .select(bucket, "value")
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .text(path)
    )


def read_counts(spark: SparkSession, path: str, key: str, value: str = "cnt") -> DataFrame:
    """Read a report back as ``key, value`` (bigint); the count follows the last tab.

    Lines end at line feeds alone, so keys may hold any other character.
    """
    raw = spark.read.text(path, lineSep="\n")
    pattern = r"(?s)\A(.*)\t(-?[0-9]+)\z"
    cols = [c for c in raw.columns if c != "value"]
    return raw.select(
        *cols,
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).try_cast("bigint").alias(value),
    )


def read_bucketed_counts(spark: SparkSession, path: str, bucket: str, key: str = "ip") -> DataFrame:
    """Read a bucketed report back as ``bucket`` (int), ``key`` and ``cnt``; it may have no bucket."""
    rows = read_counts(spark, path, key)
    if bucket not in rows.columns:
        rows = rows.withColumn(bucket, F.lit(None))
    return rows.select(F.col(bucket).cast("int").alias(bucket), key, "cnt")
