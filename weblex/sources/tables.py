"""Input tables, one Parquet file (or folder) per table.

``access_log``    raw access-log lines as shipped: line_id, file_name,
                  line_no, received_at, line.
``corpus_lines``  lines of plain-text works: line_id, work, line_no, line.
``vocabulary``    lines of vocabulary list files: list_name, line_no, entry.
``request_json``  a dump of stored request documents: object_id,
                  collection, loaded_at, doc.

Only the requested columns are read (Parquet column pruning).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weblex.session import fresh_path

TABLE_COLUMNS = {
    "access_log": ("line_id", "file_name", "line_no", "received_at", "line"),
    "corpus_lines": ("line_id", "work", "line_no", "line"),
    "vocabulary": ("list_name", "line_no", "entry"),
    "request_json": ("object_id", "collection", "loaded_at", "doc"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    """The schema of a table (used to declare streaming sources)."""
    return spark.read.parquet(table_path(tables_dir, name)).schema


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
