"""Table rows as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weblex.sources.tables import table_path


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB unless the session names a provider.

    Dedup state holds every line id seen, so it grows with the data; the
    default provider keeps it all on the JVM heap, RocksDB keeps it on
    local disk with a bounded cache.  A query records its provider in its
    checkpoint, so a restarted query keeps the one it started with.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_STORE_KEY, default) == default:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The stream source lists a folder; a single file is given as a one-item
    glob (``{name}``) so that it is listed like one.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream the Parquet files at ``path`` (file, folder or glob), schema from the files."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, *,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name),
                       max_files_per_trigger=max_files_per_trigger)
