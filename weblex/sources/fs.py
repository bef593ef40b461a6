"""Folder operations on the cluster file system (HDFS, object stores, local).

Spark's DataFrame API has no call to create or list folders, so these go
through the Hadoop FileSystem of the session, the same one every reader
and writer uses.
"""

from __future__ import annotations

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def arrow_files(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a shared file or folder, for Python code in tasks."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("file://"):  # the rest is taken as it is, percent signs too
        return arrow_fs.LocalFileSystem(), uri[len("file://"):]
    return arrow_fs.FileSystem.from_uri(uri)
