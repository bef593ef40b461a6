"""Word counts kept current over corpus lines.

:func:`streaming_word_count` follows a stream of corpus rows.
:class:`WordCountTable` is the batch form: merges of corpus batches of any
size and order into a persistent table, remembering which line ids were
merged so a resubmitted batch never counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators.text import word_count
from weblex.session import fresh_path
from weblex.sources import fs
from weblex.sources.tables import read_table, table_path
from weblex.streaming.sinks import latest_counts, run_counts
from weblex.streaming.sources import read_stream

_COMMIT = "_COMMITTED"


def streaming_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                         source: str | None = None, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Case-sensitive word counts over a stream of corpus rows: ``word, cnt``."""
    base = out_dir or fresh_path(spark, "streaming_word_count")
    stream = read_stream(spark, source or table_path(tables_dir, "corpus_lines"),
                         max_files_per_trigger=max_files_per_trigger)
    run_counts(word_count(stream.select("line")), f"{base}/counts",
               f"{base}/_checkpoint/counts").awaitTermination()
    return latest_counts(spark, f"{base}/counts", ["word"])


class WordCountTable:
    """Word counts merged batch by batch, each line id counted once.

    Layout: one folder per committed merge, ``v=N-<id>/counts`` (the full
    counts after the merge) and ``v=N-<id>/ids`` (the line ids that merge
    added), plus a commit marker.  The merged id set is the union of all
    committed ``ids`` folders, so each merge writes only its new ids.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        names = [n for n in fs.list_dir_names(self.spark, self.root) if n.startswith("v=")]
        done = [n for n in names if fs.exists(self.spark, f"{self.root}/{n}/{_COMMIT}")]
        return sorted(done, key=lambda n: int(n[2:].split("-", 1)[0]))

    def counts(self) -> DataFrame:
        versions = self._committed()
        if not versions:
            return self.spark.createDataFrame([], "word string, cnt bigint")
        return self.spark.read.parquet(f"{self.root}/{versions[-1]}/counts")

    def merged_ids(self) -> DataFrame | None:
        versions = self._committed()
        if not versions:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{v}/ids" for v in versions])

    def merge(self, batch: DataFrame) -> None:
        """Add the counts of lines in ``batch`` (``line_id, line``) not merged before."""
        versions = self._committed()
        lines = batch.select("line_id", "line").dropDuplicates(["line_id"])
        seen = self.merged_ids()
        if seen is not None:
            lines = lines.join(seen, "line_id", "left_anti")
        number = int(versions[-1][2:].split("-", 1)[0]) + 1 if versions else 1
        path = f"{self.root}/v={number:06d}-{uuid.uuid4().hex[:8]}"
        lines.select("line_id").write.parquet(f"{path}/ids")
        new_ids = self.spark.read.parquet(f"{path}/ids")
        new_lines = batch.select("line_id", "line").dropDuplicates(["line_id"]).join(
            new_ids, "line_id", "left_semi")
        total = self.counts().unionByName(word_count(new_lines)).groupBy("word").agg(
            F.sum("cnt").cast("bigint").alias("cnt"))
        total.write.parquet(f"{path}/counts")
        fs.write_marker(self.spark, f"{path}/{_COMMIT}")


def incremental_word_count(spark: SparkSession, tables_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Merge the corpus into a persistent word-count table; returns the table."""
    table = WordCountTable(spark, table_dir or fresh_path(spark, "word_count_table"))
    table.merge(read_table(spark, tables_dir, "corpus_lines", ["line_id", "line"]))
    return table.counts()
