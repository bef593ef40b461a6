"""Streaming outputs.

Running counts: a streaming aggregation in update mode hands each
micro-batch's changed groups to :func:`append_versions`, which appends
them with the micro-batch id.  A replayed micro-batch (after a crash)
appends the same values under the same id, so :func:`latest_counts`,
which keeps per key the row of the highest micro-batch id, reads the same
final state whatever happened.  Row outputs go to Spark's file sink,
whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def append_versions(path: str, partition_by: Sequence[str] = (),
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending changed rows tagged with the batch id.

    ``transform`` reshapes each micro-batch's rows first (a static
    DataFrame, so any operator applies).
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        if transform is not None:
            changed = transform(changed)
        w = changed.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return write


def latest_counts(spark: SparkSession, path: str, keys: Sequence[str],
                  values: Sequence[str] = ("cnt",)) -> DataFrame:
    """The current value per key: the row of the highest micro-batch id."""
    rows = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def run_counts(agg: DataFrame, out_path: str, checkpoint: str, *,
               partition_by: Sequence[str] = (),
               transform: Callable[[DataFrame], DataFrame] | None = None,
               once: bool = True) -> StreamingQuery:
    """Start an update-mode aggregation writing running counts to ``out_path``."""
    w = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_versions(out_path, partition_by, transform))
    )
    return (w.trigger(availableNow=True) if once else w).start()


def run_rows(rows: DataFrame, out_path: str, checkpoint: str, *, fmt: str = "parquet",
             partition_by: Sequence[str] = (), options: dict | None = None,
             once: bool = True) -> StreamingQuery:
    """Start an append-mode query writing rows to an exactly-once file sink."""
    w = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return (w.trigger(availableNow=True) if once else w).start(out_path)
