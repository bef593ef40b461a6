"""Access-log jobs over a stream of ``access_log`` rows.

Every function runs its query until all rows available now are processed
(``availableNow``), then returns the output as it stands.  Calling it
again with the same ``out_dir`` resumes from the checkpoint and processes
only rows that arrived since; a crash at any point is repaired the same
way.  ``source`` is a Parquet file, folder or glob of log rows; it
defaults to the ``access_log`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import documents as docs
from weblex.operators import logs
from weblex.session import fresh_path
from weblex.sources import fs
from weblex.sources.document_store import DEFAULT_BATCH_SIZE
from weblex.sources.tables import table_path
from weblex.streaming.session_stream import current_sessions, session_changes
from weblex.streaming.sinks import latest_counts, run_counts, run_rows
from weblex.streaming.sources import read_stream

# A request counts in its hourly window only if it arrived within this
# many hours of its request instant.
MAX_LATENESS_HOURS = 48


def _source(spark: SparkSession, tables_dir: str, source: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    path = source or table_path(tables_dir, "access_log")
    return read_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def _counts(spark, tables_dir, out_dir, source, max_files, name, build, keys, *,
            partition_by=(), transform=None, values=("cnt",)) -> DataFrame:
    base = out_dir or fresh_path(spark, name)
    agg = build(_source(spark, tables_dir, source, max_files))
    run_counts(agg, f"{base}/counts", f"{base}/_checkpoint/counts",
               partition_by=partition_by, transform=transform).awaitTermination()
    return latest_counts(spark, f"{base}/counts", keys, values)


def streaming_ip_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                       source: str | None = None, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """Requests per IPv4-shaped client, kept current: ``ip, cnt``."""
    return _counts(spark, tables_dir, out_dir, source, max_files_per_trigger,
                   "streaming_ip_count", lambda s: logs.ip_count(s.select("line")), ["ip"])


def streaming_status_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                           source: str | None = None, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Requests per HTTP status (field after the quoted request): ``status, cnt``."""
    return _counts(spark, tables_dir, out_dir, source, max_files_per_trigger,
                   "streaming_status_count",
                   lambda s: logs.status_field_count(s.select("line")), ["status"])


def _image_totals(stream: DataFrame) -> DataFrame:
    cat = stream.select(logs.image_category(F.col("line")).alias("c"))
    return cat.agg(*[F.count_if(F.col("c") == F.lit(n)).alias(n) for n in logs.IMAGE_CATEGORIES])


def streaming_image_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                           source: str | None = None, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """The jpg, gif and other counters, kept current: always three rows."""
    def unpivot(df: DataFrame) -> DataFrame:
        return df.unpivot([], list(logs.IMAGE_CATEGORIES), "category", "cnt")
    return _counts(spark, tables_dir, out_dir, source, max_files_per_trigger,
                   "streaming_image_counts", _image_totals, ["category"], transform=unpivot)


def streaming_monthly_ip_report(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None, *, source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per (month, client), written per month; rejected rows quarantined."""
    base = out_dir or fresh_path(spark, "streaming_monthly_ip_report")
    stream = _source(spark, tables_dir, source, max_files_per_trigger)
    quarantine = logs.rejected_lines(stream.select("line_id", "line"), ("month",))
    q = run_rows(quarantine, f"{base}/quarantine", f"{base}/_checkpoint/quarantine")
    counts = _counts(spark, tables_dir, base, source, max_files_per_trigger, "monthly_counts",
                     lambda s: logs.ip_count_by_month(s.select("line_id", "line")),
                     ["month", "ip"], partition_by=("month",))
    q.awaitTermination()
    return counts


def _on_time_requests(stream: DataFrame) -> DataFrame:
    t = logs.timed_requests(stream.select("line_id", "received_at", "line"))
    return t.filter(F.col("received_at")
                    <= F.col("instant") + F.expr(f"INTERVAL {MAX_LATENESS_HOURS} HOURS"))


def streaming_hourly_request_windows(spark: SparkSession, tables_dir: str,
                                     out_dir: str | None = None, *, source: str | None = None,
                                     max_files_per_trigger: int | None = None,
                                     emit_final: bool = False) -> DataFrame:
    """Requests per UTC hour of request instant; replays once, very late rows out.

    A row is too late when it arrived more than ``MAX_LATENESS_HOURS``
    after its instant; that test uses the row alone, so the result does
    not depend on arrival order.

    By default every window stays open: replays are removed by line_id
    in operator state and each micro-batch writes the windows it changed,
    so the final state is exact whatever order rows arrive in.  Beside it,
    ``finished_windows`` gets each window once it is over, see
    :func:`emit_finished_windows`.

    With ``emit_final=True`` a watermark of ``MAX_LATENESS_HOURS`` on the
    request instant closes windows: each window is written once, when it
    can no longer change, and dedup state for a line is evicted with its
    window.  This is exact when rows arrive in ``received_at`` order (the
    order a shipper delivers them); windows still open at the end of the
    input are not written yet.
    """
    base = out_dir or fresh_path(spark, "streaming_hourly_request_windows")
    stream = _source(spark, tables_dir, source, max_files_per_trigger)
    if emit_final:
        on_time = _on_time_requests(stream).withWatermark(
            "instant", f"{MAX_LATENESS_HOURS} hours")
        # Copies share line_id and instant, so keying on both lets the
        # watermark evict each line's dedup state.
        once = on_time.dropDuplicates(["line_id", "instant"])
        windows = once.groupBy(F.window("instant", "1 hour").alias("w")).count().select(
            F.col("w.start").alias("window_start"), F.col("count").alias("cnt"))
        run_rows(windows, f"{base}/final_windows",
                 f"{base}/_checkpoint/final_windows").awaitTermination()
        return spark.read.parquet(f"{base}/final_windows")

    def build(s: DataFrame) -> DataFrame:
        once = _on_time_requests(s).select("line_id", "instant").dropDuplicates(["line_id"])
        return once.groupBy(F.window("instant", "1 hour").alias("w")).count()

    def flatten(df: DataFrame) -> DataFrame:
        return df.select(F.col("w.start").alias("window_start"), F.col("count").alias("cnt"))

    windows = _counts(spark, tables_dir, base, source, max_files_per_trigger,
                      "streaming_hourly_request_windows", build, ["window_start"], transform=flatten)
    arrivals = _source(spark, tables_dir, source, max_files_per_trigger).agg(F.max("received_at").alias("latest"))
    run_counts(arrivals, f"{base}/arrivals", f"{base}/_checkpoint/arrivals").awaitTermination()
    emit_finished_windows(spark, windows, spark.read.parquet(f"{base}/arrivals"), f"{base}/finished_windows")
    return windows


def emit_finished_windows(spark: SparkSession, windows: DataFrame, arrivals: DataFrame, path: str) -> None:
    """Append to ``path`` the windows that can hardly change any more.

    That is so once some row arrived ``MAX_LATENESS_HOURS`` or more after
    the end of a window.  A window that is there already is written again
    only if its count has changed since.
    """
    latest = arrivals.agg(F.max("latest")).first()[0]
    finished = windows.filter(F.col("window_start") + F.expr(f"INTERVAL {MAX_LATENESS_HOURS + 1} HOURS") <= F.lit(latest))
    if fs.exists(spark, path):
        finished = finished.join(spark.read.parquet(path), ["window_start", "cnt"], "left_anti")
    if not finished.isEmpty():
        finished.write.mode("append").parquet(path)


def streaming_dedup_replays(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                            source: str | None = None, max_files_per_trigger: int | None = None
                            ) -> DataFrame:
    """Pass each line_id through once; the output table is append-only.

    The set of seen line ids is operator state in the checkpoint, so a
    replay is caught however far it arrives from its original.
    """
    base = out_dir or fresh_path(spark, "streaming_dedup_replays")
    stream = _source(spark, tables_dir, source, max_files_per_trigger)
    run_rows(stream.dropDuplicates(["line_id"]), f"{base}/lines",
             f"{base}/_checkpoint/lines").awaitTermination()
    return spark.read.parquet(f"{base}/lines")


def _quarantine_rows(stream: DataFrame) -> DataFrame:
    # A seventh field is there if anything but spaces follows the sixth space.
    bad = F.col("line").isNull() | ~F.col("line").rlike(r"\A(?:[^ ]*+ ){6} *+[^ ]")
    return stream.filter(bad).select("line_id", "file_name", "line_no", "line")


def streaming_rejected_lines_quarantine(spark: SparkSession, tables_dir: str,
                                        out_dir: str | None = None, *,
                                        source: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append rows with a null line or under seven fields to a quarantine table."""
    base = out_dir or fresh_path(spark, "streaming_quarantine")
    stream = _source(spark, tables_dir, source, max_files_per_trigger)
    run_rows(_quarantine_rows(stream), f"{base}/quarantine",
             f"{base}/_checkpoint/quarantine").awaitTermination()
    return spark.read.parquet(f"{base}/quarantine")


def _stream_load(spark, tables_dir, out_dir, source, max_files, name, monthly, batch_size):
    base = out_dir or fresh_path(spark, name)
    store = f"{base}/store"
    collections = docs.MONTHLY_COLLECTIONS if monthly else (docs.ACCESS_LOG,)
    for c in collections:
        fs.make_dirs(spark, f"{store}/collection={c}")
    stream = _source(spark, tables_dir, source, max_files)
    routed = (docs.monthly_documents if monthly else docs.access_log_documents)(
        stream.select("line_id", "line"), keep=("line_id",))
    once = routed.dropDuplicates(["line_id"])
    q1 = run_rows(_quarantine_rows(stream), f"{base}/quarantine", f"{base}/_checkpoint/quarantine")
    q2 = run_rows(once, store, f"{base}/_checkpoint/store", fmt="json",
                  partition_by=("collection",), options={"maxRecordsPerFile": batch_size})
    q1.awaitTermination()
    q2.awaitTermination()
    schema = "line_id bigint, " + ", ".join(f"{f} string" for f in docs.REQUEST_FIELDS) \
        + ", collection string"
    return spark.read.schema(schema).json(store).select(
        "line_id", "collection", *docs.REQUEST_FIELDS)


def streaming_load_collection_with_restart(spark: SparkSession, tables_dir: str,
                                           out_dir: str | None = None, *,
                                           source: str | None = None,
                                           max_files_per_trigger: int | None = None,
                                           batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Load parsed requests into ``ACCESS_LOG`` exactly once per line_id across restarts."""
    return _stream_load(spark, tables_dir, out_dir, source, max_files_per_trigger,
                        "streaming_access_log_load", False, batch_size)


def resumable_monthly_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                           source: str | None = None, max_files_per_trigger: int | None = None,
                           batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Monthly document load that resumes after the last committed batch.

    Progress is the stream checkpoint; each document carries its line_id
    as identity and each line_id is loaded at most once; every batch file
    holds at most ``batch_size`` documents.
    """
    return _stream_load(spark, tables_dir, out_dir, source, max_files_per_trigger,
                        "resumable_monthly_load", True, batch_size)


def streaming_client_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                              source: str | None = None, max_files_per_trigger: int | None = None,
                              gap_minutes: int = 30, lateness: str = "60 days") -> DataFrame:
    """Client sessions split at gaps over ``gap_minutes``, kept current as log rows arrive.

    Replays count once.  Requests may arrive in any order, up to
    ``lateness`` behind the latest one; then their session is closed.  All
    changes stay in ``changes`` under the output folder.
    """
    base = out_dir or fresh_path(spark, "streaming_client_sessions")
    stream = _source(spark, tables_dir, source, max_files_per_trigger)
    timed = logs.timed_requests(stream.select("line_id", "line")).select("line_id", "ip", "instant").dropDuplicates(["line_id"])
    run_rows(session_changes(timed, gap_minutes, lateness), f"{base}/changes", f"{base}/_checkpoint/changes").awaitTermination()
    return current_sessions(spark.read.parquet(f"{base}/changes"))
