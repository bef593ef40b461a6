"""Streaming jobs: a stop and restart mid-stream neither loses nor doubles rows.

The log table is split into several Parquet files.  The first half of
the files is streamed, the query stops, the rest arrive, and the query
restarts from its checkpoint; the final state must equal the batch job
over the whole table.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from weblex.operators import logs, text
from weblex.sources.tables import read_table
from weblex.streaming import log_streams, word_streams


def split_table(spark, scratch, name, parts=4, sf="sf0.001"):
    """Write the table as ``parts`` files (by line_id hash) into two folders' worth of paths."""
    df = read_table(spark, data_dir(sf), name)
    src = os.path.join(scratch, f"{name}_parts")
    (df.withColumn("_p", F.pmod(F.xxhash64("line_id"), F.lit(parts)))
       .repartition(parts, "_p").drop("_p").write.parquet(src))
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    return src, [os.path.join(src, f) for f in files]


def staged_source(scratch, files, name):
    """A folder that first holds half of the files, and a function adding the rest."""
    live = os.path.join(scratch, f"{name}_live")
    os.makedirs(live)
    half = len(files) // 2

    def add(fs):
        for f in fs:
            os.link(f, os.path.join(live, os.path.basename(f)))
    add(files[:half])
    return live, lambda: add(files[half:])


def run_twice(job, spark, scratch, table, **kw):
    _, files = split_table(spark, scratch, table)
    live, add_rest = staged_source(scratch, files, table)
    out = os.path.join(scratch, "out")
    first = job(spark, "", out, source=live, max_files_per_trigger=1, **kw)
    first.count()
    add_rest()
    return job(spark, "", out, source=live, max_files_per_trigger=1, **kw)


@pytest.mark.parametrize("job,batch", [
    (log_streams.streaming_ip_count, logs.ip_count),
    (log_streams.streaming_status_count, logs.status_field_count),
    (log_streams.streaming_image_counts, logs.image_request_count),
    (log_streams.streaming_monthly_ip_report, logs.ip_count_by_month),
], ids=["ip", "status", "image", "monthly"])
def test_log_counts_survive_restart(spark, scratch, job, batch):
    got = run_twice(job, spark, scratch, "access_log")
    want = batch(read_table(spark, data_dir("sf0.001"), "access_log"))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_dedup_and_quarantine_survive_restart(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    got = run_twice(log_streams.streaming_dedup_replays, spark, scratch, "access_log")
    assert rows_of(got) == rows_of(log.dropDuplicates(["line_id"]))


def test_quarantine_survives_restart(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    got = run_twice(log_streams.streaming_rejected_lines_quarantine, spark, scratch, "access_log")
    want = logs.rejected_lines(log, ("parse",)).select("line_id")
    assert sorted(r.line_id for r in got.collect()) == sorted(r.line_id for r in want.collect())


def test_quarantine_counts_fields_up_to_the_seventh(spark):
    """Leading and doubled spaces count as fields and trailing ones don't; only the start of a line is read."""
    lines = ["a b c d e f g", "a b c d e f", "a b c d e f   ", "      g", "      ", "", None, "a  b  c  d", "a  b  c ", "a b c d e f  h", "a b c d e f \n"]
    bad = log_streams._quarantine_rows(spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(lines)], "line_id long, file_name string, line_no long, line string"))
    assert sorted(r.line_id for r in bad.collect()) == [1, 2, 4, 5, 6, 8]
    assert "trim" not in bad._jdf.queryExecution().optimizedPlan().toString()


def test_load_with_restart_is_once_per_line_id(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    got = run_twice(log_streams.streaming_load_collection_with_restart, spark, scratch,
                    "access_log")
    want = logs.parsed_requests(log).dropDuplicates(["line_id"])
    assert got.count() == got.select("line_id").distinct().count()
    assert rows_of(got.select("line_id", "ip", "reqTime", "reqMethod", "reqURI")) == rows_of(want)


def test_resumable_monthly_load_batches(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    got = run_twice(log_streams.resumable_monthly_load, spark, scratch, "access_log",
                    batch_size=100)
    parsed = logs.parse_access_log(log).filter("month IS NOT NULL").dropDuplicates(["line_id"])
    assert got.count() == parsed.count() == got.select("line_id").distinct().count()
    store = os.path.join(scratch, "out", "store")
    assert sorted(d for d in os.listdir(store) if d.startswith("collection=")) == \
        [f"collection=LOG_{m:02d}" for m in range(1, 13)]
    for d in os.listdir(store):
        if d.startswith("collection="):
            for f in os.listdir(os.path.join(store, d)):
                if f.endswith(".json"):
                    with open(os.path.join(store, d, f)) as fh:
                        assert sum(1 for _ in fh) <= 100


def test_hourly_windows_dedupe_and_drop_late(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    got = run_twice(log_streams.streaming_hourly_request_windows, spark, scratch, "access_log")
    t = logs.timed_requests(log.dropDuplicates(["line_id"]))
    on_time = t.filter(F.col("received_at") <= F.col("instant") + F.expr("INTERVAL 48 HOURS"))
    want = on_time.groupBy(F.date_trunc("hour", "instant").alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"))
    assert rows_of(got) == rows_of(want)


def test_word_count_stream_survives_restart(spark, scratch):
    got = run_twice(word_streams.streaming_word_count, spark, scratch, "corpus_lines")
    want = text.word_count(read_table(spark, data_dir("sf0.001"), "corpus_lines"))
    assert rows_of(got) == rows_of(want)


def test_incremental_word_count_ignores_resubmitted_lines(spark, scratch):
    corpus = read_table(spark, data_dir("sf0.001"), "corpus_lines")
    table = word_streams.WordCountTable(spark, os.path.join(scratch, "wc"))
    a = corpus.filter(F.pmod(F.xxhash64("line_id"), F.lit(3)) == 0)
    b = corpus.filter(F.pmod(F.xxhash64("line_id"), F.lit(3)) != 0)
    table.merge(a)
    table.merge(a)
    table.merge(corpus)
    table.merge(b)
    assert rows_of(table.counts()) == rows_of(text.word_count(corpus))


def test_hourly_windows_emitted_once_final_in_arrival_order(spark, scratch):
    """Fed in received_at order, closed windows are written once and are exact."""
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    src = os.path.join(scratch, "ordered")
    ordered = log.withColumn("_day", F.date_trunc("week", "received_at"))
    ordered.repartition("_day").sortWithinPartitions("received_at").write.partitionBy(
        "_day").parquet(src)
    days = sorted(d for d in os.listdir(src) if d.startswith("_day="))
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    for i, d in enumerate(days):
        for f in os.listdir(os.path.join(src, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, d, f), os.path.join(live, f"{i:05d}-{f}"))
    out = os.path.join(scratch, "out")
    got = log_streams.streaming_hourly_request_windows(
        spark, "", out, source=live, max_files_per_trigger=1, emit_final=True)
    closed = {r.window_start: r.cnt for r in got.collect()}
    exact = {r.window_start: r.cnt for r in log_streams.streaming_hourly_request_windows(
        spark, "", os.path.join(scratch, "exact"), source=live).collect()}
    assert closed and len(closed) < len(exact)
    assert all(exact[w] == n for w, n in closed.items())
    assert got.count() == len(closed)
