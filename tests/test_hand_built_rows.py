"""Jobs on a few hand-built rows with the results written out."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from weblex.operators import logs, sketches, text
from weblex.operators.documents import decode_documents
from weblex.plans import archive_jobs, document_jobs, log_jobs
from weblex.sources.keyed_table import KeyedTable
from weblex.streaming.log_streams import streaming_hourly_request_windows

LOG = "line_id long, file_name string, line_no long, received_at timestamp, line string"


def line(ip="1.2.3.4", time="15/Jul/2023:14:10:00 +0000", request="GET /a/x.jpg HTTP/1.1", status="200", size="10", more=""):
    return f'{ip} - - [{time}] "{request}" {status} {size}{more}'


def log(spark, lines):
    at = dt.datetime(2023, 7, 15, 15)
    return spark.createDataFrame([(i, "f", i, at, x) for i, x in enumerate(lines)], LOG)


def tables(spark, scratch, lines):
    log(spark, lines).write.parquet(f"{scratch}/access_log.parquet")
    return scratch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


LINES = [
    line(),
    line(ip="host", request="get /api/u?q=1 HTTP/1.1", status="404", size="-", more=' "http://Ref.example/p" "agent"'),
    line(ip="host", request="POST /a HTTP/1.0", status="500", time="15/Aug/2023:00:59:59 +0530", size="7"),
    line(time="15/Aug/2023:00:10:00 +0530", request="GET /b.GIF HTTP/1.1", more=' "https://ref.example:80/" "x"'),
    # The last line has no time, so its later fields are read one place early.
    None, "", "short line", '9.9.9.9 - - [x] "-" 400 -',
]


@pytest.mark.parametrize(("build", "want"), [
    (logs.uri_count, [("/a", 1), ("/a/x.jpg", 1), ("/api/u?q=1", 1), ("/b.GIF", 1), ("-", 1)]),
    (logs.uri_path_prefix_count, [("/a", 2), ("/api", 1), ("/b.GIF", 1), ("", 1)]),
    (logs.requests_by_method, [("GET", 2), ("POST", 1), ("get", 1), ("00", 1)]),
    (logs.error_rate_by_uri_prefix, [("/a", 2, 1, 0.5), ("/api", 1, 1, 1.0), ("/b.GIF", 1, 0, 0.0), ("", 1, 1, 1.0)]),
    (logs.referer_domain_count, [("ref.example", 2)]),
    (logs.status_by_client, [("1.2.3.4", "200", 2), ("9.9.9.9", "400", 1)]),
    (logs.status_by_month, [(7, "200", 1), (7, "404", 1), (8, "200", 1), (8, "500", 1)]),
    (logs.image_requests_by_month, [(7, "jpg", 1), (7, "other", 1), (8, "gif", 1), (8, "other", 1)]),
    (logs.requests_by_month_and_hour, [(7, 14, 2), (8, 0, 2)]),
    (logs.client_first_last_seen, [
        ("1.2.3.4", dt.datetime(2023, 7, 15, 14, 10), dt.datetime(2023, 8, 14, 18, 40), 2),
        ("host", dt.datetime(2023, 7, 15, 14, 10), dt.datetime(2023, 8, 14, 19, 29, 59), 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_log_counts(spark, build, want):
    assert rows(build(log(spark, LINES))) == sorted(want)


def test_words_by_work(spark):
    df = spark.createDataFrame([("a", "The the cat"), ("a", None), ("b", "don't THE")], "work string, line string")
    assert rows(text.word_count_by_work(df)) == [("a", "The", 1), ("a", "cat", 1), ("a", "the", 1), ("b", "THE", 1), ("b", "don", 1), ("b", "t", 1)]
    vocabulary = spark.createDataFrame([("the",), ("don",), ("none",)], "word string")
    assert rows(text.vocabulary_word_count_by_work(df, vocabulary)) == [("a", "the", 2), ("b", "don", 1), ("b", "the", 1)]


def test_top_clients_hold_one_percent(spark):
    lines = [line(ip="1.1.1.1")] * 150 + [line(ip="2.2.2.2")] * 2 + [line(ip="3.3.3.3")] + [line(ip=f"4.4.4.{i}") for i in range(47)] + [line(ip="host")] * 50
    assert rows(sketches.approx_top_clients(log(spark, lines))) == [("1.1.1.1", 150.0), ("2.2.2.2", 2.0)]


def test_byte_sums_do_not_overflow_and_hours_are_utc(spark):
    df = log(spark, [line(size="9" * 18)] * 12 + [line(size="9" * 50)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    total = Decimal("9" * 18) * 12
    assert rows(logs.response_bytes_by_status(df)) == [("200", 13, total, 0)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = logs.hourly_bandwidth(df).selectExpr("unix_seconds(hour_start)", "requests", "bytes").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(int(dt.datetime(2023, 7, 15, 14, tzinfo=dt.timezone.utc).timestamp()), 13, total)]


def test_bucketed_reports_keep_any_client(spark, scratch):
    odd = ["a\rb", "c\u0085d", "e f", "g\th", ""]
    got = log_jobs.monthly_ip_report(spark, tables(spark, scratch, [line(ip=ip) for ip in odd]))
    assert rows(got) == sorted((7, ip, 1) for ip in odd)


def test_an_empty_log_gives_no_rows(spark, scratch):
    folder = tables(spark, scratch, [])
    for job in (log_jobs.monthly_ip_report, log_jobs.hourly_ip_report, document_jobs.export_collections_to_json, log_jobs.client_traffic_clusters,
                log_jobs.crawler_client_classifier):
        assert job(spark, folder).count() == 0


def test_only_single_json_objects_are_valid(spark):
    docs = {'{"ip":"a"}': True, ' {"ip":null, "x":[1,{}]}\n': True, "{}": True}
    bad = ['{"ip":"a"}{"ip":"b"}', '{"ip":"a"} }', '{"ip":"a",}', '{"ip":"a"},', '{"ip":"a"},{"ip":"b"}', '{"ip":"a"}] [{}', '{"ip":"a"}] }', '{"ip":"a"},"x":1',
           "[]", "null", '"a"', "1", "", " ", '{"ip":"a"', None]
    docs |= dict.fromkeys(bad, False)
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert {r.doc: r.valid for r in decode_documents(df).collect()} == docs


def test_archives_can_end_lines_at_line_feeds_alone(spark, scratch):
    with open(os.path.join(scratch, "in.txt"), "wb") as f:
        f.write(b"one\rtwo\nthree\t3\n\nlast\r\n")
    got = archive_jobs.archive_text(spark, f"{scratch}/in.txt", codec="snappy", line_end="\n")
    assert rows(got) == [(0, "one\rtwo"), (8, "three\t3"), (16, ""), (17, "last\r")]
    assert "PythonRDD" not in got._jdf.queryExecution().toString() and "ExistingRDD" not in got._jdf.queryExecution().toString()


def test_a_repeated_merge_writes_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "k")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert [table.merge(first), table.merge(first), table.merge(first.selectExpr("k + 1 k", "'b' v"))] == [1, 1, 2]
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, "b")]


def test_finished_windows_are_emitted_once_and_corrected(spark, scratch):
    source = f"{scratch}/log"

    def arrive(*lines):
        spark.createDataFrame([(i, "f", i, at, x) for i, at, x in lines], LOG).write.mode("append").parquet(source)
        streaming_hourly_request_windows(spark, "", f"{scratch}/out", source=source)
        path = f"{scratch}/out/finished_windows"
        return rows(spark.read.parquet(path)) if os.path.exists(path) else []

    start, noon = dt.datetime(2023, 7, 15, 14), dt.datetime(2023, 7, 17, 12)
    assert arrive((1, dt.datetime(2023, 7, 15, 15), line())) == []
    assert arrive((2, dt.datetime(2023, 7, 17, 15), None)) == [(start, 1)]
    assert arrive((3, noon, line(time="17/Jul/2023:11:00:00 +0000"))) == [(start, 1)]
    assert arrive((4, noon, line(time="15/Jul/2023:14:30:00 +0000"))) == [(start, 1), (start, 2)]
