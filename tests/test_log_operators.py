"""Log operators on hand-built lines covering the positional rules.

Each case lists what every job makes of one line: the IPv4 client, the
status token, the image category, month, hour and the parsed record.
None means the job skips the line; "REJECT" means the job lists it as
rejected instead of failing.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from weblex.functions import has_two_pieces, image_category, request_target, status_token, word_pieces
from weblex.operators import logs

R = "REJECT"
CASES = [
    ('10.0.0.1 - - [15/Jul/2009:14:58:59 -0700] "GET /index.html HTTP/1.1" 200 512',
     "10.0.0.1", "200", "other", 7, 14, ["10.0.0.1", "15/Jul/2009:14:58:59", "GET", "/index.html"]),
    ('10.0.0.1 - - [01/Jul/2010:14:00:00 -0700] "GET /a.JPG HTTP/1.1" 200 10',
     "10.0.0.1", "200", "jpg", 7, 14, ["10.0.0.1", "01/Jul/2010:14:00:00", "GET", "/a.JPG"]),
    ('10.0.0.2 - - [31/Dec/2009:23:59:59 -0700] "GET /b.gif HTTP/1.1" 304 -',
     "10.0.0.2", "1", "gif", 12, 23, ["10.0.0.2", "31/Dec/2009:23:59:59", "GET", "/b.gif"]),
    ('10.0.0.2 - - [01/Jan/2010:00:00:00 +0900] "POST /c.jpg?w=1 HTTP/1.0" 404 7',
     "10.0.0.2", "404", "other", 1, 0, ["10.0.0.2", "01/Jan/2010:00:00:00", "POST", "/c.jpg?w=1"]),
    ('host.example - - [02/Feb/2010:05:00:00 +0000] "GET /d.png HTTP/1.1" 200 9',
     None, "200", "other", 2, 5, ["host.example", "02/Feb/2010:05:00:00", "GET", "/d.png"]),
    ('999.1.1.1 - - [03/Mar/2010:06:00:00 +0000] "GET / HTTP/1.1" 200 9 "-" "Agent/5.0"',
     "999.1.1.1", "5", "other", 3, 6, ["999.1.1.1", "03/Mar/2010:06:00:00", "GET", "/"]),
    ('10.0.0.3 - - [03/jul/2010:24:00:00 +0000] "GET /e.jpeg HTTP/1.1" 500 0',
     "10.0.0.3", "500", "other", None, None, ["10.0.0.3", "03/jul/2010:24:00:00", "GET", "/e.jpeg"]),
    ('10.0.0.3 - - [04/Apr/2010:07:00:00 +0000] "-" 408 0',
     "10.0.0.3", "408", None, 4, 7, ["10.0.0.3", "04/Apr/2010:07:00:00", '-"', "408"]),
    ('10.0.0.4 - - - - "GET /f.gif HTTP/1.1" 200 3',
     "10.0.0.4", "200", "gif", None, None, ["10.0.0.4", "", "GET", "/f.gif"]),
    ("10.0.0.5 - - [05/May", "10.0.0.5", "05", None, 5, R, R),
    ("10.0.0.6 - -  ", None, "0", None, R, R, R),
    ("", None, R, None, R, R, R),
    ("   ", None, R, None, None, None, R),
    (' 10.0.0.7 - - [06/Jun/2010:08:00:00 +0000] "GET / HTTP/1.1" 200 1',
     "10.0.0.7", "200", "other", None, None, ["", "", "0000]", '"GET']),
    ("-x", None, "", None, R, R, R),
    ('10.0.0.8 - - [07/Aug/10:09 +0000] "GET " 400 0',
     "10.0.0.8", "400", None, 8, R, ["10.0.0.8", "07/Aug/10:09", "GET", '"']),
    (None, None, R, None, R, R, R),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i, f"/logs/f{i % 2}", i, dt.datetime(2024, 1, 1), c[0]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string")


def expected(col):
    return {i: c[col] for i, c in enumerate(CASES)}


def test_ipv4_clients(spark, log):
    got = {r.line_id: r.ip for r in logs.filter_ipv4_requests(log).collect()}
    assert got == {i: v for i, v in expected(1).items() if v is not None}


def test_status_token(spark, log):
    from weblex.functions import status_token

    got = {r.line_id: r.s for r in log.select("line_id", status_token("line").alias("s")).collect()}
    want = {i: (None if v == R else v) for i, v in expected(2).items()}
    assert got == want
    counts = {r.status: r.cnt for r in logs.status_count(log, "200").collect()}
    assert counts == {"200": 5}
    assert logs.status_count(log, "777").count() == 0


def test_image_categories_always_three_rows(spark, log):
    got = {r.category: r.cnt for r in logs.image_request_count(log).collect()}
    want = {"jpg": 0, "gif": 0, "other": 0}
    for v in expected(3).values():
        if v:
            want[v] += 1
    assert got == want
    none = logs.image_request_count(log.filter("line_id < 0"))
    assert {r.category: r.cnt for r in none.collect()} == {"jpg": 0, "gif": 0, "other": 0}


def test_month_and_hour_buckets(spark, log):
    b = {r.line_id: (r.month, r.hour) for r in logs.request_time_buckets(log).collect()}
    for i, case in enumerate(CASES):
        month, hour = case[4], case[5]
        if i in b:
            assert b[i][0] == (None if month == R else month), case[0]
            assert b[i][1] == (None if hour == R else hour), case[0]


def test_parsed_records(spark, log):
    got = {r.line_id: [r.ip, r.reqTime, r.reqMethod, r.reqURI]
           for r in logs.parsed_requests(log).collect()}
    want = {i: v for i, v in expected(6).items() if v != R}
    assert got == want


def test_rejected_lines_per_job_and_law(spark, log):
    rej = logs.rejected_lines(log)
    got = {}
    for r in rej.collect():
        got.setdefault(r.job, set()).add(r.line_id)
    assert got["parse"] == {i for i, v in expected(6).items() if v == R}
    assert got["month"] == {i for i, v in expected(4).items() if v == R}
    assert got["hour"] == {i for i, v in expected(5).items() if v == R}
    assert got["status"] == {i for i, v in expected(2).items() if v == R}
    total = log.count()
    for job in logs.LOG_JOBS:
        assert logs.accepted_lines(log, job).count() + len(got[job]) == total


def test_strict_mode_raises(spark, log):
    with pytest.raises(Exception):
        logs.raise_on_rejects(log, "parse").count()
    assert logs.raise_on_rejects(log.filter("line_id < 2"), "parse").count() == 2


def test_status_field_is_the_corrected_rule(spark):
    lines = ['a - - [x] "GET / HTTP/1.1" 304 -', 'a "GET /" 200', 'a "GET /"  200 1',
             'a "GET /" 2000 1', 'no quotes 200 1', 'a "GET /" 404\t']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")
    got = {r.status: r.cnt for r in logs.status_field_count(df).collect()}
    assert got == {"304": 1, "200": 1}


def test_request_instant_and_local_date(spark):
    from weblex.functions import local_date, request_instant

    lines = ['h - - [31/Dec/2022:22:51:39 -0700] "GET /"', 'h - - [29/Feb/2023:00:00:00 +0000] x',
             'h - - [01/jan/2023:00:00:00 +0000] x', 'h - - [01/Jan/2023:24:00:00 +0000] x',
             'h - - [29/Feb/2024:23:00:00 +0930] x']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = df.select(request_instant("line").alias("t"), local_date("line").alias("d")).collect()
    assert [r.t for r in got] == [dt.datetime(2023, 1, 1, 5, 51, 39), None, None, None,
                                  dt.datetime(2024, 2, 29, 13, 30)]
    assert [r.d for r in got] == [dt.date(2022, 12, 31), None, None, dt.date(2023, 1, 1),
                                  dt.date(2024, 2, 29)]


def test_top_clients_per_month_ranks_within_month(spark):
    lines = [f'{ip} - - [01/{m}/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
             for ip, m, n in [("a", "Jan", 3), ("b", "Jan", 2), ("c", "Jan", 2), ("d", "Jan", 1),
                              ("a", "Feb", 1)] for _ in range(n)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")
    got = {(r.month, r.ip, r.cnt, r.rnk) for r in logs.top_clients_per_month(df, 2).collect()}
    assert got == {(1, "a", 3, 1), (1, "b", 2, 2), (1, "c", 2, 2), (2, "a", 1, 1)}


def test_file_quality_and_lateness(spark):
    rows = [
        (1, "f", 1, dt.datetime(2024, 1, 1, 10, 0, 5), 'h - - [01/Jan/2024:10:00:00 +0000] "GET /" 200 1'),
        (1, "f", 1, dt.datetime(2024, 1, 1, 10, 0, 5), 'h - - [01/Jan/2024:10:00:00 +0000] "GET /" 200 1'),
        (2, "f", 2, dt.datetime(2024, 1, 3, 10, 0, 0), 'h - - [01/Jan/2024:03:00:00 -0700] "GET /" 200 1'),
        (3, "f", 3, dt.datetime(2024, 1, 3, 11, 0, 0), None),
        (4, "f", 4, dt.datetime(2024, 1, 3, 12, 0, 0), "short line"),
    ]
    df = spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string")
    q = logs.log_file_quality_summary(df).first()
    assert (q.rows, q.distinct_lines, q.null_lines, q.short_lines) == (5, 4, 1, 1)
    late = logs.late_arrival_summary(df).first()
    assert (late.timed, late.late_hour, late.late_day, late.max_late_s) == (2, 1, 1, 2 * 86400)


def test_flat_fields_agree_with_java_split(spark):
    """Counting delimiters and split_part give the same fields as a Java split."""
    from pyspark.sql import functions as F

    from weblex.functions import field, field_count, java_split, part, part_count

    samples = ["", " ", "   ", "a", "a b", " a  b ", "a b  ", "-x", "a//b/", "//", "/a", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    for delim in (" ", "/"):
        arr = java_split(F.col("s"), delim)
        rows = df.select(
            F.size(arr).alias("n"), part_count(F.col("s"), delim).alias("m"),
            *[F.get(arr, k - 1).alias(f"a{k}") for k in (1, 2, 3)],
            *[part(F.col("s"), delim, k).alias(f"b{k}") for k in (1, 2, 3)],
        ).collect()
        for r in rows:
            assert r.n == r.m
            assert (r.a1, r.a2, r.a3) == (r.b1, r.b2, r.b3)
    got = df.select(field_count("s").alias("n"), field("s", 2).alias("f2")).collect()
    assert [(r.n, r.f2) for r in got][:6] == [(1, None), (0, None), (0, None), (1, None),
                                              (2, "b"), (4, "a")]


def test_image_counters_observed_during_another_write(spark, scratch):
    import os

    # A session of its own: once a session has observed metrics, Spark ML
    # training in that session fails to serialize its tasks.
    session = spark.newSession()
    lines = [(i, c[0]) for i, c in enumerate(CASES)]
    own = session.createDataFrame(lines, "line_id bigint, line string")
    observed, obs = logs.observe_image_counts(own)
    logs.parsed_requests(observed).write.parquet(os.path.join(scratch, "parsed"))
    want = {r.category: r.cnt for r in logs.image_request_count(own).collect()}
    assert obs.get == want


def test_response_bytes_by_status(spark):
    lines = ['a "GET / HTTP/1.1" 200 512', 'a "GET / HTTP/1.1" 200 8 "-" "agent"',
             'a "HEAD / HTTP/1.1" 304 -', 'a "GET / HTTP/1.1" 200', 'a "GET /" 404 x1',
             "no quotes 200 5", None]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")
    got = {r.status: (r.requests, r.bytes, r.no_bytes)
           for r in logs.response_bytes_by_status(df).collect()}
    assert got == {"200": (3, 520, 1), "304": (1, 0, 1), "404": (1, 0, 1)}


def test_accepted_plus_rejected_is_every_row_of_the_table(spark):
    from tests.conftest import data_dir
    from weblex.sources.tables import read_table

    table = read_table(spark, data_dir("sf0.01"), "access_log", ["line_id", "line"])
    total = table.count()
    rejected = {r.job: r["count"] for r in
                logs.rejected_lines(table).groupBy("job").count().collect()}
    for job in logs.LOG_JOBS:
        assert logs.accepted_lines(table, job).count() + rejected.get(job, 0) == total
    assert logs.parse_access_log(table).count() + rejected["parse"] == total


def test_status_token_and_image_category_follow_the_split_rules(spark):
    """Read in one step, they give what the pieces of the line and its request target say, for odd lines made up here."""
    rng = random.Random(8)
    parts = ['"', '"', " ", " ", "a", "é", "_9", "😀", "/x.JPG", ".gif", "\n", "-", "GET"]
    lines = [(i, "".join(rng.choices(parts, k=rng.randint(0, 9)))) for i in range(4000)] + [(-1, None)]
    target = F.lower(request_target("line"))
    category = F.when(target.endswith(".jpg"), "jpg").when(target.endswith(".gif"), "gif").when(target.isNotNull(), "other")
    got = spark.createDataFrame(lines, "line_id long, line string").select(
        "line", status_token("line").alias("token"), F.try_element_at(word_pieces("line"), F.lit(-2)).alias("piece"),
        (F.size(word_pieces("line")) >= 2).alias("two"), has_two_pieces("line").alias("found"), image_category("line").alias("image"), category.alias("category"))
    rows = got.collect()
    assert {r.image for r in rows} == {"jpg", "gif", "other", None}
    assert [r for r in rows if r.token != r.piece or r.image != r.category or (r.line is not None and r.two != r.found)] == []


def test_log_reports_split_no_line_into_words(spark):
    """Counts and rejected lines look at the end of a line for its status, however long it is."""
    df = spark.createDataFrame([(1, "a")], "line_id long, line string")
    for out in (logs.all_counts(df), logs.rejected_lines(df, ("status", "month", "hour"))):
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert "split(regexp_replace" not in plan
