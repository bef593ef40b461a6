"""Streaming sessions: any order of arrival, restarts mid-session, and timers."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import rows_of
from weblex.operators.sessions import client_sessions
from weblex.streaming.log_streams import streaming_client_sessions
from weblex.streaming.session_stream import changes

SCHEMA = "line_id bigint, line string"


def log_lines():
    rng = random.Random(4)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(900):
        at = start + dt.timedelta(minutes=rng.randint(0, 4000), seconds=rng.randint(0, 59))
        client = rng.choice(["10.0.0.1"] * 5 + ["10.0.0.2", "host", "::1"])
        rows.append((i, f'{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 1'))
    rng.shuffle(rows)
    return rows + [(5000, None), (5001, "short")]


def test_restarts_and_late_requests_lose_nothing(spark, scratch):
    """Requests of one session arrive in several runs, each replaying some of the last."""
    rows = log_lines()
    for k, part in enumerate((rows[:300], rows[250:600], rows[600:])):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        got = streaming_client_sessions(spark, "", f"{scratch}/out", source=f"{scratch}/log")
        seen = spark.createDataFrame(rows[:(300, 600, len(rows))[k]], SCHEMA)
        assert rows_of(got) == rows_of(client_sessions(seen))


def test_timers_close_sessions_and_drop_what_is_too_late(spark, scratch):
    line = '10.0.0.1 - - [{} +0000] "GET / HTTP/1.1" 200 1'
    parts = [["01/May/2024:10:00:00", "01/May/2024:10:10:00"], ["01/May/2024:15:00:00"], ["01/May/2024:10:20:00", "01/May/2024:15:10:00"]]
    for k, part in enumerate(parts):
        spark.createDataFrame([(10 * k + i, line.format(t)) for i, t in enumerate(part)], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        got = streaming_client_sessions(spark, "", f"{scratch}/out", source=f"{scratch}/log", lateness="1 hour")
    assert [(r.session_start.hour, r.requests, r.duration_s) for r in got.orderBy("session_start").collect()] == [(10, 2, 600), (15, 2, 600)]
    closed = spark.read.parquet(f"{scratch}/out/changes").where("closed").collect()
    assert [(r.session_start.hour, r.requests) for r in closed] == [(10, 2)]


def test_changes_of_a_client_leave_in_one_row():
    """Many sessions cost one row, and none at all without a change."""
    sessions = [(10 * i, 10 * i + 5, 2) for i in range(1000)]
    (row,) = changes("10.0.0.1", 7, sessions, False)
    assert (row.step, row.starts[-1], row.ends[-1], sum(row.requests)) == (8, 9990, 9995, 2000)
    assert list(changes("10.0.0.1", 7, [], True)) == []
