"""Client sessions against a plain-Python sessionizer on built requests."""

from __future__ import annotations

import datetime as dt
import random

from weblex.operators.sessions import client_sessions, sessionize


def brute_force(requests, gap_minutes=30):
    by_ip = {}
    for ip, t in requests:
        by_ip.setdefault(ip, []).append(t)
    out = set()
    for ip, ts in by_ip.items():
        ts.sort()
        start = prev = None
        n = 0
        for t in ts:
            if prev is None or (t - prev) > dt.timedelta(minutes=gap_minutes):
                if start is not None:
                    out.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((ip, start, prev, n))
    return out


def test_sessions_match_brute_force_across_hour_edges(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    reqs = []
    for c in range(6):
        t = base + dt.timedelta(minutes=rnd.randrange(0, 600))
        for _ in range(rnd.randrange(5, 120)):
            # Gaps mostly short, sometimes just over or under the threshold,
            # sometimes long; ties (equal instants) happen too.
            t += dt.timedelta(minutes=rnd.choice([0, 1, 7, 29, 30, 31, 45, 180, 59, 61]),
                              seconds=rnd.choice([0, 0, 1]))
            reqs.append((f"c{c}", t))
    df = spark.createDataFrame(reqs, "ip string, instant timestamp")
    want = brute_force(reqs)
    for source in (df, df.repartition(5), df.coalesce(1)):
        tagged = sessionize(source)
        got = {(r.ip, r.session_start) for r in tagged.collect()}
        assert got == {(ip, s) for ip, s, _, _ in want}
        agg = tagged.groupBy("ip", "session_start").sum("requests").collect()
        assert {(r.ip, r.session_start, r["sum(requests)"]) for r in agg} == \
            {(ip, s, n) for ip, s, _, n in want}


def test_client_sessions_from_log_lines(spark):
    lines = [
        (1, 'a - - [01/Mar/2024:10:50:00 +0000] "GET / HTTP/1.1" 200 1'),
        (2, 'a - - [01/Mar/2024:11:10:00 +0000] "GET / HTTP/1.1" 200 1'),
        (2, 'a - - [01/Mar/2024:11:10:00 +0000] "GET / HTTP/1.1" 200 1'),
        (3, 'a - - [01/Mar/2024:04:41:00 -0700] "GET / HTTP/1.1" 200 1'),
        (4, 'b - - [01/Mar/2024:11:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        (5, "not a log line"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    got = {(r.ip, r.session_start.hour, r.session_start.minute, r.requests, r.duration_s)
           for r in client_sessions(df).collect()}
    assert got == {("a", 10, 50, 2, 1200), ("a", 11, 41, 1, 0), ("b", 11, 0, 1, 0)}
