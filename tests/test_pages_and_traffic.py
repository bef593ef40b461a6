"""Visits, frequent paths, page ranks, unusual hours and traffic summaries against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblex.operators.pages import frequent_paths, page_links, page_of, page_rank, page_steps
from weblex.operators.traffic import traffic_anomalies
from weblex.plans.log_jobs import add_traffic
from weblex.sources.tables import stored

START = dt.datetime(2024, 3, 1, 22, 50)
REQUESTS = "line_id bigint, client string, requested_at timestamp, page string"


def test_pages_are_told_from_files(spark):
    uris = {"/": "/", "/a": "/a", "/a/": "/a/", "/a.b/c?d=/e.png": "/a.b/c", "/x.HTM#top": "/x.HTM", "/x.html": "/x.html", "/.html": "/.html",
            "/a?": "/a", "//": "//", "/a\nb": "/a\nb", "/x.png": None, "/x.html.gz": None, "/a.": None, "/x.htmlx": None, "": None, "*": None,
            "a/b": None, "?/a": None, "http://h/a": None, None: None}
    got = spark.createDataFrame([(u,) for u in uris], "uri string").select("uri", page_of(F.col("uri"))).collect()
    assert dict(map(tuple, got)) == uris


def visits_of(requests):
    by_client = defaultdict(list)
    for line_id, client, at, page in requests:
        by_client[client].append((at, line_id, page))
    visits = []
    for client, rows in by_client.items():
        last = None
        for at, _, page in sorted(rows):
            if last is None or at - last > dt.timedelta(minutes=30):
                visits.append((client, []))
            if visits[-1][1][-1:] != [page]:
                visits[-1][1].append(page)
            last = at
    return visits


def some_requests(rng):
    """Short visits, one client that never pauses, requests in the same second, and gaps of exactly 30 minutes."""
    rows, at = [], defaultdict(lambda: START)
    for i in range(700):
        client = rng.choice(["busy", "busy", *"abcdefgh", ""])
        at[client] += dt.timedelta(seconds=rng.choice([0, 0, 5, 60, 900]) if client == "busy" else rng.choice([0, 7, 300, 1800, 1801, 9000]))
        rows.append((rng.randrange(10**6) * 10_000 + i, client, at[client], rng.choice(["/", "/", *(f"/{p}" for p in "abcdefgh")])))
    return rows


def test_steps_and_frequent_paths(spark):
    rows = some_requests(random.Random(4))
    same = [(10**12 + 100 * v + i, f"same{v}", START + dt.timedelta(minutes=i), f"/p{i}") for v in range(3) for i in range(6)]
    rows += same
    steps = stored(page_steps(spark.createDataFrame(rows, REQUESTS)), "steps")
    got = defaultdict(list)
    for r in steps.orderBy("client", "step").collect():
        got[r.client, r.visit].append(r.page)
    visits = visits_of(rows)
    assert sorted((client, pages) for (client, _), pages in got.items()) == sorted(visits)
    held = Counter(path for _, pages in visits for path in {tuple(pages[a:b]) for a, b in combinations(range(len(pages) + 1), 2) if b - a > 1})
    long = sum(len(pages) > 1 for _, pages in visits)
    for share in ("1/1000", "1/20"):
        found = frequent_paths(steps, lambda df: stored(df, "paths"), share).collect()
        want = {(path, n) for path, n in held.items() if n >= 2 and n >= eval(share) * long}
        assert {(tuple(r.path), r.visits) for r in found} == want and len(found) == len(want)
    assert held[tuple(f"/p{i}" for i in range(6))] == 3


def test_no_paths(spark):
    none = spark.createDataFrame([], REQUESTS)
    assert frequent_paths(page_steps(none), lambda df: stored(df, "paths")).collect() == []


def test_links_come_from_pages_of_own_hosts(spark):
    rows = [("/b", "http://h/a?x=1"), ("/b", "HTTPS://H:80?q"), ("/b", "http://other/a#/c"), ("/b", "http:///a"), ("/b", "-"), ("/b", None),
            ("/b", "http://h/x.png"), ("/b.gif", "http://h/a"), (None, "http://h/a"), ("/b#c", "ftp://h/a"), ("/c?d", "http://h")]
    df = spark.createDataFrame(rows, "uri string, referer string")
    assert sorted(map(tuple, page_links(df).collect())) == [("/", "/b"), ("/", "/c"), ("/a", "/b"), ("/a", "/b")]
    assert sorted(map(tuple, page_links(df, ["H"]).collect())) == [("/", "/c"), ("/a", "/b")]


@pytest.mark.parametrize("ends", [0, 10])
def test_ranks_solve_the_equations(spark, ends):
    rng = random.Random(8)
    links = [(f"/{rng.randrange(30 - ends)}", f"/{int(30 * rng.random() ** 2)}") for _ in range(120)] + [("/x", "/x")] * 2 + [("/y", "/z")]
    got = page_rank(spark.createDataFrame(links, "source string, target string"), lambda df: stored(df, "ranks")).collect()
    names = sorted({p for link in links for p in link})
    n, out = len(names), Counter(source for source, _ in links)
    flow = np.zeros((n, n))
    for source, target in links:
        flow[names.index(target), names.index(source)] += 1 / out[source]
    flow[:, [p not in out for p in names]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    assert [r.page for r in sorted(got)] == names
    np.testing.assert_allclose([r["rank"] for r in sorted(got)], want, rtol=1e-8)


def test_no_links(spark):
    assert page_rank(spark.createDataFrame([], "source string, target string"), lambda df: stored(df, "ranks")).collect() == []


@pytest.mark.parametrize("length", [100, 169, 4000])
def test_unusual_hours(spark, length):
    rng = random.Random(length)
    first = 475_000
    hours = {h: 10 + h % 24 + rng.randint(0, 3) for h in range(first, first + length) if rng.random() < 0.9}
    hours |= {first: 4, first + length - 1: 900}
    got = traffic_anomalies(spark.createDataFrame(list(hours.items()), "hour bigint, cnt bigint")).collect()
    want = set()
    for h in range(first, first + length):
        around = [hours.get(o, 0) for w in range(-8, 9) if w and first <= (o := h + 168 * w) < first + length]
        if around:
            expected = median(around)
            spread = median(abs(c - expected) for c in around)
            if abs(hours.get(h, 0) - expected) > 5 * max(spread, 1):
                want.add((dt.datetime(1970, 1, 1) + dt.timedelta(hours=h), hours.get(h, 0), expected, spread))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert traffic_anomalies(spark.createDataFrame([], "hour bigint, cnt bigint")).collect() == []


def test_traffic_summary_grows_by_loads(spark, scratch):
    rng = random.Random(9)
    lines = [(f'{rng.choice(["", "é", *map(str, range(400))])} - - [01/{rng.choice(["Jan", "Dec"])}/2024:00:00:00 +0000] '
              f'"GET /{rng.choice(["a.jpg", "b.GIF", "c"])} HTTP/1.1" {rng.choice([200, 404])} 5',) for _ in range(3000)]
    lines += [(' - - [01/May/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5',), ('1 - - [01/May/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5',)]
    lines += [(None,), ("",), ('1 - - [01/May/2024:00:00:00 +0000] "GET" 200 5',), ('1 - - [01/May/2024:00:00:00 +0000] "GET / HTTP/1.1" - 5',)]
    groups = defaultdict(list)
    for line, in lines[:-4]:
        client, _, _, time, _, _, target, _, status, _ = line.split(" ")
        key = ({"Jan": 1, "May": 5, "Dec": 12}[time[4:7]], status, {"jpg": "jpg", "gif": "gif"}.get(target.lower()[-3:], "other"))
        for kept in range(8):
            groups[tuple(k if kept >> i & 1 else None for i, k in enumerate(key))].append(client)

    def load(part, name):
        return add_traffic(spark, spark.createDataFrame(part, "line string"), f"{scratch}/summary", name).collect()

    load(lines[2000:], "late")
    load(lines[:2000], "early")
    for got in (load(lines[:2000], "early"), load([], "none")):
        assert {tuple(r)[:3]: r.requests for r in got} == {key: len(clients) for key, clients in groups.items()}
        assert len(got) == len(groups)
        for r in got:
            assert r.approx_clients == pytest.approx(len(set(groups[tuple(r)[:3]])), rel=0.05)
