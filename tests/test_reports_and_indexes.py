"""Retention, peaks, typed requests, combined reports and word indexes against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import rows_of
from weblex.operators import similarity, text, visits
from weblex.operators.requests import typed_requests
from weblex.plans import log_jobs

UTC = dt.timezone.utc


def line(ip, at, zone="+0000", request="GET / HTTP/1.1"):
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} {zone}] "{request}" 200 1'


def random_log():
    """Made-up requests: one busy client, bursts over hour and month edges, copies."""
    rng, rows = random.Random(8), []
    for i in range(900):
        ip = "busy" if i % 3 else f"c{rng.randint(0, 12)}"
        at = dt.datetime(2023, rng.choice([1, 2, 4]), 1) + dt.timedelta(seconds=rng.choice([3590, -5, 7200, 50_000]) + rng.randint(0, 90))
        rows.append((i, ip, at))
    return rows + rows[:40]


def test_retention_and_peaks(spark):
    rows = random_log()
    log = spark.createDataFrame([(i, line(ip, at)) for i, ip, at in rows] + [(-1, None), (-2, "x")], "line_id long, line string").repartition(4)
    months, times = defaultdict(set), defaultdict(dict)
    for i, ip, at in rows:
        months[ip].add(at.year * 12 + at.month - 1)
        times[ip][i] = at
    want = Counter((dt.date(min(m) // 12, min(m) % 12 + 1, 1), x - min(m)) for m in months.values() for x in m)
    assert {(r.cohort, r.months_later): r.clients for r in visits.client_retention_by_month(log).collect()} == want
    peaks = {}
    for ip, found in times.items():
        at = sorted(found.values())
        counts = [(sum(t <= u < t + dt.timedelta(seconds=60) for u in at), t) for t in at]
        most = max(n for n, _ in counts)
        peaks[ip] = (most, min(t for n, t in counts if n == most))
    assert {r.ip: (r.peak, r.peak_start) for r in visits.client_peak_minute(log).collect()} == peaks


def test_typed_requests(spark):
    good = {
        ' h i u [01/Feb/2023:03:04:05 +0130] "GET /a b HTTP/1.1" 200 12\t': ("h", "u", dt.datetime(2023, 2, 1, 1, 34, 5), "GET", "/a b", "HTTP/1.1", 200, 12, None, None),
        'h - a"b [01/Feb/2023:03:04:05 +0000] "" 404 - "" "x y"': ("h", 'a"b', dt.datetime(2023, 2, 1, 3, 4, 5), None, None, None, 404, None, "", "x y"),
        'h - - [01/Feb/2023:03:04:05 +0000] "GET  X" 301 0 "-" "-"': ("h", "-", dt.datetime(2023, 2, 1, 3, 4, 5), "GET", "", "X", 301, 0, "-", "-"),
        'h - - [01/Feb/2023:03:04:05 +0000] "GET /" 200 9': ("h", "-", dt.datetime(2023, 2, 1, 3, 4, 5), None, None, None, 200, 9, None, None),
    }
    head = 'h - - [01/Feb/2023:03:04:05 +0000] "GET / H" '
    bad = [None, "", "h", head + "20 1", head + "200 1 ", head + "200", head + "200 1 \"a\"", head + "200 1 x", head + "200 " + "9" * 19, head + '200 1 "a" "b" c',
           head.replace("Feb", "feb") + "200 1", head.replace("01/", "30/") + "200 1", head.replace("03:", "24:") + "200 1", head.replace(" - -", "  -") + "200 1"]
    bad.remove(head + "200 1 ")  # a space at the end is stripped
    texts = [*good, *bad]
    log = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "line_id long, line string")
    got = {r.line_id: r.request for r in typed_requests(log).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert (got[i] and tuple(got[i])) == good.get(t), t


def test_all_reports_and_strict_mode(spark, scratch):
    log = spark.createDataFrame([(i, line("1.2.3.4", dt.datetime(2023, 3, 1, 7))) for i in range(3)] + [(9, "a b")], "line_id long, line string")
    got = {(r.report, r.key): r.cnt for r in log_jobs.write_reports(spark, log, f"{scratch}/all").collect()}
    assert got == {("ip", "1.2.3.4"): 3, ("status_field", "200"): 3, ("status", "200"): 3, ("month_03", "1.2.3.4"): 3, ("hour_07", "1.2.3.4"): 3,
                   ("image", "jpg"): 0, ("image", "gif"): 0, ("image", "other"): 3}
    with pytest.raises(ValueError, match="month report can't use line 9: one to three fields"):
        log_jobs.write_reports(spark, log, f"{scratch}/strict", strict=True)
    assert log_jobs.write_reports(spark, log.where("line_id < 9"), f"{scratch}/good", strict=True).count() == 8


def works():
    rng = random.Random(2)
    names = "of the king And don't O'er sea x".split()
    return [(w, n // 2, " ".join(rng.choices(names[:4 + w % 5], k=rng.randint(0, 9)))) for w in range(7) for n in range(12)] + [(1, 99, None), (99, 1, "")]


def test_phrases_index_and_similar_works(spark):
    rows = works()
    df = spark.createDataFrame([(f"w{w}", n, t) for w, n, t in rows], "work string, line_no long, line string").repartition(3)
    cut = [(f"w{w}", n, re.findall(r"[A-Za-z0-9_]+", t.lower())) for w, n, t in rows if t]
    entries = ["of the", "OF, the", "don't", "king", "the king and", "never seen here", ""]
    want = Counter()
    for phrase in {tuple(re.findall(r"[A-Za-z0-9_]+", e.lower())) for e in entries}:
        n = len(phrase)
        want[" ".join(phrase)] = sum(tuple(t[i:i + n]) == phrase for _, _, t in cut for i in range(len(t))) if n > 1 else 0
    vocab = spark.createDataFrame([(e,) for e in entries], "entry string")
    assert {r.phrase: r.cnt for r in text.vocabulary_phrase_count(df, vocab).collect()} == {p: c for p, c in want.items() if c}

    index, counts = defaultdict(list), defaultdict(Counter)
    for w, n, t in cut:
        for word in t:
            index[word, w].append(n)
            counts[w][word] += 1
    assert {(r.word, r.work): (r.cnt, r.line_nos) for r in text.inverted_word_index(df).collect()} == {
        k: (len(v), sorted(set(v))) for k, v in index.items()}

    found = Counter(word for c in counts.values() for word in c)
    weight = {w: {x: n / sum(c.values()) * math.log(len(counts) / found[x]) for x, n in c.items()} for w, c in counts.items()}
    size = {w: math.sqrt(sum(v * v for v in x.values())) for w, x in weight.items()}
    near = {}
    for a in weight:
        dots = {b: sum(v * weight[b].get(x, 0) for x, v in weight[a].items()) / (size[a] * size[b]) for b in weight if b != a and size[a] and size[b]}
        near |= {(a, b): (pytest.approx(s), 1 + sum(o > s + 1e-12 for o in dots.values())) for b, s in dots.items() if s > 0}
    near = {k: v for k, v in near.items() if v[1] <= 3}
    assert near and {(r.work, r.other_work): (r.similarity, r.rnk) for r in text.similar_works(df, 3).collect()} == near


def test_similar_works_in_many_blocks(spark, monkeypatch):
    """Works in several blocks find the same neighbours as in one, in either direction and with ties."""
    rng = random.Random(5)
    rows = [(f"w{w:02}", " ".join(["all", *(f"x{x}" for x in range(40) if rng.random() < 0.9)])) for w in range(60)]
    df = spark.createDataFrame([*rows, ("w98", rows[0][1]), ("w99", rows[0][1])], "work string, line string").repartition(3)
    one = rows_of(text.similar_works(df, 3))
    assert [r[1:] for r in one if r[0] == "w00"][-2:] == [("w98", 1.0, 1), ("w99", 1.0, 1)]
    monkeypatch.setattr(similarity, "BLOCK", 8)
    stored = []
    many = text.similar_works(df, 3, lambda part: stored.append(part) or part)
    assert rows_of(many) == one
    assert sorted(r["count"] for r in stored[1].groupBy("block").count().collect()) == [6] + 7 * [8]
