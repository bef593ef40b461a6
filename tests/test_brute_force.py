"""Column functions against plain-Python versions of the same rules.

Random strings over a small alphabet (spaces, slashes, quotes, letters,
digits, punctuation and a non-ASCII letter) hit every edge of the split
rules: leading, doubled and trailing delimiters, empty and blank strings.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from weblex import functions as W
from weblex.operators import logs, text

ALPHABET = [" ", " ", " ", "/", "/", '"', "a", "B", "1", "-", "_", "é", "\t", "Jul", "14:58:59"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def java_split(s: str, pattern: str) -> list[str]:
    """Java's String.split with the default limit: trailing empty parts removed."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def fields(s):
    return java_split(s, " ")


def month_of(s):
    f = fields(s)
    if len(f) < 4:
        return None
    d = java_split(f[3], "/")
    return MONTHS.index(d[1]) + 1 if len(d) >= 2 and d[1] in MONTHS else None


def hour_of(s):
    f = fields(s)
    if len(f) < 4:
        return None
    d = java_split(f[3], "/")
    if len(d) >= 3 and len(d[2]) >= 7 and d[2][5:7] in {f"{h:02d}" for h in range(24)}:
        return int(d[2][5:7])
    return None


def status_token(s):
    p = java_split(s, r"[^A-Za-z0-9_]+")
    return p[-2] if len(p) >= 2 else None


def target_of(s):
    q = java_split(s, '"')
    if len(q) < 2:
        return None
    r = java_split(q[1], " ")
    return r[1] if len(r) >= 2 else None


@pytest.fixture(scope="module")
def samples(spark):
    rnd = random.Random(11)
    strings = ["", " ", "   ", "a", "/", '"', "-", "a b c d e f g"]
    for _ in range(3000):
        strings.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(0, 14))))
    strings += [f'h - - [{d}/{m}/2024:{h} +0000] "GET /x.jpg HTTP/1.1" 200 1'
                for d in ("01", "1", "") for m in ("Jul", "jul", "") for h in ("14:00:00", "24:0", "")]
    return spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "line_id bigint, line string")


def test_fields_and_parts(samples):
    L = F.col("line")
    got = samples.select(
        "line", W.field_count(L).alias("n"),
        *[W.field(L, k).alias(f"f{k}") for k in (1, 2, 4, 7)],
        W.month_of_year(L).alias("month"), W.hour_of_day(L).alias("hour"),
        W.status_token(L).alias("status"), W.request_target(L).alias("target"),
    ).collect()
    for r in got:
        f = fields(r.line)
        assert r.n == len(f), r.line
        for k in (1, 2, 4, 7):
            assert r[f"f{k}"] == (f[k - 1] if len(f) >= k else None), (r.line, k)
        assert r.month == month_of(r.line), r.line
        assert r.hour == hour_of(r.line), r.line
        assert r.status == status_token(r.line), r.line
        assert r.target == target_of(r.line), r.line


def test_parse_matches_brute_force(samples):
    got = {r.line_id: (r.ip, r.reqTime, r.reqMethod, r.reqURI)
           for r in logs.parsed_requests(samples).collect()}
    want = {}
    for r in samples.collect():
        f = fields(r.line)
        if len(f) >= 7:
            cut = [x[1:] if len(x) > 2 else "" for x in (f[3], f[5])]
            want[r.line_id] = (f[0], cut[0], cut[1], f[6])
    assert got == want


def test_tokens_match_python(samples):
    got = {}
    for r in text.tokenize(samples).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    for r in samples.collect():
        toks = re.findall(r"[A-Za-z0-9_]+", r.line)
        assert [w for _, w in sorted(got.get(r.line_id, []))] == toks


def test_counts_do_not_depend_on_partitioning(spark, samples):
    one = samples.coalesce(1)
    many = samples.repartition(7)
    for op in (logs.ip_count_by_month, logs.status_token_histogram, logs.image_request_count,
               text.word_count):
        a = sorted(map(tuple, op(one).collect()))
        b = sorted(map(tuple, op(many).collect()))
        assert a == b


def instant_of(s):
    f = fields(s)
    if len(f) < 5 or f[3][4:7] not in MONTHS:
        return None
    try:
        return dt.datetime.strptime(f"{f[3]} {f[4]}", "[%d/%b/%Y:%H:%M:%S %z]").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_request_instants(spark):
    """Found in one pass, the instant is what fields 4 and 5 say, for odd lines made up here."""
    rng = random.Random(9)
    stamps = ["[01/Jan/2023:10:00:00", "[31/Dec/2022:23:59:59", "[29/Feb/2023:00:00:00", "[01/jan/2023:10:00:00", "[01/Jan/2023:24:00:00"]
    parts = ["h", "", "", "é", "\n", *stamps, "+0000]", "-0730]", "+0530]", "+0000]\n", "+0000"]
    lines = [" ".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(8000)] + [None]
    got = spark.createDataFrame([(s,) for s in lines], "line string").select("line", W.request_instant("line").alias("t")).collect()
    assert [r for r in got if r.t != (r.line and instant_of(r.line) or None)] == []
    assert len({r.t for r in got}) > 5


def test_request_instants_split_no_line(spark):
    """Filters on the instant repeat its expression, so it must be cheap."""
    df = spark.createDataFrame([(1, "a")], "line_id long, line string")
    assert "split" not in logs.timed_requests(df).select("instant")._jdf.queryExecution().optimizedPlan().toString()
