"""Spelling suggestions, heavy networks, URI templates and load lags against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from fractions import Fraction

import pytest

from weblex.operators.load_lag import load_lag_by_document
from weblex.operators.networks import heavy_networks
from weblex.operators.spelling import spelling_suggestions
from weblex.operators.uri_templates import uri_templates
from weblex.sources.tables import stored


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_are_all_words_within_two_edits(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abc1_", k=rng.randint(1, 16))) for _ in range(700)} | {"a", "ab", "b" * 300, "commonly", "internationally"}
    entries = {"x", "é", "naïve", "ab c", "comonlly", "b" * 299 + "é", "internationalli", "xinternationally"} | {
        "".join(rng.choices("abc é", k=rng.randint(1, 14))) for _ in range(60)}
    entries -= words
    counts = spark.createDataFrame([(w, len(w)) for w in words], "word string, cnt bigint")
    got = spelling_suggestions(spark.createDataFrame([(e,) for e in entries], "word string"), counts).collect()
    want = {(e, w, edits(e, w), len(w)) for e in entries for w in words if abs(len(e) - len(w)) <= 2 and edits(e, w) <= 2}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def heavy(counts, share):
    addresses = Counter()
    for ip, n in counts:
        parts = [int(p) for p in ip.split(".")]
        if max(parts) <= 255:
            addresses[sum(p << s for p, s in zip(parts, (24, 16, 8, 0), strict=True))] += n
    total, left, out = sum(addresses.values()), dict(addresses), set()
    for bits in range(32, -1, -1):
        own, every = Counter(), Counter()
        for a, n in addresses.items():
            every[a >> (32 - bits)] += n
            own[a >> (32 - bits)] += left[a]
        for p, n in own.items():
            if n and n >= share * total:
                b = p << (32 - bits)
                out.add((f"{b >> 24}.{b >> 16 & 255}.{b >> 8 & 255}.{b & 255}/{bits}", n, every[p]))
                left.update({a: 0 for a in addresses if a >> (32 - bits) == p})
    return out


@pytest.mark.parametrize("share", ["1/100", "1/7", "1", "3/1000"])
def test_heavy_networks(spark, share):
    rng = random.Random(5)
    counts = [(f"{rng.choice([10, 10, 172, rng.randint(0, 255)])}.{rng.choice([0, 1, rng.randint(0, 255)])}.{rng.randint(0, 9)}.{rng.randint(0, 255)}",
               rng.choice([1, 1, 1, 5, 80])) for _ in range(1500)]
    counts = [*dict(counts).items(), ("010.000.1.007", 500), ("300.1.1.1", 9999), ("1.2.3.99999999999999999999", 7), ("255.255.255.255", 300)]
    got = heavy_networks(spark.createDataFrame(counts, "ip string, cnt bigint"), share).collect()
    want = heavy(counts, Fraction(share))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_networks(spark):
    assert heavy_networks(spark.createDataFrame([("999.1.1.1", 3)], "ip string, cnt bigint")).count() == 0


def templates(uris, most):
    left = [(u, u.split("?")[0].split("#")[0].split("/"), ()) for u in uris if u is not None]
    done: dict[str, list[str]] = {}
    while left:
        follow = {}
        for _, segments, so_far in left:
            follow.setdefault(so_far, Counter())[segments[len(so_far)]] += 1
        rest = []
        for uri, segments, so_far in left:
            seen, segment = follow[so_far], segments[len(so_far)]
            if len(seen) > most and seen[segment] * most < sum(seen.values()):
                segment = "*"
            grown = (*so_far, segment)
            if len(grown) == len(segments):
                done.setdefault("/".join(grown), []).append(uri)
            else:
                rest.append((uri, segments, grown))
        left = rest
    return {(t, len(u), len(set(u))) for t, u in done.items()}


def test_uri_templates(spark):
    rng = random.Random(6)
    uris = [f"/user/{rng.randint(1, 40)}/{rng.choice(['edit', 'view', ''])}?q={rng.randint(1, 3)}" for _ in range(400)]
    uris += [f"/{rng.choice(['a', 'b'])}/x{i % 7}#top" for i in range(60)] + ["/user/*/edit"] * 3 + ["/", "", "*", "?a/b", "//", "http://h/é", None]
    df = spark.createDataFrame([(u,) for u in uris], "uri string")
    for most in (5, 50):
        got = uri_templates(df, lambda rows: stored(rows, "templates"), most).collect()
        assert {tuple(r) for r in got} == templates(uris, most) and len(got) == len({r.template for r in got})
    assert uri_templates(df.where("false"), lambda rows: stored(rows, "templates")).count() == 0


def test_load_lags(spark):
    """A request made again and again over days, and documents with missing fields."""
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1)
    line = '10.0.0.{} - - [01/Mar/2024:00:00:0{} +0000] "GET /x HTTP/1.1" 200 5'
    log = [(i, start + dt.timedelta(minutes=rng.randint(0, 9000)), line.format(rng.randint(1, 2), rng.randint(0, 1))) for i in range(400)]
    log += log[:30] + [(1000 + i, at, text) for i, at, text in log[30:60]]
    docs = []
    for i in range(200):
        doc = {"ip": f"10.0.0.{rng.randint(1, 3)}", "reqTime": f"01/Mar/2024:00:00:0{rng.randint(0, 1)}", "reqMethod": "GET", "reqURI": "/x"}
        if i % 20 == 0:
            del doc["reqURI"]
        docs.append((f"{i:024x}", "LOG_03", start + dt.timedelta(minutes=rng.randint(-500, 9500), microseconds=i), json.dumps(doc)))
    docs.append(("e", "LOG_03", start, "[1"))
    got = load_lag_by_document(spark.createDataFrame(docs, "object_id string, collection string, loaded_at timestamp, doc string"),
                               spark.createDataFrame(log, "line_id bigint, received_at timestamp, line string")).collect()
    want = set()
    for key, collection, loaded, text in docs[:-1]:
        doc = json.loads(text)
        fits = [(at, -i) for i, at, row in log if at <= loaded and doc.get("reqURI") and row.startswith(doc["ip"] + " ") and doc["reqTime"] in row]
        at, i = max(fits, default=(None, None))
        want.add((key, collection, None if at is None else -i, at, None if at is None else int((loaded - at).total_seconds() // 1)))
    assert {tuple(r) for r in got} == want and len(got) == 200


def test_load_lags_without_times_or_fields(spark):
    """A missing time is before all others, and a missing field equals nothing, not even a space; rows made up here."""
    at = dt.datetime(2024, 3, 1, 12)
    line = '1.1.1.1 - - [xy +0000] "GET /a HTTP/1.1" 200 5'
    least = -(1 << 63)
    log = [(2, None, line), (1, None, line), (4, at, line), (3, at, line), (3, at, line), (least, at + dt.timedelta(days=2), line), (9, at, None), (10, at, "short")]
    doc = {"ip": "1.1.1.1", "reqTime": "xy", "reqMethod": "GET", "reqURI": "/a"}
    docs = [("early", at - dt.timedelta(hours=1), doc), ("never", None, doc), ("same", at, doc), ("next day", at + dt.timedelta(days=1, microseconds=1), doc),
            ("last", at + dt.timedelta(days=3), doc), ("none", at, {}), ("null", at, doc | {"ip": None}), ("space", at, dict.fromkeys(doc, " ")), (None, at, doc)]
    got = load_lag_by_document(spark.createDataFrame([(i, "c", t, json.dumps(d)) for i, t, d in docs], "object_id string, collection string, loaded_at timestamp, doc string"),
                               spark.createDataFrame(log, "line_id bigint, received_at timestamp, line string"))
    assert {r.object_id: (r.line_id, r.received_at, r.lag_s) for r in got.collect()} == {
        "early": (1, None, None), "never": (1, None, None), "same": (3, at, 0), "next day": (3, at, 86400),
        "last": (least, at + dt.timedelta(days=2), 86400), "none": (None, None, None), "null": (None, None, None), "space": (None, None, None)}
    # Documents and the summary of days share one shuffle of all rows.
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()
