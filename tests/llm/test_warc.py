"""WARC archives: exact round trips of small pages."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from weblex.llm import warc


def pages(spark):
    long, umlaut = "<p>same</p>" * 20, "ü" * 50
    rows = [(1, "https://a.net/x?y#z", long), (2, None, long), (3, "", None), (4, "no scheme", ""), (5, "http://b\n/", "short"),
            (6, "http://b/", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 9), (-9, "u", umlaut), (8, "u", umlaut), (10, "big", "x\n" * 3_000_000),
            (11, "u", "ü" * 49 + "a"), (12, "u", "ü" * 49 + "a")] + [(100 + i, "copy", long) for i in range(40)]
    return rows, spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string").repartition(3)


def test_every_page_comes_back(spark, scratch):
    rows, df = pages(spark)
    warc.write_archives(df, f"{scratch}/warc")
    found = warc.captures(warc.read_records(spark, f"{scratch}/warc")).cache()
    smallest = {}
    for i, _, html in rows:
        smallest[html] = min(i, smallest.get(html, i))
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        copy = len(data) >= 100 and smallest[html] != i
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if copy else "response", smallest[html] if copy else None))
    assert sorted(map(str, map(tuple, warc.page_summary(found).collect()))) == sorted(map(str, want))
    bodies = {r.page: bytes(r.body) for r in found.selectExpr("cast(metadata.payload as string) page", "response.payload body", "response.type t")
              .where("t = 'response'").collect()}
    assert bodies["page-id: 10\r\n"] == b"x\n" * 3_000_000 and bodies["page-id: 7\r\n"] == b"\r\n\r\nWARC/1.1\r\n" * 9
    ids = {r.record_id for r in found.collect()}
    assert {r[0] for r in found.select("response.refers_to").collect()} - {None} <= ids
    assert found.where("request is null or request.uri != response.uri").count() == 0


def test_archives_are_plain_warc(spark, scratch):
    _, df = pages(spark)
    warc.write_archives(df.where("page_id = 1"), f"{scratch}/one")
    [path] = Path(f"{scratch}/one").glob("*.warc.gz")
    text = gzip.decompress(path.read_bytes()).decode()
    assert text.count("WARC/1.1\r\n") == 3 and "GET /x?y HTTP/1.1" in text and text.endswith("\r\n\r\n")


def test_pages_with_repeated_or_null_ids_all_come_back(spark, scratch):
    same = "<p>same</p>" * 20
    rows = [(1, "a", same), (1, "a", same), (1, "b", "one"), (1, "c", "other"), (None, "d", same), (None, "e", "x"), (None, "f", "yy" * 60), (None, "g", "yy" * 60)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{scratch}/ids")
    found = warc.captures(warc.read_records(spark, f"{scratch}/ids")).cache()
    assert sorted(r[0] for r in found.where("request.uri = response.uri and metadata.uri = response.uri").select("response.uri").collect()) == list("aabcdefg")
    got = sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_summary(found).collect())
    assert got == [("1", 3, "response", None), ("1", 5, "response", None), ("1", 220, "response", None), ("1", 220, "revisit", 1),
                   ("None", 1, "response", None), ("None", 120, "response", None), ("None", 120, "revisit", None), ("None", 220, "revisit", 1)]
    holders = {r.record_id for r in found.where("response.type = 'response'").collect()}
    assert {r[0] for r in found.where("response.type = 'revisit'").select("response.refers_to").collect()} <= holders


def test_no_pages(spark, scratch):
    _, df = pages(spark)
    warc.write_archives(df.where("false"), f"{scratch}/none")
    assert warc.page_summary(warc.captures(warc.read_records(spark, f"{scratch}/none"))).count() == 0
