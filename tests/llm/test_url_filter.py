"""The url filter against a loop over the rules."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from weblex.llm.url_filter import Cascade, Rule, judge

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    path = path[:min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_every_url_gets_the_longest_rule(spark):
    hosts = ["net", "a.NET", "example.net", "m.Example.net", "badexample.net", "example.com", "x.example.com", "é.org", "org", "", "..net", "a.b.c.d.e.org", "net:80"]
    tails = ["", "/", "/en/1", "/en", "/de/x?y=/fr/", "/fr/#a", "?q=://x.net/", "/EN/", "/fr/\nline"]
    urls = [f"https://{h}{t}" for h, t in itertools.product(hosts, tails)] + [None, "", "net/", "a://b://net/en/", "://net/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in judge(pages, RULES).collect()}
    assert len(got) == len(urls) + 3
    assert all(got[i] == expected(u) for i, u in enumerate(urls)), [(u, got[i], expected(u)) for i, u in enumerate(urls) if got[i] != expected(u)]


def test_a_cascade_is_exact_on_its_corpus(spark):
    corpus = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = corpus.where("key like '%7'").union(corpus.where("key = 'k17'"))
    cascade = Cascade.build(listed, corpus)
    assert len(cascade.levels) > 2
    wrong = corpus.where(cascade.has(F.col("key")) != F.col("key").endswith("7"))
    assert wrong.count() == 0


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "https://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge(pages, []).collect()] == ["allow"]
    assert judge(pages.where("false"), RULES).count() == 0
