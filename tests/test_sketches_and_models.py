"""Approximate summaries against exact answers; client models on built rows."""

from __future__ import annotations

import math
import random

from tests.conftest import data_dir
from weblex.operators import logs, sketches, text
from weblex.sources.tables import read_table


def test_approx_distinct_words_within_two_percent(spark):
    corpus = read_table(spark, data_dir("sf0.01"), "corpus_lines")
    exact = text.distinct_word_count(corpus).first().words
    est = sketches.approx_distinct_word_count(corpus).first().approx_words
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_clients_per_month_within_five_percent(spark):
    log = read_table(spark, data_dir("sf0.01"), "access_log")
    exact = {r.month: r.clients for r in logs.distinct_clients_per_month(log).collect()}
    est = {r.month: r.approx_clients
           for r in sketches.approx_distinct_clients_per_month(log).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_heavy_hitters_cover_the_one_percent_words(spark):
    corpus = read_table(spark, data_dir("sf0.01"), "corpus_lines")
    counts = {r.word: r.cnt for r in text.word_count(corpus).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_cnt for r in sketches.approx_top_words(corpus).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.05 * counts[w] for w in got)


def test_quantiles_are_values_of_the_right_rank(spark):
    log = read_table(spark, data_dir("sf0.01"), "access_log")
    per_client = logs.ip_count_by_month(log)
    values = {}
    for r in per_client.collect():
        values.setdefault(r.month, []).append(r.cnt)
    for r in sketches.approx_client_activity_quantiles(log).collect():
        v = sorted(values[r.month])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def synthetic_log(spark, n_clients=60, seed=3):
    """Made-up log lines: crawlers fetch pages around the clock with bot agents;
    people fetch images and assets in the evening with browser agents."""
    rnd = random.Random(seed)
    rows, i = [], 0
    for c in range(n_clients):
        crawler = c % 2 == 0
        ip = f"10.9.{c // 200}.{c % 200}"
        for _ in range(40):
            hour = rnd.randrange(24) if crawler else rnd.choice([18, 19, 20, 21, 22])
            if crawler:
                target = rnd.choice(["/robots.txt", "/docs/a.html", "/news/", "/p/1.html"])
                method, agent = rnd.choice(["GET", "HEAD"]), "ExampleBot/2.1"
            else:
                target = rnd.choice(["/img/a.jpg", "/s/site.css", "/app.js", "/index.html"])
                method, agent = "GET", "Mozilla/5.0 (X11) ExampleBrowser/1"
            rows.append((i, f'{ip} - - [05/Mar/2024:{hour:02d}:10:00 +0000] "{method} {target} '
                            f'HTTP/1.1" 200 10 "-" "{agent}"'))
            i += 1
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_an_empty_client_counts_as_one(spark):
    """A line that begins with a space has an empty client."""
    lines = [(i, f"{client} - - [01/Jan/2024:00:00:00 +0000] x") for i, client in enumerate(["", "", "a"])]
    got = sketches.approx_distinct_clients_per_month(spark.createDataFrame(lines, "line_id bigint, line string")).collect()
    assert [tuple(r) for r in got] == [(1, 2.0)]
