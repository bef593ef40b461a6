"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from weblex.llm import near_duplicates as module
from weblex.llm.components import components
from weblex.llm.near_duplicates import near_duplicates, similar_links, super_min_hash, without_near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    label = [i for i, _ in rows]
    pairs = [(x, y) for x in range(len(rows)) for y in range(x) if sets[x] and sets[y]
             and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])]
    while True:
        old = list(label)
        for x, y in pairs:
            label[x] = label[y] = min(label[x], label[y])
        if old == label:
            return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def corpus():
    """Made-up texts: copies of one text with more and more words changed, and odd ones."""
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") + str(rng.randint(0, 999)) for _ in range(120)]
    texts = []
    for k in range(450):
        words = list(base)
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(words))
    texts += [" ".join(base).upper(), "\n".join(base), *[" ".join(base[:60])] * 3]
    texts += [None, "", " \t", "one two", "ONE\vtwo", "two one", "one two three four five", "one two", "x " * 9000, "x " * 20]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(10 * i - 500, texts[k]) for i, k in enumerate(order)]


def test_groups_are_those_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, component string").repartition(4)
    for size, percent in ((4, 80), (5, 90)):
        want = expected(rows, size, percent)
        got = near_duplicates(docs, size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)
    assert len({c for _, c in want.values()}) > 12
    left = without_near_duplicates(docs, size=5, percent=90)
    assert sorted(left.columns) == sorted(docs.columns)
    assert {r.doc_id for r in left.collect()} == {c for _, c in want.values()}


def test_groups_of_many_parts(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_WEIGHT", 30_000)
    monkeypatch.setattr(module, "PIVOTS", 2)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicates(docs, size=4, percent=88).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 4, 88)


def test_links_grow_with_the_group(spark, monkeypatch):
    """One group of near copies, made up for the test, gives about one link for each document and pivot."""
    monkeypatch.setattr(module, "PART_WEIGHT", 50_000)
    base = [f"word{i}" for i in range(200)]
    for n in (300, 900):
        texts = [(i, " ".join(base[:i % 190] + [f"new{i}"] + base[i % 190 + 1:])) for i in range(n)]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        nodes = spark.range(n).selectExpr("id as node", "1L as group", "1200L as weight")
        links = similar_links(docs, nodes, 5, 80)
        assert n - 1 <= links.count() < 1.5 * n
        assert {r.component for r in components(links).collect()} == {0}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(60):
        items = rng.integers(0, 1 << 63, 180, dtype=np.uint64)
        a, b = super_min_hash([items[:100], items[20:120]], 256)
        errors.append((a == b).mean() - 80 / 120)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < np.sqrt(2 / 9 / 256)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 1000 + i) for i in range(300)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1300)]}
