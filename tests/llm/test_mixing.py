"""Source mixing against plain loops over small rows."""

from __future__ import annotations

import re

import pytest

from weblex.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


def expected_targets(sizes, weights=(1, 2, 3), repeats=3):
    """Share by weight, cut sources at their limit, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > repeats * sizes[s]}
        for s in over or free:
            target[s] = repeats * sizes[s] if over else level * weight[s]
        free -= over or free
        left -= sum(repeats * sizes[s] for s in over)
    return target


def corpus():
    rows = []
    for i in range(400):
        source = [None, "a", "b", "é", "Z", "hot"][i % 5 if i % 3 else 5]
        n = 0 if i % 50 == 7 else 900 if i == 100 else 1 + i * 7 % 40
        rows.append((i, "w\u00a0x " * n if n else [None, " \t\n"][i % 2], source))
    return rows + [(500, "tiny source", "t")]


def test_sources_come_near_their_targets(spark):
    rows = corpus()
    got = {r.doc_id: r for r in mixing.mix(documents(spark, rows).repartition(5)).collect()}
    sizes, source_sizes = {}, {}
    for i, text, source in rows:
        sizes[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        source_sizes[source] = source_sizes.get(source, 0) + sizes[i]
    target = expected_targets(source_sizes)
    taken = dict.fromkeys(source_sizes, 0)
    for i, _, source in rows:
        r = got[i]
        assert (r.size, r.source_size) == (sizes[i], source_sizes[source])
        assert r.target == pytest.approx(target[source], rel=1e-9)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source] += r.taken
    largest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= 2 * largest for s in taken)
    assert sum(sizes.values()) - largest <= sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_and_copies_are_rows(spark):
    docs = documents(spark, corpus())
    first = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    assert first == {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert {i: ids.count(i) for i in first} == first


def test_tables_without_rows_or_words(spark):
    docs = documents(spark, [(1, None, "a"), (2, " ", None), (2, " ", None)])
    assert [(r.size, r.target, r.taken) for r in mixing.mix(docs).collect()] == [(0, 0.0, 0)] * 3
    assert mixing.mix(docs.where("false")).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
