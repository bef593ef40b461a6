"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, doc string, finish long"
WORDS = {"en": "the and with that from have this there would which".split(),
         "de": "der und mit dass von haben dieser würde welche nicht".split()}


def documents():
    rng = random.Random(9)
    rows = []
    for i in range(300):
        lang = "de" if i % 4 == 0 else "en"
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "s"]) for _ in range(60))
        rows.append((i, text, lang if i % 10 else None, f"s{i % 3}" if i % 7 else None))
    rows += [(300, rows[1][1], "en", "s1"), (301, rows[2][1] + " more", "en", None), (302, "12 34 56", "en", "s1"), (303, None, None, None),
             (304, " ".join(["Mail", "a.b@example.org", *rows[5][1].split()[::-1]]), "en", "s2"),
             (305, "Tämä on suomenkielinen teksti jota malli ei tunne", None, "s2"), (306, "ещё один текст на другом языке", None, "s2"),
             (307, " ".join(WORDS["en"] + WORDS["de"]), None, "s2")]
    return [(i, t, lang, s, None if t is None else len(t), 7 * i, f"row {i}", None) for i, t, lang, s in rows]


def test_each_stage_does_its_work(spark, scratch):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = []
    for k, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, scratch)
        if k < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        kept.append({r.doc_id: r for r in docs.collect()})
    first, single, clean, mixed, encoded = kept
    assert all((r.score, r.doc, r.finish) == (7 * i, f"row {i}", None) for step in kept[:4] for i, r in step.items())
    assert set(range(308)) - set(first) == {302, 303, 305, 306} and all(r.lang for r in first.values())
    assert first[10].lang == "en" and first[20].lang == "de"
    assert set(first) - set(single) == {300, 301}
    assert clean[304].text == first[304].text.replace("a.b@example.org", "<email>") != first[304].text and clean[304].n_chars == len(clean[304].text)
    assert set(mixed) <= set(clean) and set(encoded) == set(mixed)
    assert encoded[1].decoded.split()[0].removesuffix("</w>") in clean[1].text


def test_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
