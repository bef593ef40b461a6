"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np

from weblex.llm import language_id

WORDS = {"en": "the and with that from have this there would which".split(),
         "de": "der und mit dass von haben dieser würde welche nicht".split(),
         "fr": "les et avec que depuis avoir cette là serait été".split()}


def documents(spark, n):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 40))), lang, "extra")
            for i, lang in enumerate(rng.choices(list(WORDS), weights=[8, 2, 1], k=n))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def test_held_out_texts_are_recognised(spark):
    docs = documents(spark, 600)
    model = language_id.fit(docs.where("doc_id % 3 != 1"), per_language=100)
    got = language_id.predict(docs.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 < r.score < 1 for r in got)


def test_texts_without_letters_and_without_a_model(spark):
    docs = documents(spark, 60)
    model = language_id.fit(docs)
    odd = [None, "", " \n", "12 34 !?", "日本", "the " * 100_000, "é"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(rows, model).collect()}
    assert [got[i] for i in range(4)] == [("und", 0.0)] * 4
    assert got[5][0] == "en" and all(got[i][0] in WORDS and 0 < got[i][1] <= 1 for i in (4, 5, 6))
    assert language_id.fit(docs.selectExpr("doc_id", "text", "cast(null as string) lang")) is None
    assert {r.lang_pred for r in language_id.predict(rows, None).collect()} == {"und"}
    assert language_id.predict(rows.where("false"), model).count() == 0


def test_calibration_recovers_a_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    labels = np.array([rng.choice(3, p=row) for row in p])
    assert abs(language_id.calibrate(logits * 4, labels) - 4) < 0.5
