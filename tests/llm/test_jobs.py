"""The whole jobs over small tables: their rules, numbers of results and splits."""

from __future__ import annotations

import zlib

import numpy as np

from weblex.llm import jobs


def test_vector_jobs(spark, scratch):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(120, 8)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>").write.parquet(
        f"{scratch}/embeddings.parquet")
    whole = np.floor(256 * data.astype(float)).astype(int)
    for job, every, k, rows in ((jobs.top_inner_products, 50, 5, whole), (jobs.find_neighbours, 20, 20, data.astype(float))):
        got = {(r.query_id, r["rank"]): r.vec_id for r in job(spark, scratch).collect()}
        want = {}
        for q in range(0, 120, every):
            order = [i for i in np.lexsort((np.arange(120), -(rows @ rows[q]))) if i != q]
            want |= {(q, n + 1): i for n, i in enumerate(order[:k])}
        assert got == want


def test_document_jobs(spark, scratch):
    """Made-up texts in two languages; of three, two share exactly four fifths of their four-word shingles."""
    words = {"en": "the and with that from have", "de": "der und mit dass von haben"}
    rows = [(i, " ".join(words[lang].split()[i % 5:] + [f"w{i}"]), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    base = [f"a{i}" for i in range(30)]
    rows += [(100, " ".join(base), "en"), (101, " ".join([*base[:-3], "x", "y", "z"]), "en"), (102, " ".join([*base[:-4], *"wxyz"]), "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.group_near_duplicates(spark, scratch).collect()}
    assert [groups[i] for i in (100, 101, 102)] == [(27, 100), (27, 100), (27, 102)]
    held = {r.doc_id: r.held_out for r in jobs.identify_languages(spark, scratch).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i, _, _ in rows}
