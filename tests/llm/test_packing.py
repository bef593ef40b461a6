"""Packing: every id in one place, sequences full, ids as the tokenizers library gives them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from weblex.llm.packing import Packer, _encoder, before_words, checksums, pack
from weblex.llm.shared import tokenizer_file

# Odd texts made up for the test.
TEXTS = [None, "", " ", "  a  b ", "a\n b\n\n  c\t d", "don't I'LL we've", "x  y  z 　w  ", "<|endoftext|> a <|endoftext|>b",
         "日本語 テスト 123 ½", "🙂👍🏽 !!??.. --", " \x1c \x1f x \x85 y", "word " * 5000, "a" * 9000]


def library_ids(texts):
    t = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    t.no_truncation()
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_pieces_have_the_ids_of_whole_texts():
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab'st 1.,\n\t\r   é日<|", k=40)) for _ in range(3000)]
    got = _encoder(tokenizer_file("byte_bpe_50k.json"))(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == library_ids(texts)
    assert before_words(pa.array(["xx", "a b  c", ""]).slice(1)).to_pylist() == [["a", " b ", " c"], []]


def test_packed_documents(spark):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 300))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    packed = pack(docs, tokenizer_file("byte_bpe_50k.json"), length=256, end_id=1)
    rows = packed.collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        found[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = len(ids)
        assert ids
    for i, want in enumerate(library_ids(texts)):
        assert [x for _, part in sorted(found[i].items()) for x in part] == [*want, 1]
        at = 0
        for start, part in sorted(found[i].items()):
            assert start == at
            at += len(part)
    assert {r.doc_id: r.doc_tokens for r in rows} == {i: len(x) + 1 for i, x in enumerate(library_ids(texts))}
    short = 0
    for parts in sequences.values():
        size = sum(parts.values())
        assert sorted(parts) == [sum(n for at, n in parts.items() if at < p) for p in sorted(parts)]
        assert size == 256 or size.bit_count() == 1
        short += size < 256
    assert short <= 2 * 8
    row = checksums(packed).orderBy("doc_id", "start").first()
    assert (row.doc_id, row.start, row.length, row.doc_tokens) == (0, 0, 1, 1)


def test_few_rests_are_cut():
    packer, rng = Packer(64), random.Random(1)
    for i in range(3000):
        packer.add(i, bytes(4 * rng.randint(1, 64)))
    before = sum(len(s) for s in packer.done)
    packer.settle()
    assert sum(len(p[3]) // 4 for s in packer.done for p in s) == sum(
        n for n in {p[0]: p[1] for s in packer.done for p in s}.values())
    assert before > 2700


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).count() == 0
