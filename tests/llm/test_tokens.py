"""Token files and BPE against the tokenizers library on small texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weblex.llm import bpe, token_files
from weblex.llm.shared import tokenizer_file

# Odd texts made up for the test.
TEXTS = [
    None, "", " \n\t ", "a b  c", "<|endoftext|>x <|startoftext|>", "don't I'LL we've '", "aaaa " + "a" * 5000,
    "e\u0301 \u0301x", "日本語 テスト１２３ ½", "ΑΣ ΟΔΟΣ İi", "\x1c\x1dq\x85z\u2003w", "🙂👍🏽 !!??..--", "word " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file("word_bpe_49k.json")


def library_ids(tokenizer_json, texts):
    t = Tokenizer.from_str(tokenizer_json)
    t.no_truncation()
    t.no_padding()
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, ids string").repartition(3)


def test_guess_and_check_gives_the_ids_of_the_library(tokenizer_json):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abthein'sé .,<|>\t\n0٣", k=50)) for _ in range(2000)]
    got = bpe.Bpe(tokenizer_json)
    from weblex.llm.shared import PieceEncoder

    ids = PieceEncoder(got.pieces, max_pieces=500)
    for some in (texts[:1000], texts[1000:]):
        assert [np.frombuffer(x, "<i4").tolist() for x in ids(pa.array(some))] == library_ids(tokenizer_json, some)


def test_encode_decode_digests(spark, tokenizer_json):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    got = sorted(tuple(r) for r in bpe.digests(bpe.encode_decode(documents(spark, rows), tokenizer_json)).collect())
    t = Tokenizer.from_str(tokenizer_json)
    want = []
    for (i, _), ids in zip(rows, library_ids(tokenizer_json, [x for _, x in rows]), strict=True):
        text = t.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want)


def test_token_files_round_trip(spark, scratch, tokenizer_json):
    rows = [(7 * i - 20, t) for i, t in enumerate(TEXTS)] + [(1, TEXTS[3])]
    docs = documents(spark, rows)
    folder = f"{scratch}/files"
    odd = docs.union(spark.createDataFrame([(None, "without an id", "extra")], docs.schema))
    token_files.write(odd, tokenizer_json, folder, end_id=1, docs_per_shard=4)
    assert token_files.shards(spark, folder).count() > 1
    got = [tuple(r) for r in token_files.read_index(spark, folder).collect()]
    ids = dict(zip([i for i, _ in rows], library_ids(tokenizer_json, [t for _, t in rows]), strict=True))
    start = 0
    for doc, at, n, crc in sorted(got):
        want = np.array([*ids[doc], 1], "<u4")
        assert (at, n, crc) == (start, len(want), zlib.crc32(want.tobytes()))
        start += n
    assert len(got) == len(rows)


def test_token_files_of_an_empty_table(spark, scratch, tokenizer_json):
    docs = documents(spark, [(1, "x")]).where("false")
    folder = f"{scratch}/none"
    token_files.write(docs, tokenizer_json, folder)
    assert token_files.read_index(spark, folder).count() == 0
    assert bpe.digests(bpe.encode_decode(docs, tokenizer_json)).count() == 0
