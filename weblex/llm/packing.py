"""Packing documents into training sequences of a fixed length.

Each document is cut into whole sequences and a rest.  Rests are placed one
by one, as they come: of all sequences with room, and a new one, the rest
goes where the sum of the squared numbers of partly filled sequences at each
fill level grows least.  That keeps sequences of many different fill levels
open, so that most rests find one which they fill exactly.

Each task packs its own documents.  When it ends, or has many sequences
open, rests of the emptiest sequences are cut to fill up the fullest.  The
last one is dealt into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.llm.shared import PieceEncoder, text_slices

#: Partly filled sequences that a task keeps before it fills them up.
OPEN = 4096
#: Bytes that may begin white space beyond ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)])
#: Part of a document: its id, number of ids, where the part starts, and its ids.
Piece = tuple[int, int, int, bytes]


def before_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut before each space that a word follows at once.

    Byte-level tokenizers put such a space at the start of a token, whatever
    stands before it.
    """
    texts = pa.array(texts, pa.large_string()) if texts.type != pa.large_string() else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 0x20) & (~(SPACE | WIDE_SPACE))[data[1:]]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data.tobytes()))
    return pa.ListArray.from_arrays(np.searchsorted(cuts, offsets).astype(np.int32), pieces)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """Kept by a Python worker from one task to the next."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        spaced[i] = token.startswith("Ġ")  # which stands for a space
    ordinary = re.compile(r" [^\s<]+").fullmatch

    def pieces(new: list[str]) -> list[bytes]:
        out = [b""] * len(new)
        plain = [i for i, piece in enumerate(new) if ordinary(piece)]
        # Many pieces of one space and a word are one text: each begins where a token has a space.
        for k in range(0, len(plain), 200):
            some = plain[k:k + 200]
            ids = np.array(tokenizer.encode("".join([new[i] for i in some]), add_special_tokens=False).ids, "<u4")
            cuts = (4 * np.append(np.flatnonzero(spaced[ids]), len(ids))).tolist()
            data = ids.tobytes()
            for i, a, b in zip(some, cuts[:-1], cuts[1:], strict=True):
                out[i] = data[a:b]
        others = sorted(set(range(len(new))).difference(plain))
        for i, found in zip(others, tokenizer.encode_batch_fast([new[i] for i in others], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    return PieceEncoder(pieces, split=before_words)


class Packer:
    """Places pieces in sequences of ``length`` ids; finished ones are in ``done``."""

    def __init__(self, length: int, open_sequences: int = OPEN):
        self.length, self.most = length, open_sequences
        #: Partly filled sequences by fill level, and how many there are.
        self.levels: dict[int, list[list[Piece]]] = {}
        self.counts = np.zeros(length + 1, np.int64)
        self.done: list[list[Piece]] = []

    def add(self, doc: int, ids: bytes) -> None:
        """Place a document, given as 32-bit ids."""
        n = len(ids) // 4
        rest = n - n % self.length
        self.done += [[(doc, n, at, ids[4 * at:4 * (at + self.length)])] for at in range(0, rest, self.length)]
        if rest < n:
            self.place((doc, n, rest, ids[4 * rest:]))

    def place(self, piece: Piece) -> None:
        size = len(piece[3]) // 4
        # Growth of the sum of squares if a sequence moves from its level up by the piece; from 0 it is new.
        here, there = self.counts[:self.length - size + 1], self.counts[size:]
        growth = 2 * (there - here) + 2
        growth[-1] -= 2 * there[-1] + 1  # a full sequence counts no more
        growth[0] += 2 * here[0] - 1
        growth[1:][here[1:] == 0] = np.iinfo(np.int64).max
        level = len(growth) - 1 - int(growth[::-1].argmin())  # of equal ones the fullest
        sequence = [] if level == 0 else self.levels[level].pop()
        self.counts[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            self.done.append(sequence)
            return
        self.levels.setdefault(level + size, []).append(sequence)
        self.counts[level + size] += 1
        if self.counts.sum() > self.most:
            self.settle()

    def settle(self) -> None:
        """Finish all sequences: the emptiest fill up the fullest, the last one is dealt out."""
        left = [s for _, level in sorted(self.levels.items(), reverse=True) for s in level]
        self.levels, self.counts = {}, np.zeros_like(self.counts)
        pieces = [p for s in reversed(left) for p in s]  # taken from the front, the emptiest first
        total, first, taken = sum(len(p[3]) // 4 for p in pieces), 0, 0

        def take(most: int) -> Piece:
            nonlocal first, taken
            doc, n, start, ids = pieces[first]
            part = ids[4 * taken:4 * (taken + most)]
            piece = (doc, n, start + taken, part)
            taken += len(part) // 4
            if 4 * taken == len(ids):
                first, taken = first + 1, 0
            return piece

        def fill(sequence: list[Piece], room: int) -> None:
            while room:
                sequence.append(take(room))
                room -= len(sequence[-1][3]) // 4
            self.done.append(sequence)

        whole = total // self.length
        for sequence in left[:whole]:
            # Its own pieces lie at the back and are not taken by others.
            size = sum(len(p[3]) // 4 for p in sequence)
            del pieces[len(pieces) - len(sequence):]
            fill(sequence, self.length - size)
        for bit in reversed(range(self.length.bit_length())):
            if total % self.length >> bit & 1:
                fill([], 1 << bit)


def pack(docs: DataFrame, tokenizer_json: str, *, length: int = 2048, end_id: int | None = None) -> DataFrame:
    """The pieces of documents in sequences of ``length`` token ids.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are
    ignored.  Returns per piece ``doc_id``, ``start`` (its document's ids
    before it), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and
    ``offset`` in the sequence.  Sequences are full, but for a few in each
    task whose lengths are powers of two.  ``end_id`` is appended to each
    document; without it, null and empty texts have no piece.  Repeated rows
    are packed each for itself.  The tokenizer must be a byte-level one.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, texts = Packer(length), _encoder(tokenizer_json)
        number = TaskContext.get().partitionId() << 40

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for sequence in packer.done:
                at = 0
                for doc, n, start, ids in sequence:
                    rows.append((doc, start, ids, n, number, at))
                    at += len(ids) // 4
                number += 1
            packer.done = []
            for i in range(0, len(rows), 2_000):
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, pa.binary() if name == "ids" else pa.int64())
                    for name, c in zip(names, zip(*rows[i:i + 2_000], strict=True), strict=True)], names)

        for batch in text_slices(batches, "text"):
            for doc, ids in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), strict=True):
                packer.add(doc, ids + end)
            yield from finished()
        packer.settle()
        yield from finished()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def checksums(packed: DataFrame) -> DataFrame:
    """The pieces with the length and checksum of their ids instead of the ids."""
    return packed.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
