"""Helpers that several operators of this package use."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from weblex.session import fresh_path
from weblex.sources.tables import table_path

#: UTF-8 bytes of text that a Python task handles at a time.
SLICE_BYTES = 1 << 20


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of a table, read file split by file split."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def unused(name: str, docs: DataFrame) -> str:
    """``name``, with underscores before it until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This cuts the lineage: later steps that use the rows several times do
    not compute them again, also when an executor is lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, from ``folder`` or TOKENIZER_DIR.

    It is a few MB, and travels to the tasks with their code, so executors
    need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(lengths):
            size += n
            if size >= most:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


class PieceEncoder:
    """Encodes texts by way of their distinct pieces.

    ``split`` cuts texts where no token ever spans the cut, so that the ids
    of a text are those of its pieces, one after the other.  As it stands,
    it suits tokenizers whose tokens never span white space.  ``encode``
    turns a list of distinct pieces into the bytes of their ids.  About
    ``max_pieces`` pieces are remembered; beyond that the later half, which
    holds the rarer ones, is forgotten and encoded again when met.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_pieces: int = 1_000_000,
                 split: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace):
        self.encode, self.split = encode, split
        self.max_pieces = max_pieces
        # Spaces at the ends of a text leave an empty piece.
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """For each text (null: empty) its ids, as joined by ``encode``."""
        pieces = self.split(texts.fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > self.max_pieces:
            self.known = dict(islice(self.known.items(), self.max_pieces // 2))
        found = list(map(self.known.get, distinct))
        at = [i for i, ids in enumerate(found) if ids is None]
        if at:
            new = distinct[at].tolist()
            for i, piece, ids in zip(at, new, self.encode(new), strict=True):
                found[i] = self.known[piece] = ids
        # Taken in order of the texts, the ids of all pieces lie one after the other.
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        cuts = np.frombuffer(ids.buffers()[1], np.int64)[pieces.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = ids.buffers()[2]
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
