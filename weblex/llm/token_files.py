"""Token ids of documents in flat binary files that can be memory-mapped.

A data set is a folder of shards in ascending order of document id.  Shard
``s`` has three flat little-endian files, each named in the manifest:

``.ids``      the token ids of its documents, one after the other, as
              unsigned 16-bit integers if the vocabulary fits, else 32-bit;
``.offsets``  unsigned 64-bit position of each document's first id within
              the shard, and a last one for the end;
``.docs``     signed 64-bit document ids.

``manifest/`` is a small Parquet table with one row per shard: its files,
its numbers of documents and ids.  The position of a shard in the whole data
set is the sum of the ids of all shards before it, so shards are written
independently and a lost task only writes its own shard again, under a new
name.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblex.llm.shared import PieceEncoder, text_slices
from weblex.sources.fs import arrow_files

MANIFEST = "shard int, file string, dtype string, n_docs long, n_ids long"


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """Kept by a Python worker from one task to the next."""
    from tokenizers import Tokenizer

    tokenizer, dtype = Tokenizer.from_str(tokenizer_json), id_type(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def pieces(new: list[str]) -> Iterator[bytes]:
        # One long text for many pieces costs far less than a call for each.
        for i in range(0, len(new), 200):
            some = new[i:i + 200]
            found = tokenizer.encode("\n".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(p) + 1 for p in some])
            cuts = np.searchsorted([a for a, _ in found.offsets], starts)
            ids = np.array(found.ids, dtype)
            yield from (ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    return PieceEncoder(pieces)


def shard_bounds(docs: DataFrame, docs_per_shard: int = 10_000) -> list[int]:
    """Document ids that cut ``docs`` into shards of about ``docs_per_shard`` rows each."""
    n = max(1, math.ceil(docs.count() / docs_per_shard))
    if n == 1:
        return []
    return sorted(set(docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 100 * n)).first()[0] or []))


def encode(docs: DataFrame, tokenizer_json: str, *, end_id: int | None = None, bounds: Sequence[int] = ()) -> DataFrame:
    """``doc_id``, ``ids`` (the little-endian token ids of each whole text) and ``shard``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null text is empty.  A row without a ``doc_id`` has no place in a data
    set and is left out.  ``end_id`` is appended to each document.  The
    shard is the number of ``bounds`` below the document's id.  The
    tokenizer must be one whose tokens never span white space.
    """
    bounds = np.array(bounds, np.int64)
    dtype = id_type(tokenizer_json)
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _encoder(tokenizer_json)
        for batch in text_slices(batches, "text"):
            ids = [x + end for x in texts(batch["text"])]
            shard = np.searchsorted(bounds, batch["doc_id"].to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(shard)], ["doc_id", "ids", "shard"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary, shard int")


def id_type(tokenizer_json: str) -> str:
    """``<u2`` if every id of the tokenizer fits in 16 bits, else ``<u4``."""
    spec = json.loads(tokenizer_json)
    most = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return "<u2" if most < 1 << 16 else "<u4"


def write(docs: DataFrame, tokenizer_json: str, folder: str, *, end_id: int | None = None,
          docs_per_shard: int = 10_000) -> None:
    """Encode ``docs`` as :func:`encode` does and write them as a data set in ``folder``.

    The bounds of the shards are quantiles of ``doc_id``, so finding them
    does not encode anything.  Rows of equal ``doc_id`` are ordered by their
    ids.  An empty table makes a data set without shards.
    """
    bounds = shard_bounds(docs.where("doc_id is not null").select("doc_id"), docs_per_shard)
    dtype = id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_files(folder)
        fs.create_dir(root, recursive=True)
        name, at, lengths, docs, out = f"shard-{uuid.uuid4().hex}", None, [], [], None
        for batch in batches:
            if out is None:
                at, out = batch["shard"][0].as_py(), fs.open_output_stream(f"{root}/{name}.ids")
            ids = batch["ids"]
            for x in ids:
                out.write(x.as_buffer())
            lengths.append(pc.binary_length(ids).to_numpy() // np.dtype(dtype).itemsize)
            docs.append(batch["doc_id"].to_numpy())
        if out is not None:
            out.close()
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<u8")
            for suffix, data in (("offsets", offsets), ("docs", np.concatenate(docs).astype("<i8"))):
                with fs.open_output_stream(f"{root}/{name}.{suffix}") as f:
                    f.write(data.tobytes())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([at], pa.int32()), "file": [name], "dtype": [dtype],
                "n_docs": [len(offsets) - 1], "n_ids": [int(offsets[-1])]})

    encoded = encode(docs, tokenizer_json, end_id=end_id, bounds=bounds)
    (encoded.repartitionById(len(bounds) + 1, F.col("shard"))
     .sortWithinPartitions("doc_id", "ids").mapInArrow(run, MANIFEST)
     .write.parquet(f"{folder}/manifest"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with ``base``, the number of ids in all shards before."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def memory_map(folder: str, file: str, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of a shard; mapped, not read, if its disk is mounted."""
    fs, root = arrow_files(folder)

    def flat(suffix: str, kind: str) -> np.ndarray:
        path = f"{root}/{file}.{suffix}"
        if fs.get_file_info(path).size == 0:
            return np.empty(0, kind)
        if fs.type_name == "local":
            return np.memmap(path, kind, "r")
        with fs.open_input_file(path) as f:
            return np.frombuffer(f.read(), kind)

    return flat("ids", dtype), flat("offsets", "<u8"), flat("docs", "<i8")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a data set: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = memory_map(folder, row["file"], row["dtype"])
                at = offsets.astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (docs, at[:-1] + row["base"], np.diff(at), sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    found = shards(spark, folder)
    return found.repartition(max(1, found.count()), "shard").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
