"""Groups of near-duplicate documents, by SuperMinHash and exact comparison.

1. Each document becomes the set of its word shingles, hashed to 64 bits,
   and a SuperMinHash signature of it.  Of equal sets one goes on.
2. Signatures are cut into bands.  Documents that agree in a band are
   candidates; a band value links each to the smallest of them, never all
   pairs.
3. Candidates that hang together are compared exactly, on their full sets.
   Large groups are cut into parts, so no group has to fit into one task.
   All parts are compared with the same few documents, which connects the
   near copies among them; only what stays apart goes through all parts.
4. Links of similar documents are joined into components.

With 32 bands of 5 values, a pair at a similarity of 0.8 shares no band
three times in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblex.llm.components import components
from weblex.llm.shared import text_slices, written

BANDS, BAND_VALUES = 32, 5
#: Shingles of documents that are compared at a time, and what each document adds to its own.
PART_WEIGHT, EACH_WEIGHT = 200_000, 1_000
#: Documents of a large group that all others of it are compared with.
PIVOTS = 8
#: ASCII white space, which alone separates words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Sequence[bytes | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each UTF-8 text's shingles of ``size`` words.

    A-Z are lower-cased.  A text of fewer words is one shingle; null and
    texts without a word have none.
    """
    texts = [(t or b"").lower() for t in texts]
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes, from the running sums of all.
    power = np.cumprod(np.full(len(data), ODD, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power))
    undo = np.cumprod(np.full(len(data), pow(ODD, -1, 1 << 64), np.uint64))
    words = mixed((sums[ends] - sums[starts]) * undo[starts])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    count = np.diff(first)
    short: dict[int, np.uint64] = {}
    joined = words
    for n in range(1, size):
        short |= {i: joined[first[i]] for i in np.flatnonzero(count == n)}
        joined = mixed(joined[:-1] * np.uint64(ODD) + words[n:])
    return [np.array([short[i]] if i in short else [], np.uint64) if count[i] < size
            else np.unique(joined[first[i]:first[i + 1] - size + 1]) for i in range(len(texts))]


def super_min_hash(sets: Sequence[np.ndarray], length: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``length`` values for each set.

    Each element visits all positions in an order of its own; on its step
    ``j`` it offers ``j`` plus a random fraction, and the smallest offer
    stays.  Offers only grow, so a set is done once each position has one.
    Steps are taken by the elements of all sets at a time.
    """
    out = np.full(len(sets) * length, np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seeds = np.concatenate([np.empty(0, np.uint64), *sets])
    order = None
    for j in range(length):
        if not len(row):
            break
        random = mixed(seeds + np.uint64((j + 1) * ODD % (1 << 64)))
        pick = j + ((random >> np.uint64(32)) % np.uint64(length - j)).astype(np.int64)
        if order is None:
            position = pick
        else:
            each = np.arange(len(row))
            position = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, j]
        offer = np.uint64(j << 32) | (random & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, row * length + position, offer)
        full = out.reshape(-1, length).max(axis=1) < np.uint64((j + 1) << 32)
        go = ~full[row]
        if order is None:  # only now, as most elements of long texts take one step
            order = np.tile(np.arange(length, dtype=np.min_scalar_type(length)), (int(go.sum()), 1))
            order[np.arange(len(order)), pick[go]] = 0
        else:
            order = order[go]
        row, seeds = row[go], seeds[go]
    return out.reshape(-1, length)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), size)
            values = super_min_hash(sets, BANDS * BAND_VALUES).reshape(-1, BANDS, BAND_VALUES)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for i in range(BAND_VALUES):
                bands = mixed(bands * np.uint64(ODD) + values[:, :, i])
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def similar(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have an intersection of at least ``percent`` of their union."""
    size = np.array([len(s) for s in sets])
    _, element, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), size), seen[element] > 1
    owner, element = owner[common], (np.cumsum(seen > 1) - 1)[element[common]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    step = 4096
    for a in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        part = slice(*np.searchsorted(element, [a, a + step]))
        has = np.zeros((len(sets), step), np.float32)
        has[owner[part], element[part] - a] = 1
        both += has @ has.T
    return 100 * both >= percent * (size[:, None] + size - both)


def linked(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the labels of similar documents in each ``work`` group.

    ``docs`` has ``text``, ``label``, ``work`` and ``side``: documents of one
    side are not compared with each other, except on side 0.  Documents of
    equal label are known to belong together.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_slices(batches, "text"):
            yield from zip(*(batch[c].to_pylist() for c in ("work", "label", "side")),
                           shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), size), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(groups(batches), key=lambda r: r[0]):
            _, labels, side, sets = zip(*rows, strict=True)
            names, label = np.unique(labels, return_inverse=True)
            link, side = similar(sets, percent), np.array(side)
            a, b = np.nonzero(link & ((side[:, None] != side) | (side == 0)))
            link = np.eye(len(names), dtype=bool)
            link[label[a], label[b]] = True
            # One link to the smallest label reached says as much as all.
            least, old = np.arange(len(names)), None
            while old is None or (least != old).any():
                old, least = least, np.where(link, least, len(names)).min(axis=1)
            some = least != np.arange(len(names))
            yield pa.RecordBatch.from_pydict({"a": names[some], "b": names[least[some]]})

    return docs.repartition("work").sortWithinPartitions("work").select(
        "work", "label", "side", "text").mapInArrow(run, "a long, b long")


def similar_links(docs: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the similar ones of each group of candidates.

    ``candidates`` has ``node`` (a document), ``group`` and ``weight``.  A
    large group is cut into parts.  Each document is compared with those of
    its part and with a few pivots, which visit all parts of the group.  In
    a group of near copies that connects all.  What it leaves apart is then
    compared with the whole group, part by part.
    """
    groups = candidates.groupBy("group").agg(F.ceil(F.sum("weight") / PART_WEIGHT).cast("int").alias("parts"))
    nodes = written(candidates.join(groups, "group").withColumn("at", F.xxhash64("node")), "candidates")
    part = F.pmod("at", F.col("parts")).cast("int")
    # The order of the pivots must not depend on the part they are in.
    order = F.struct(F.xxhash64("at").alias("order"), F.col("node"))
    pivots = (nodes.where("parts > 1").groupBy("group", F.pmod("at", F.lit(PIVOTS)).alias("slot"))
              .agg(F.min(order)["node"].alias("node"), F.first("parts").alias("parts"))
              .select("node", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    placed = nodes.select("node", "group", part.alias("part")).union(pivots).distinct()

    def compared(placed: DataFrame, name: str) -> DataFrame:
        # The same join at every size: a broadcast of all candidates would not last.
        texts = docs.select("doc_id", "text").join(placed.hint("merge"), F.col("doc_id") == F.col("node"))
        return written(linked(texts, size, percent).distinct(), name)

    links = compared(placed.select("node", F.col("node").alias("label"), F.xxhash64("group", "part").alias("work"),
                                   F.lit(0).alias("side")), "similar")
    large = nodes.where("parts > 1")
    if large.isEmpty():
        return links
    labels = components(links).select("node", F.col("component").alias("found"))
    large = written(large.join(labels, "node", "left").withColumn("label", F.coalesce("found", "node")).drop("found"), "labelled")
    sizes = large.groupBy("group", "label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    most = F.max(F.struct("n", "label", "weight"))
    apart = sizes.groupBy("group").agg(most["label"].alias("main"), F.count("*").alias("labels"), F.ceil(
        (F.sum("weight") - most["weight"]) / PART_WEIGHT).cast("int").alias("rests")).where("labels > 1")
    left = written(large.join(apart, "group"), "apart")
    rest = F.pmod(F.xxhash64("at"), F.col("rests")).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    pieces = left.select("node", "label", "group", part.alias("part"), every("rests").alias("rest"), F.lit(1).alias("side")).union(
        left.where("label != main").select("node", "label", "group", every("parts").alias("part"), rest.alias("rest"), F.lit(2).alias("side")))
    more = compared(pieces.select("node", "label", F.xxhash64("group", "part", "rest").alias("work"), "side"), "similar-apart")
    return links.union(more)


def near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs a bigint ``doc_id`` and ``text``; other columns are
    ignored.  Documents are linked if the intersection of their sets of
    ``size``-word shingles is at least ``percent`` of the union; the
    component is named after the smallest ``doc_id`` that can be reached,
    and that document is kept.  Documents without words are linked with
    nothing and kept.
    """
    found = written(signatures(docs, size), "signatures")
    sets = found.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    sets = written(sets, "distinct-sets")
    banded = written(found.select("doc_id", "bands").join(sets.select("doc_id"), "doc_id"), "bands").select(
        "doc_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    heads = written(heads.select("band", "head"), "band-heads")
    candidates = components(banded.join(heads, "band").where("doc_id != head").select("doc_id", "head"))

    weighed = candidates.join(sets.select(F.col("doc_id").alias("node"), (F.col("n_shingles") + EACH_WEIGHT).alias("weight")), "node")
    links = similar_links(docs, weighed.withColumnRenamed("component", "group"), size, percent)
    groups = components(links)
    named = sets.join(groups, F.col("doc_id") == F.col("node"), "left").where("copies > 1 or component is not null")
    named = written(named.select("set_key", F.coalesce("component", "doc_id").alias("component")), "named-sets")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps."""
    gone = near_duplicates(docs, size=size, percent=percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
