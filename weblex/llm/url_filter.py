"""Judging urls by lists of host and path rules, without joins.

A filter cascade is a row of Bloom filters.  The first holds the listed
keys.  It also lets through some other keys of the corpus; the second holds
those, the third the listed keys that the second lets through, and so on,
until nothing is let through by mistake.  All keys that occur in the corpus
are considered, so for them the answer is exact.  The filters are small,
about 1.5 * log2(corpus keys / listed keys) bits for each listed key, and
travel to the tasks as constants.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.shared import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, ASCII-lower-cased, and the path.

    Both are empty for null and for urls without ``://``.
    """
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """All rule keys that would fit a url, longest first.

    A key is a host suffix followed by a path prefix.  Only prefixes as long
    as some rule's path can be listed, so only those are made.
    """
    labels = F.split(host, r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    ranked = F.array_sort(F.transform(F.array_distinct(keys), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.transform(ranked, lambda k: k["key"])


@dataclass(frozen=True)
class Level:
    """A Bloom filter: ``bits`` as bytes, ``hashes`` positions for each key."""

    number: int
    hashes: int
    size: int
    bits: bytes = b""

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.size)) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for p in self.positions(key):
            byte = F.ascii(F.decode(F.substring(F.lit(self.bits), (p / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
            found &= F.getbit(byte, (p % 8).cast("int")) == 1
        return found


def build_level(keys: DataFrame, n: int, false_share: float, number: int) -> Level:
    """A filter of ``n`` keys that lets through ``false_share`` of all others."""
    hashes = max(1, round(-math.log2(false_share)))
    level = Level(number, hashes, max(64, math.ceil(1.5 * n * hashes)))
    rows = (keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
            .groupBy((F.col("p") / 8).cast("int").alias("byte"))
            .agg(F.bit_or(F.pow(F.lit(2), F.col("p") % 8).cast("int")).alias("bits")))
    bits = bytearray(level.size // 8 + 1)
    for row in rows.toLocalIterator():
        bits[row["byte"]] = row["bits"]
    return Level(number, hashes, level.size, bytes(bits))


class Cascade:
    """Exact membership of the keys of a corpus in a list."""

    def __init__(self, levels: Sequence[Level]):
        self.levels = list(levels)

    def has(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.has(key) & ~found
        return found

    @classmethod
    def build(cls, listed: DataFrame, corpus: DataFrame) -> Cascade:
        """From ``key`` columns: ``listed`` holds the list, ``corpus`` every
        key that will be asked for, in any number of copies."""
        listed = listed.distinct()
        n = listed.count()
        if not n:
            return cls([])
        total = corpus.agg(F.approx_count_distinct("key")).first()[0]
        levels = [build_level(listed, n, min(0.5, n / max(1, total)), 0)]
        # Few other keys of the corpus get this far: about as many as are listed.
        inside = listed
        wrong = written(corpus.where(levels[0].has(F.col("key"))).distinct().join(listed, "key", "left_anti"), "filter-keys")
        while n := wrong.count():
            levels.append(build_level(wrong, n, 0.5, len(levels)))
            inside, wrong = wrong, inside.where(levels[-1].has(F.col("key")))
        return cls(levels)


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each url.

    ``pages`` needs ``page_id`` and ``url``.  Of the rules that fit, the
    longest (host and path together) decides; ``rule`` is its host and path.
    Urls that none fits, null and malformed ones among them, get ``default``
    and a null rule.  If both lists hold the same rule, it blocks.
    """
    spark: SparkSession = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    lengths = sorted({len(r.path) for r in rules})
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths) if rules else F.array().cast("array<string>"))
    corpus = keyed.select(F.explode("keys").alias("key"))
    lists = {v: Cascade.build(spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == v], "key string"), corpus)
             for v in ("block", "allow")}

    def listed(key: Column) -> Column:
        verdict = F.when(lists["block"].has(key), "block").when(lists["allow"].has(key), "allow")
        return F.struct(key.alias("rule"), verdict.alias("verdict"))

    judged = F.transform("keys", listed)
    first = F.get(F.filter(judged, lambda x: x["verdict"].isNotNull()), F.lit(0))
    return keyed.withColumn("found", first).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
