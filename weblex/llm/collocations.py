"""Phrases of two to four words that occur together far more often than apart.

A phrase scores by its weakest cut: how often it occurs, against how often
its two parts do.  Longer phrases are grown from shorter ones, best first.
Whatever a phrase is grown to, it occurs no more often than the phrase
itself, while its first words, and its last ones, stay as frequent as they
are.  That bounds the scores of all that can grow from it to the right and
to the left.  Only phrases whose bound reaches the score where a language's
list is expected to end are grown.  If too few phrases above that score
survive, the score is lowered and more are grown, until the list is settled.

Counts are made over the whole corpus, in passes: words, pairs, and the
grown phrases.  Which phrases matter to a pass travels to the tasks as a
bitmap of fixed size over hashes.  A wrong hit costs a needless count and
changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblex.llm.shared import text_slices, written

LONGEST = 4
#: Bits of a bitmap of phrases: 2 MB.
BITS = 1 << 24
#: Bytes of text that a task counts at a time.
SLICE = 4 << 20
SPACE = np.isin(np.arange(256), [0x20, 0x09])
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
#: The score of a phrase is this times its occurrences, over the sum of those of its parts.
UNIT = 2_000_000


def bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each ``lang`` and ``phrase``."""
    bit = F.crc32(F.concat_ws("\n", "lang", "phrase")) % BITS
    words = phrases.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy()
    return out


class Grams:
    """The word sequences of some texts, level by level.

    ``at`` holds the place of each occurrence's first word, ``code`` which of
    the distinct ``phrases`` stands there.
    """

    def __init__(self, texts: pa.Array):
        data = np.frombuffer("\n".join([*texts.fill_null("").to_pylist(), ""]).encode(), np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        apart = SPACE[data] | BREAK[data]
        edges = np.flatnonzero(np.diff(~apart, prepend=False, append=False)).astype(np.int64)
        starts = edges[::2]
        # Words and the gaps between them by turns; every other one is a word.
        offsets = edges if len(edges) else np.zeros(1, np.int64)
        both = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = both.take(pa.array(np.arange(0, len(both), 2))).dictionary_encode()
        self.phrases: pa.Array = coded.dictionary
        self.code = coded.indices.to_numpy()
        self.at = np.arange(len(self.code))
        self.words, self.word_code = self.phrases, self.code
        #: Which stretch without a break each word is in.
        self.piece = np.cumsum(BREAK[data])[starts]
        self.size = 1

    def marked(self, lang: str, *bitmaps: np.ndarray | None) -> Iterator[np.ndarray | None]:
        """For each bitmap, per occurrence whether its phrase is in it."""
        phrases = self.phrases.to_numpy(zero_copy_only=False)
        bit = np.array([zlib.crc32(f"{lang}\n{p}".encode()) for p in phrases], np.int64) % BITS
        for bits in bitmaps:
            yield None if bits is None else (bits[bit >> 6] >> (bit & 63) & 1 == 1)[self.code]

    def grow(self, usable: np.ndarray | None, wanted: np.ndarray | None) -> None:
        """One word more: both parts of a phrase must be usable, and one of them wanted, if these are given."""
        next_to = self.at[1:] == self.at[:-1] + 1
        pair = np.flatnonzero(next_to if usable is None else next_to & usable[1:] & usable[:-1])
        at = self.at[pair]
        good = self.piece[at] == self.piece[at + self.size] if len(at) else np.empty(0, bool)
        if wanted is not None:
            good &= wanted[pair] | wanted[pair + 1]
        pair, at = pair[good], at[good]
        last = self.word_code[at + self.size]
        both, code = np.unique(self.code[pair].astype(np.int64) * max(1, len(self.words)) + last, return_inverse=True)
        first, second = np.divmod(both, max(1, len(self.words)))
        self.phrases = pc.binary_join_element_wise(self.phrases.take(pa.array(first)), self.words.take(pa.array(second)),
                                                   pa.scalar(" ", pa.large_string()))
        self.at, self.code, self.size = at, code, self.size + 1


def counted(docs: DataFrame, size: int, usable: Sequence[np.ndarray] = (), wanted: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often phrases of ``size`` words occur in ``docs``.

    ``usable`` has bitmaps of phrases of one word, two words and so on; only
    phrases made of these count.  At least one of the two parts that are a
    word shorter must be in the bitmap ``wanted``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            for lang in batch["lang"].unique().to_pylist():
                grams = Grams(batch["text"].filter(pc.equal(batch["lang"], lang)))
                for k in range(1, size):
                    grams.grow(*grams.marked(lang, usable[k - 1] if k <= len(usable) else None, wanted if k == size - 1 else None))
                n = np.bincount(grams.code, minlength=len(grams.phrases))
                for i in range(0, len(n), 50_000):
                    part = grams.phrases.slice(i, 50_000).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), part, pa.array(n[i:i + 50_000])],
                                                     ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def ratio(a: Column, together: Column) -> Column:
    """``floor(UNIT * a / together)``, exactly."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(UNIT), together.cast("decimal(20,0)"))


def words_of(phrase: Column, first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with the ``l``, ``r`` and ``score`` of their weakest cut, and ``bound``.

    Where a part is not in ``known``, the phrase is below every score that
    matters and has none.  Nothing that grows from a phrase can score more
    than its bound.
    """
    size = F.size(F.split("phrase", " "))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", words_of(F.col("phrase"), 1, F.col("k"))).withColumn(
        "rest", words_of(F.col("phrase"), F.col("k") + 1, F.lit(LONGEST)))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], "left")
    weakest = F.min(F.struct(ratio(F.col("n"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r"))
    most = [F.min(ratio(F.col("n"), F.col("n") + F.col(side))) for side in ("l", "r")]
    found = cuts.groupBy("lang", "phrase", "n").agg(
        weakest.alias("cut"), F.greatest(*most).alias("bound"), F.bool_and(F.col("l").isNotNull() & F.col("r").isNotNull()).alias("whole"))
    return found.select("lang", "phrase", "n", "bound", *(F.when(F.col("whole"), F.col(f"cut.{c}")).alias(c) for c in ("l", "r", "score")))


def collocations(docs: DataFrame, *, limit: int = 2000, least: int = 30, absorbed: int = 80) -> DataFrame:
    """The ``limit`` best phrases of each language.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are
    ignored, null and empty texts have no words, and repeated rows count
    each.  A-Z are lower-cased.  Phrases never reach over punctuation or a
    line break, and occur at least ``least`` times.  One is left out if a
    longer phrase that holds it has at least ``absorbed`` percent of its
    occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its parts at the weakest cut),
    ``n`` (words of the language) and ``score``, by which phrases are
    ranked, then by ``a``, then by their text.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    every = written(counted(docs, 1), "words")
    total = written(every.groupBy("lang").agg(F.sum("n").alias("total")), "language-sizes")
    words = written(every.where(F.col("n") >= least), "frequent-words")
    frequent = bitmap(words)
    pairs = written(counted(docs, 2, [frequent]).where(F.col("n") >= least), "frequent-pairs")
    scores = written(scored(pairs, words), "pair-scores")
    usable = [frequent, bitmap(pairs)]
    spare, settled = 4, None
    while True:
        # Where each language's list is expected to end: 0 if its pairs are few.
        order = Window.partitionBy("lang").orderBy(F.desc("score"), "phrase")
        ends = scores.select("lang", "score", F.row_number().over(order).alias("nth")).where(F.col("nth") <= spare * limit)
        ends = ends.groupBy("lang").agg(F.when(F.count("*") == spare * limit, F.min("score")).otherwise(0).alias("end"))
        if settled is not None:  # settled languages need no more phrases than before
            ends = ends.join(settled.where("settled").select("lang", F.col("end").alias("old")), "lang", "left").select(
                "lang", F.coalesce("old", "end").alias("end"))
        ends = written(ends, "expected-ends")
        phrases, level, known = scores, scores, words.unionByName(pairs)
        for size in range(3, LONGEST + 1):
            grown = bitmap(level.join(ends, "lang").where("bound >= end"))
            longer = written(counted(docs, size, usable, grown).where(F.col("n") >= least), "grown-phrases")
            known = known.unionByName(longer)
            level = written(scored(longer, known), "grown-scores")
            phrases = phrases.unionByName(level)
        parts = phrases.where(F.size(F.split("phrase", " ")) > 2)
        size = F.size(F.split("phrase", " "))
        inside = parts.select("lang", "n", F.explode(F.array(
            words_of(F.col("phrase"), F.lit(1), size - 1), words_of(F.col("phrase"), F.lit(2), size - 1))).alias("phrase"))
        inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        own = F.col("n").cast("decimal(20,0)") * absorbed
        left = phrases.join(ends, "lang").where("score >= end").join(inside, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < own))
        best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
        top = written(left.withColumn("rank", best).where(F.col("rank") <= limit), "best-phrases")
        settled = written(ends.join(top.groupBy("lang").count(), "lang", "left").select(
            "lang", "end", ((F.col("end") == 0) | (F.coalesce("count", F.lit(0)) == limit)).alias("settled")), "settled")
        if settled.where("not settled").isEmpty():
            break
        spare *= 4
    return top.join(total, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
