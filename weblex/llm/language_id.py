"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of hashed n-grams of one to three letters.  A
multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule: per weight it keeps a running sum of
gradients, and an L1 penalty leaves weights at zero until that sum is large
enough, an L2 penalty keeps the others small.  A temperature, fitted on
texts that were held back, makes the probabilities honest.

The model is fitted on a sample of labelled texts of a bounded size for each
language.  The document frequencies behind the IDF weights come from all
labelled texts, and prediction reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblex.llm.shared import text_slices

#: Hashed n-grams, a power of two.
FEATURES = 1 << 15
#: The label of texts without letters.
UNKNOWN = "und"
#: Bytes of text that a task turns into n-grams at a time.
SLICE = 1 << 20
#: Cells of the count matrix that a task holds at a time.
CELLS = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of texts the index of the first, and a row of n-gram counts for each.

    Only letters count, in lower case; all else is one space between words.
    """
    rows = CELLS // FEATURES
    for first in range(0, len(texts), rows):
        block = [(t or "").lower() for t in texts[first:first + rows]]
        codes = np.frombuffer(" ".join([*block, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        row = np.repeat(np.arange(len(block)), [len(t) + 1 for t in block])
        letter = _letters()[codes]
        keep = letter | np.append(False, letter[:-1])  # of several spaces, the first
        codes, row, letter = np.where(letter, codes, 32)[keep], row[keep], letter[keep]
        # A text starts after the space that ends the one before.
        cells = [(row * FEATURES + _bucket(codes))[letter]]
        for n in (2, 3):
            if len(codes) >= n:
                parts = [codes[i:len(codes) - n + 1 + i] for i in range(n)]
                mixed = parts[0]
                for p in parts[1:]:
                    mixed = mixed * np.uint64(0x1F123BB5) + p
                same = (row[:len(mixed)] == row[n - 1:])
                cells.append((row[:len(mixed)] * FEATURES + _bucket(mixed))[same])
        counts = np.bincount(np.concatenate(cells), minlength=len(block) * FEATURES)
        yield first, counts.reshape(len(block), FEATURES)


def _bucket(values: np.ndarray) -> np.ndarray:
    """A feature for each 64-bit value, by multiplicative hashing."""
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    #: Per feature, the largest share of a language's texts that have it.
    usual: np.ndarray | None = None
    #: Texts that are less familiar than this are in no language of the model.
    least_familiar: float = 0.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        """Rows of TF-IDF weights of length one (zero without letters)."""
        x = np.log1p(counts.astype(np.float32)) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def familiarity(self, x: np.ndarray) -> np.ndarray:
        """How usual the n-grams of rows of features are in a language of the model, 0 to 1.

        Unlike the best probability, this does not depend on the number of languages.
        """
        return np.zeros(len(x)) if self.usual is None else x @ self.usual / np.maximum(x.sum(axis=1), 1e-12)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, *,
               alpha: float = 1.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.001,
               passes: int = 3, seed: int = 0) -> np.ndarray:
    """Weights per feature and class from sparse rows of (features, values).

    ``z`` is the sum of gradients less the part already acted on, ``n`` that
    of their squares; the weights of a row follow from both when it is used.
    """
    z, n = np.zeros((2, FEATURES, classes), np.float32)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w, old = weights(z[at], n[at]), n[at]
            p = x @ w
            p = np.exp(p - p.max())
            p /= p.sum()
            p[labels[i]] -= 1
            g = x[:, None] * p
            new = old + g * g
            z[at] += g - (np.sqrt(new) - np.sqrt(old)) / alpha * w
            n[at] = new
    return weights(z, n)


def fit(docs: DataFrame, *, per_language: int = 1000) -> LanguageModel | None:
    """A model from the ``text`` and ``lang`` of labelled documents.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows where ``lang`` or
    ``text`` is null are left out.  About ``per_language`` texts of each
    language, picked by a hash of ``doc_id``, fit the weights and the
    temperature.  Without labelled texts there is no model: None.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FEATURES, np.int64), 0
        for batch in text_slices(batches, "text", SLICE):
            texts += batch.num_rows
            for _, counts in ngram_counts(batch["text"].to_pylist()):
                found += np.count_nonzero(counts, axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES), "texts": found})

    known = np.zeros(FEATURES)
    for r in docs.select("text").mapInArrow(frequencies, "feature long, texts long").groupBy("feature").agg(
            F.sum("texts").alias("texts")).toLocalIterator():
        known[r["feature"]] = r["texts"]
    idf = np.log((1 + sum(sizes.values())) / (1 + known)).astype(np.float32) + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel([], idf, np.empty(0))
        for batch in text_slices(batches, "text", SLICE):
            for first, counts in ngram_counts(batch["text"].to_pylist()):
                x = model.features(counts)
                at = [np.flatnonzero(row).astype(np.int32) for row in x]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(first, len(x)), batch["doc_id"].slice(first, len(x)),
                     pa.array([a.tobytes() for a in at]),
                     pa.array([row[a].tobytes() for row, a in zip(x, at, strict=True)])], ["lang", "doc_id", "at", "x"])

    share = F.element_at(F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, per_language / n))), F.col("lang"))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    got = sorted(picked.select("lang", F.col("doc_id").cast("string"), "text").mapInArrow(
        sample, "lang string, doc_id string, at binary, x binary").collect())
    rows = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32)) for r in got]
    labels = np.array([languages.index(r["lang"]) for r in got])
    held = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl([r for r, h in zip(rows, held, strict=True) if not h], labels[~held], len(languages))
    model = LanguageModel(languages, idf, weights)
    have = np.zeros((len(languages), FEATURES))
    for (at, _), label, h in zip(rows, labels, held, strict=True):
        have[label, at] += not h
    model.usual = (have / np.maximum(np.bincount(labels[~held], minlength=len(languages)), 1)[:, None]).max(axis=0)
    if held.any():
        logits = np.stack([x @ weights[at] for (at, x), h in zip(rows, held, strict=True) if h])
        model.temperature = calibrate(logits, labels[held])
        # Half of what the least familiar texts with a label have, but for one in a hundred.
        seen = [x @ model.usual[at] / x.sum() for (at, x), h in zip(rows, held, strict=True) if h and len(at)]
        model.least_familiar = float(np.quantile(seen, 0.01) / 2) if seen else 0.0
    return model


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with which held-back labels are most likely.

    One label more than there are counts as wrong, so that a model without a
    mistake on them does not claim to be certain.
    """
    n, classes = logits.shape
    target = np.full((n, classes), 1 / (n + 1) / max(1, classes - 1))
    target[np.arange(n), labels] = n / (n + 1)

    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float(-np.mean(((z - np.log(np.exp(z).sum(axis=1, keepdims=True))) * target).sum(axis=1)))

    return min(np.geomspace(0.02, 20, 300), key=loss)


NEW_COLUMNS = ("lang_pred", "score", "familiarity")


def predict(docs: DataFrame, model: LanguageModel | None, names: Sequence[str] = NEW_COLUMNS) -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated probability ``score``, and ``familiarity``.

    Only ``text`` is looked at.  Null texts and texts without a letter are
    ``und`` with zeros, and so is everything if there is no model.  Other
    columns stay; ones named like the new ones are replaced.  ``names``
    gives the new columns other names.
    """
    docs = docs.drop(*names)
    languages = None if model is None else np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            best, score, familiar = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if model is not None:
                for first, counts in ngram_counts(batch["text"].to_pylist()):
                    x = model.features(counts)
                    p = model.probabilities(x)
                    familiar[first:first + len(p)] = model.familiarity(x)
                    some = counts.any(axis=1)
                    best[first:first + len(p)] = np.where(some, p.argmax(axis=1), -1)
                    score[first:first + len(p)] = np.where(some, p.max(axis=1), 0)
            found = [UNKNOWN] * batch.num_rows if languages is None else languages[best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(score), pa.array(familiar)], [*batch.schema.names, *names])

    schema = StructType(list(docs.schema)).add(names[0], "string").add(names[1], "double").add(names[2], "double")
    return docs.mapInArrow(run, schema)
