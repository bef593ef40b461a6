"""From raw documents to token ids for training a language model.

``STAGES`` are applied in order.  Each takes ``(spark, docs, tables_dir)``
and returns what it keeps, with the columns of ``docs``; the last returns
token ids.  :func:`run` writes the result of each stage to the cluster's
shared folder and reads it back, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm import bpe, language_id, mixing, near_duplicates, personal_data
from weblex.llm.jobs import WORD_BPE
from weblex.llm.shared import table, tokenizer_file, unused, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or in no known language; fill in missing labels.

    The classifier learns from the labels of ``docs``.  Without any label
    there are no known languages, and all documents stay.  Null and empty
    texts go; of repeated rows each stays.  All columns stay as they are.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs
    names = [unused(n, docs) for n in language_id.NEW_COLUMNS]
    found = language_id.predict(docs, model, names).where(
        (F.col(names[0]) != language_id.UNKNOWN) & (F.col(names[2]) >= model.least_familiar))
    return found.withColumn("lang", F.coalesce("lang", names[0])).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Texts without words, null ones too, are alike to nothing and stay.  Of
    rows with equal texts and different ``doc_id``, one stays.
    """
    return near_duplicates.without_near_duplicates(docs).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a placeholder where personal data stands; null texts stay null."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source by its weight; one taken several times is several rows.

    Null texts and texts without words have no size and are not taken.
    """
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, its token ``ids``, and the text that they decode to, for each row.

    A null or empty text has no ids.
    """
    return bpe.encode_decode(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
