"""Whole jobs over the ``documents``, ``pages`` and ``embeddings`` tables.

Each takes ``(spark, tables_dir)`` and returns one row per document, page
or search hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm import (
    bit_sliced,
    bpe,
    collocations,
    language_id,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    token_files,
    url_filter,
    warc,
    whitening,
)
from weblex.llm.shared import table, tokenizer_file
from weblex.session import fresh_path

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def write_token_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode all documents into flat id files and describe what the files hold."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    folder = folder or fresh_path(spark, "token-files")
    token_files.write(docs, tokenizer_file(WORD_BPE), folder, end_id=1)
    return token_files.read_index(spark, folder)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    return bpe.digests(bpe.encode_decode(docs, tokenizer_file(WORD_BPE)))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "first_finish")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page addresses the url rules block."""
    return url_filter.judge(table(spark, tables_dir, "pages", "page_id", "url"), URL_RULES)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"), size=4)


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows that score highest against every fiftieth vector, exactly."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return bit_sliced.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest rows of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to WARC archives and describe what these hold."""
    folder = folder or fresh_path(spark, "warc")
    warc.write_archives(table(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    return warc.page_summary(warc.captures(warc.read_records(spark, folder, payloads=False)))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data.summary(personal_data.personal_data(table(spark, tables_dir, "documents", "doc_id", "text")))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in the sixteen directions of largest variance, with variance 1 in each."""
    return whitening.by_component(whitening.whiten(table(spark, tables_dir, "embeddings", "vec_id", "embedding")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the token ids of all documents lie in training sequences of 2,048."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    return packing.checksums(packing.pack(docs, tokenizer_file(BYTE_BPE), end_id=1))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, tables_dir, "documents", "text", "lang"))
