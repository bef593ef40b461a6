"""Document jobs: load parsed requests into collections and audit dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import documents as docs
from weblex.operators import load_lag
from weblex.operators.logs import parsed_requests as parse_requests
from weblex.operators.logs import rejected_lines
from weblex.session import fresh_path
from weblex.sources.document_store import DEFAULT_BATCH_SIZE, JsonCollectionStore, new_run_id
from weblex.sources.keyed_table import KeyedTable
from weblex.sources.tables import read_table

REJECTED = "_rejected"
QUARANTINE = "_quarantine"


def _log(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log", [*cols, "line"])


def _load(spark: SparkSession, tables_dir: str, store_root: str | None, name: str,
          collections: tuple[str, ...], monthly: bool, batch_size: int) -> DataFrame:
    root = store_root or fresh_path(spark, name)
    store = JsonCollectionStore(spark, root, docs.REQUEST_FIELDS)
    store.create_collections(collections)
    log = _log(spark, tables_dir, "line_id")
    documents = docs.monthly_documents(log) if monthly else docs.access_log_documents(log)
    run = new_run_id()
    store.append(documents, batch_size=batch_size, run_id=run)
    rejected_lines(log, ("parse",)).write.parquet(f"{root}/{REJECTED}/load={run}")
    return store.read(run).select("collection", *docs.REQUEST_FIELDS)


def load_access_log_collection(spark: SparkSession, tables_dir: str,
                               store_root: str | None = None, *,
                               batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Append one document per accepted log row to ``ACCESS_LOG``.

    Creates the collection if absent; a rerun appends again.  Rows under
    seven fields are written to ``_rejected``.  Returns this run's documents.
    """
    return _load(spark, tables_dir, store_root, "access_log_store", (docs.ACCESS_LOG,),
                 False, batch_size)


def load_monthly_collections(spark: SparkSession, tables_dir: str,
                             store_root: str | None = None, *,
                             batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Route documents to ``LOG_01`` ... ``LOG_12`` by the month written in the line.

    All twelve collections are created, empty ones included; at most
    ``batch_size`` documents go into one batch (file).  No shuffle: each
    task writes its rows straight to their collection.
    """
    return _load(spark, tables_dir, store_root, "monthly_store", docs.MONTHLY_COLLECTIONS,
                 True, batch_size)


def export_collections_to_json(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write JSON lines files, one folder per collection (ACCESS_LOG and LOG_xx).

    Returns the written files read back as ``collection, doc``.
    """
    out = out_dir or fresh_path(spark, "collections_json")
    d = docs.all_collection_documents(_log(spark, tables_dir))
    (d.select("collection", docs.request_document().alias("value"))
     .write.mode("errorifexists").option("maxRecordsPerFile", DEFAULT_BATCH_SIZE).partitionBy("collection").text(out))
    rows = spark.read.text(out, lineSep="\n")
    if "collection" not in rows.columns:  # an empty log has no folder
        rows = rows.withColumn("collection", F.lit(None).cast("string"))
    return rows.select("collection", F.col("value").alias("doc"))


def request_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, doc``: each accepted log row as a JSON request document."""
    return docs.requests_to_json(parse_requests(_log(spark, tables_dir, "line_id")))


def decode_request_documents(spark: SparkSession, tables_dir: str,
                             quarantine_dir: str | None = None) -> DataFrame:
    """Decode the dump; undecodable rows are written to a quarantine folder."""
    dump = read_table(spark, tables_dir, "request_json")
    out = quarantine_dir or fresh_path(spark, "document_quarantine")
    docs.quarantined_documents(dump).write.mode("errorifexists").parquet(out)
    return docs.decode_request_documents(dump)


def collection_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection in a dump: documents, undecodable ones, distinct tuples."""
    return docs.collection_document_counts(read_table(spark, tables_dir, "request_json"))


def duplicate_loaded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request tuples stored more than once in a collection, with load range."""
    return docs.duplicate_loaded_documents(read_table(spark, tables_dir, "request_json"))


def reconcile_collections_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected (from the log) against stored monthly documents per tuple."""
    return docs.reconcile_collections_with_log(
        read_table(spark, tables_dir, "request_json"), _log(spark, tables_dir))


def upsert_requests_table(spark: SparkSession, tables_dir: str,
                          table_dir: str | None = None) -> DataFrame:
    """Merge parsed requests into a table keyed by ``line_id`` (idempotent).

    Replays and reruns never duplicate: the merge only adds rows of new keys.
    Rejected rows go to ``_rejected`` beside the table's versions.
    """
    root = table_dir or fresh_path(spark, "requests_table")
    log = _log(spark, tables_dir, "line_id")
    updates = docs.access_log_documents(log, keep=("line_id",))
    table = KeyedTable(spark, root, "line_id")
    table.merge(updates)
    rejected_lines(log, ("parse",)).write.mode("append").parquet(f"{root}/{REJECTED}")
    return table.read()


def load_lag_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored document, the log line it came from and how long it took to be loaded."""
    return load_lag.load_lag_by_document(read_table(spark, tables_dir, "request_json"), _log(spark, tables_dir, "line_id", "received_at"))
