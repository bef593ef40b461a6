"""Document collections: load parsed requests as documents.

Two stores share one interface:

* :class:`JsonCollectionStore` keeps each collection as a folder of JSON
  lines files under a root folder (``collection=NAME``), one sub-folder per
  load run (``load=RUN``).  It is the offline form of a load and needs no
  server.  A batch is a file: ``batch_size`` caps the documents per file.
  Spark's commit protocol makes each run all-or-nothing, and a rerun
  appends again, as a document-store append does.
* :class:`MongoCollectionStore` inserts into MongoDB with ``pymongo`` from
  the executors, in batches of at most ``batch_size`` per collection and
  task.  It is used only when ``pymongo`` is installed.

Documents are never deduplicated by content: equal log lines can be
separate requests.
"""

from __future__ import annotations

import importlib.util
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.sources import fs

DEFAULT_BATCH_SIZE = 50_000


def new_run_id() -> str:
    """A sortable, unique id for one load run."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class JsonCollectionStore:
    """Collections as folders of JSON lines files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fields: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fields = tuple(fields)

    def collection_path(self, name: str) -> str:
        return f"{self.root}/collection={name}"

    def create_collections(self, names: Iterable[str]) -> None:
        """Create every named collection that does not exist yet (on the driver, once)."""
        for name in names:
            fs.make_dirs(self.spark, self.collection_path(name))

    def collections(self) -> list[str]:
        return [n.split("=", 1)[1] for n in fs.list_dir_names(self.spark, self.root)
                if n.startswith("collection=")]

    def append(self, docs: DataFrame, *, batch_size: int = DEFAULT_BATCH_SIZE,
               run_id: str | None = None) -> str:
        """Append ``docs`` (a ``collection`` column plus fields); returns the run id.

        Each task writes its own rows, a file at a time for each collection:
        nothing is shuffled, and a busy collection has many writers.
        """
        run = run_id or new_run_id()
        (
            docs.select("collection", *self.fields, F.lit(run).alias("load"))
            .write.mode("append")
            .option("maxRecordsPerFile", batch_size)
            .partitionBy("collection", "load")
            .json(self.root)
        )
        return run

    def read(self, run_id: str | None = None) -> DataFrame:
        """All stored documents (``collection, load`` and fields), or one run's."""
        schema = ", ".join(f"`{f}` string" for f in self.fields) + ", collection string, load string"
        df = self.spark.read.schema(schema).json(self.root)
        return df.filter(F.col("load") == run_id) if run_id else df


class MongoCollectionStore:
    """Insert documents into MongoDB collections from the executors.

    Each task opens one client, buffers up to ``batch_size`` documents per
    collection and flushes them with ``insert_many`` (or an upsert by
    ``_id`` when ``id_field`` is given, so reruns replace instead of
    duplicating).  Collections are created once, on the driver.
    """

    def __init__(self, uri: str, database: str, fields: Sequence[str]):
        if importlib.util.find_spec("pymongo") is None:
            raise RuntimeError("MongoCollectionStore needs the pymongo package")
        self.uri = uri
        self.database = database
        self.fields = tuple(fields)

    def create_collections(self, names: Iterable[str]) -> None:
        import pymongo

        client = pymongo.MongoClient(self.uri)
        try:
            db = client[self.database]
            present = set(db.list_collection_names())
            for name in names:
                if name not in present:
                    db.create_collection(name)
        finally:
            client.close()

    def append(self, docs: DataFrame, *, batch_size: int = DEFAULT_BATCH_SIZE,
               id_field: str | None = None) -> None:
        uri, database, fields = self.uri, self.database, self.fields
        cols = ["collection", *fields] + ([id_field] if id_field else [])

        def load_partition(rows):
            import pymongo

            client = pymongo.MongoClient(uri)
            try:
                db = client[database]
                for name, batch in batched_by_collection(rows, fields, batch_size, id_field):
                    if id_field:
                        db[name].bulk_write(
                            [pymongo.ReplaceOne({"_id": d["_id"]}, d, upsert=True) for d in batch],
                            ordered=False)
                    else:
                        db[name].insert_many(batch, ordered=False)
            finally:
                client.close()

        docs.select(*cols).foreachPartition(load_partition)


def batched_by_collection(rows, fields: Sequence[str], batch_size: int,
                          id_field: str | None = None):
    """Yield ``(collection, [documents])`` with at most ``batch_size`` per batch.

    Keeps one open buffer per collection, so memory is bounded by the
    number of collections times ``batch_size`` whatever the input size.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    buffers: dict[str, list[dict]] = {}
    for row in rows:
        doc = {f: row[f] for f in fields if row[f] is not None}
        if id_field:
            doc["_id"] = row[id_field]
        buf = buffers.setdefault(row["collection"], [])
        buf.append(doc)
        if len(buf) >= batch_size:
            yield row["collection"], buf
            buffers[row["collection"]] = []
    for name, buf in buffers.items():
        if buf:
            yield name, buf


def load_requests(records: DataFrame, store, collection: str = "ACCESS_LOG", *,
                  batch_size: int = DEFAULT_BATCH_SIZE):
    """Append one document per request record to ``collection``, creating it if absent."""
    store.create_collections([collection])
    return store.append(records.withColumn("collection", F.lit(collection)),
                        batch_size=batch_size)


def load_requests_by_month(records: DataFrame, store, *, batch_size: int = DEFAULT_BATCH_SIZE):
    """Route records with a ``month`` (1-12) to ``LOG_01`` ... ``LOG_12``.

    All twelve collections are created first, empty ones included; records
    without a month are dropped.
    """
    store.create_collections([f"LOG_{m:02d}" for m in range(1, 13)])
    routed = records.filter(F.col("month").between(1, 12)).withColumn(
        "collection", F.format_string("LOG_%02d", F.col("month")))
    return store.append(routed, batch_size=batch_size)
