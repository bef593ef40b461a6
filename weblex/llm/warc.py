"""Web captures in WARC archives, written and read back as transactions.

Every capture is three records: the request, the response, and metadata
that names the page.  Request and metadata say with ``WARC-Concurrent-To``
to which response they belong.  A response whose payload another one has
already is a ``revisit`` record: it keeps the HTTP header and the digest but
not the payload, and refers to the other one.

An archive is a ``.warc.gz`` file with one gzip member for each record.
Tasks write archives of bounded size on their own; the manifest, written
when all are done, names those that count, so files of lost tasks do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.shared import text_slices, written
from weblex.sources.fs import arrow_files

#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
DATE = "2024-01-01T00:00:00Z"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
          "payload_bytes long, payload_digest string, payload binary")


def record(kind: str, record_id: str, block: bytes, fields: dict[str, str | None]) -> bytes:
    """One compressed WARC record; fields without a value are left out."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str, *, shortest_revisit: int = 100) -> None:
    """Write a capture for each row of ``pages`` to archives in ``folder``.

    ``pages`` needs a bigint ``page_id``, ``url`` and ``html``.  The payload
    is the html in UTF-8, empty for null.  Of equal payloads with at least
    ``shortest_revisit`` bytes, the capture with the smallest ``page_id``
    holds it and the others revisit that one.  Line breaks in a url are
    percent-encoded.  ``page_id`` may be null or repeated: each row has record
    ids of its own.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.expr("uuid()").alias("capture"), F.col("page_id").cast("long"), "url",
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Written first, so that a task that runs again finds the same ids.
    pages = written(pages, "captures")
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "capture"))
    holders = pages.where(F.length("payload") >= shortest_revisit).groupBy("digest").agg(
        first.alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "digest", F.col("first.capture").alias("holder"), F.col("first.page_id").alias("holder_page"))
    # Written first: then its size is known, and a payload of very many
    # copies is split over tasks.
    pages = pages.join(written(holders, "payload-holders"), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_files(folder)
        fs.create_dir(root, recursive=True)
        name = out = None
        for batch in text_slices(batches, "payload"):
            for page in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                for part in transaction(**page):
                    out.write(part)
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    pages.mapInArrow(run, "file string").write.parquet(f"{folder}/manifest")


def transaction(capture: str, page_id: int | None, url: str | None, payload: bytes, digest: str,
                holder: str | None, holder_page: int | None) -> Iterator[bytes]:
    """The request, response or revisit, and metadata records of a capture.

    ``holder`` is the capture that holds the payload, if several have it, and
    ``holder_page`` its page id.
    """
    copy = holder is not None and holder != capture
    own = f"urn:capture:{capture}"
    ids = {"page-id": page_id, "payload-page-id": holder_page if copy else None}
    uri = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    path = "/" + re.sub(r"^[^:]*://[^/?#]*/?", "", uri or "").partition("#")[0]
    yield record("request", f"{own}:request", f"GET {path} HTTP/1.1\r\n\r\n".encode(), {
        "WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{own}>", "Content-Type": "application/http; msgtype=request"})
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    yield record("revisit" if copy else "response", own, head + (b"" if copy else payload), {
        "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if copy else None,
        "WARC-Refers-To": f"<urn:capture:{holder}>" if copy else None})
    yield record("metadata", f"{own}:metadata", "".join(f"{k}: {v}\r\n" for k, v in ids.items() if v is not None).encode(), {
        "WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{own}>", "Content-Type": "application/warc-fields"})


def read_fields(f: BinaryIO) -> dict[str, str]:
    """``Name: value`` lines up to an empty one, names in lower case."""
    fields = {}
    while (line := f.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_archive(f: BinaryIO, *, payloads: bool) -> Iterator[tuple]:
    """The records of an open archive, as rows of ``RECORD``.

    Payloads follow the HTTP header of requests, responses and revisits, and
    are the whole block of other records.  Their size and digest are
    measured, but for revisits taken from the header.
    """
    with gzip.GzipFile(fileobj=f) as records:
        while line := records.readline():
            if not line.strip():
                continue
            fields = read_fields(records)
            block = records.read(int(fields["content-length"]))
            http = {}
            if fields.get("content-type", "").startswith("application/http"):
                head, _, block = block.partition(b"\r\n\r\n")
                http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
            size, digest = len(block), hashlib.sha256(block).hexdigest()
            if fields["warc-type"] == "revisit":
                size, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
            keep = payloads or fields["warc-type"] == "metadata"
            yield (*(fields[k].strip("<>") if k in fields else None for k in (
                "warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")),
                size, digest, block if keep else None)


def read_records(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, one archive at a time in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        fs, root = arrow_files(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, size = [], 0
                with fs.open_input_file(f"{root}/{name}") as f:
                    for row in read_archive(f, payloads=payloads):
                        rows.append(row)
                        size += 500 + len(row[-1] or b"")
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.schema("file string").parquet(f"{folder}/manifest")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``response``, ``request`` and ``metadata``.

    Records meet by the id of the response: its own, or the one that they are
    concurrent to.  A missing request or metadata record is null; requests
    and metadata without a response are left out.
    """
    row = F.struct(*records.columns)
    kinds = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id")).agg(*(
        F.first(F.when(F.col("type").isin(*types), row), ignorenulls=True).alias(name) for name, types in kinds.items()
    )).where("response is not null")


def page_summary(found: DataFrame) -> DataFrame:
    """What the archives hold for each page, by the page ids in the metadata record."""

    def page(field: str) -> Column:
        return F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{field}: (-?\d+)", 1).try_cast("long")

    return found.select(
        page("page-id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        page("payload-page-id").alias("refers_to"))
