"""Request documents: encode, decode, route to collections, audit a dump.

A request document is a flat JSON object with the four string members
``ip``, ``reqTime``, ``reqMethod`` and ``reqURI``.  Parsed requests are
loaded either into one collection, ``ACCESS_LOG``, or into one collection
per month of year, ``LOG_01`` ... ``LOG_12``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblex.operators.logs import parse_access_log

REQUEST_FIELDS = ("ip", "reqTime", "reqMethod", "reqURI")
ACCESS_LOG = "ACCESS_LOG"
MONTHLY_COLLECTIONS = tuple(f"LOG_{m:02d}" for m in range(1, 13))

_MEMBERS = ", ".join(f"{f}: string" for f in REQUEST_FIELDS)


def monthly_collection(month: Column) -> Column:
    """'LOG_' plus the two-digit month, or null without a month."""
    return F.concat(F.lit("LOG_"), F.lpad(month.cast("string"), 2, "0"))


def request_document(*cols: str) -> Column:
    """JSON object text of the four request members; '' values are kept."""
    return F.to_json(F.struct(*[F.col(c) for c in (cols or REQUEST_FIELDS)]))


def requests_to_json(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``*keep, doc`` from a request table (see ``parse_access_log``)."""
    return parsed.select(*keep, request_document().alias("doc"))


def access_log_documents(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents for the ``ACCESS_LOG`` collection: one per accepted log row."""
    p = parse_access_log(log, keep=keep)
    return p.select(*keep, F.lit(ACCESS_LOG).alias("collection"), *REQUEST_FIELDS)


def monthly_documents(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents routed to ``LOG_01`` ... ``LOG_12``; rows without a valid month drop."""
    p = parse_access_log(log, keep=keep).filter(F.col("month").isNotNull())
    return p.select(*keep, monthly_collection(F.col("month")).alias("collection"), *REQUEST_FIELDS)


def all_collection_documents(log: DataFrame) -> DataFrame:
    """Every accepted row into ``ACCESS_LOG`` and, with a valid month, its month too.

    One scan: each row carries an array of one or two target collections
    that is exploded, so no union re-reads the log.
    """
    p = parse_access_log(log, keep=())
    targets = F.array_compact(F.array(F.lit(ACCESS_LOG), monthly_collection(F.col("month"))))
    return p.select(F.explode(targets).alias("collection"), *REQUEST_FIELDS)


def decode_documents(dump: DataFrame, doc: str = "doc") -> DataFrame:
    """Adds ``valid`` and the four members decoded from JSON text.

    ``valid`` is true only for a JSON object (not an array, scalar, null,
    truncated or trailing-garbage text); a missing member decodes to null.
    """
    # Only one whole object is both the single element of an array and the
    # single member of an object; text after it, or a second one, breaks either.
    options = {"allowSingleQuotes": "false"}
    inside = F.from_json(F.concat(F.lit("["), F.col(doc), F.lit("]")), f"array<struct<{_MEMBERS}>>", options)
    member = F.from_json(F.concat(F.lit('{"d":'), F.col(doc), F.lit("}")), f"d struct<{_MEMBERS}>", options)["d"]
    j = F.get(inside, F.lit(0))
    valid = (F.array_size(inside) == 1) & j.isNotNull() & member.isNotNull()
    return dump.select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *[F.when(valid, j[f]).alias(f) for f in REQUEST_FIELDS],
    )


def requests_from_json(df: DataFrame, doc: str = "doc") -> DataFrame:
    """The inverse of :func:`requests_to_json`: decodable documents as request rows.

    Keeps the other columns of ``df`` and adds the four members; rows whose
    document is not a JSON object are dropped (see :func:`quarantined_documents`).
    """
    return decode_documents(df, doc).filter("valid").drop("valid", doc)


def decode_request_documents(dump: DataFrame) -> DataFrame:
    """Decodable documents as ``object_id, collection, ip, reqTime, reqMethod, reqURI``."""
    d = decode_documents(dump).filter("valid")
    return d.select("object_id", "collection", *REQUEST_FIELDS)


def quarantined_documents(dump: DataFrame) -> DataFrame:
    """Rows whose doc is null or not a JSON object, unchanged."""
    return decode_documents(dump).filter(~F.col("valid")).select(*dump.columns)


def collection_document_counts(dump: DataFrame) -> DataFrame:
    """Per collection: all docs, undecodable docs, distinct decoded tuples.

    Decoded tuples are aggregated first, so the distinct count is a second
    small aggregation and a busy collection is spread over many tasks.
    """
    d = decode_documents(dump.select("collection", "doc"))
    per_tuple = d.groupBy("collection", "valid", *REQUEST_FIELDS).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_tuple.groupBy("collection").agg(
        F.sum("_n").cast("bigint").alias("docs"),
        F.coalesce(F.sum(F.when(~F.col("valid"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("bad_docs"),
        F.count_if("valid").alias("distinct_docs"),
    )


def duplicate_loaded_documents(dump: DataFrame) -> DataFrame:
    """Decoded tuples stored more than once in a collection, with load range."""
    d = decode_documents(dump.select("collection", "loaded_at", "doc")).filter("valid")
    keys = ["collection", *REQUEST_FIELDS]
    return (
        d.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("copies") > 1)
    )


def reconcile_collections_with_log(dump: DataFrame, log: DataFrame) -> DataFrame:
    """Expected (from the log) against stored (in the dump) monthly documents.

    Both sides are aggregated to one row per (collection, tuple) before a
    full outer join on null-safe keys, so no key meets a join unsummed.
    """
    keys = ["collection", *REQUEST_FIELDS]
    expected = monthly_documents(log).groupBy(*keys).agg(F.count(F.lit(1)).alias("expected"))
    stored = (
        decode_documents(dump.select("collection", "doc"))
        .filter(F.col("valid") & F.col("collection").isin(*MONTHLY_COLLECTIONS))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    e, s = expected.alias("e"), stored.alias("s")
    cond = [F.col(f"e.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = e.join(s, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"e.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("e.expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.col("s.stored"), F.lit(0)).cast("bigint").alias("stored"),
    )
