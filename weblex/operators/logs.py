"""Access-log operators: parse, bucket, filter and count requests.

Every operator takes a DataFrame with a raw ``line`` column (plus any
other columns, such as ``line_id``) and returns a new DataFrame.  Parsing
is positional and follows the rules in ``weblex.functions``; rows a job
cannot use are dropped here and listed by :func:`rejected_lines`.
All counts are 64-bit and use Spark's partial (map-side) aggregation, so
a hot client or status collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weblex.functions import (
    field_count,
    has_two_pieces,
    hour_in,
    image_category,
    local_date,
    log_fields,
    month_in,
    month_of_year,
    part,
    part_count,
    raw_field,
    raw_part,
    request_instant,
    response_bytes_text,
    status_field,
    status_token,
)
from weblex.operators.ranking import top_k_with_ties

LINE = "line"


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def cut_lines(df: DataFrame, *keep: str) -> DataFrame:
    """``*keep`` and ``fields``, each line split once (null for a null line).

    The array comes out of a generator, below which Spark moves no filter,
    so what is built on it never splits the line again.
    """
    return df.select(*keep, F.explode(F.array(log_fields(F.col(LINE)))).alias("fields"))


# ---------------------------------------------------------------- clients


def ipv4_client(line: Column) -> Column:
    """The dotted-quad client of a trimmed line with over three fields, else ''; null for a null line."""
    # Between the control characters at both ends: the address, two fields,
    # a third space, and anything that isn't a control character after it.
    request = r"(?s)\A[\x00-\x20]*+([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++) [^ ]*+ [^ ]*+ [\x00-\x20]*+[^\x00-\x20]"
    return F.regexp_extract(line, request, 1)


def filter_ipv4_requests(df: DataFrame) -> DataFrame:
    """Rows whose trimmed line has over three fields and a dotted-quad client.

    Adds ``ip``.  Only the shape is checked: ``999.1.1.1`` passes, host
    names and IPv6 addresses do not.
    """
    return df.withColumn("ip", ipv4_client(F.col(LINE))).filter(F.col("ip") != "")


def ip_count(df: DataFrame) -> DataFrame:
    """Requests per IPv4-shaped client: ``ip, cnt``."""
    return _count(filter_ipv4_requests(df).select("ip"), "ip")


def top_clients(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest IPv4-shaped clients with competition rank, ties kept."""
    return top_k_with_ties(ip_count(df), k, "cnt").select("ip", "cnt", "rnk")


# ---------------------------------------------------------------- status


def status_token_histogram(df: DataFrame) -> DataFrame:
    """Lines per status token (second-to-last word piece): ``status, cnt``."""
    s = df.select(status_token(F.col(LINE)).alias("status")).filter(F.col("status").isNotNull())
    return _count(s, "status")


def status_count(df: DataFrame, code: str = "200", mode: str = "token") -> DataFrame:
    """Lines whose status equals ``code``; one row, or none when zero.

    ``mode='token'`` reads the status as the second-to-last word piece (the
    classic rule); ``mode='field'`` reads the three digits after the quoted
    request.
    """
    if mode not in ("token", "field"):
        raise ValueError("mode must be 'token' or 'field'")
    status = status_token(F.col(LINE)) if mode == "token" else status_field(F.col(LINE))
    s = df.filter(status == F.lit(code)).select(F.lit(code).alias("status"))
    return _count(s, "status")


def status_field_count(df: DataFrame) -> DataFrame:
    """Requests per HTTP status read after the quoted request: ``status, cnt``."""
    s = df.select(status_field(F.col(LINE)).alias("status")).filter(F.col("status").isNotNull())
    return _count(s, "status")


def _byte_sum(digits: Column) -> Column:
    """The sum of numbers given as digits, as decimal(38,0), so it doesn't overflow.

    Numbers of more than 28 digits are no byte counts and add nothing.
    """
    return F.coalesce(F.sum(digits.try_cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")


def response_bytes_by_status(df: DataFrame) -> DataFrame:
    """Per HTTP status: requests, bytes sent, and requests without a byte count.

    ``bytes`` sums byte fields made only of ASCII digits; ``no_bytes``
    counts the others (``-`` for 304, HEAD and errors, or anything odd).
    """
    raw = response_bytes_text(F.col(LINE))
    s = df.select(status_field(F.col(LINE)).alias("status"), raw.alias("_b")).filter(
        F.col("status").isNotNull())
    numeric = F.coalesce(F.col("_b").rlike(r"\A[0-9]+\z"), F.lit(False))
    return s.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        _byte_sum(F.when(numeric, F.col("_b"))).alias("bytes"),
        F.count_if(~numeric).alias("no_bytes"),
    )


def status_by_client(df: DataFrame) -> DataFrame:
    """Requests per IPv4-shaped client and HTTP status: ``ip, status, cnt``."""
    s = filter_ipv4_requests(df).select("ip", status_field(F.col(LINE)).alias("status"))
    return _count(s.filter(F.col("status").isNotNull()), "ip", "status")


# ---------------------------------------------------------------- images

IMAGE_CATEGORIES = ("jpg", "gif", "other")


def image_request_count(df: DataFrame) -> DataFrame:
    """Requests per image category; always the three rows jpg, gif, other.

    One global aggregate (each task sends one partial row) then an
    unpivot, so no category ever disappears.
    """
    cat = df.select(image_category(F.col(LINE)).alias("c"))
    totals = cat.agg(
        *[F.count_if(F.col("c") == F.lit(name)).alias(name) for name in IMAGE_CATEGORIES]
    )
    return totals.unpivot([], list(IMAGE_CATEGORIES), "category", "cnt")


def observe_image_counts(df: DataFrame, name: str = "image_requests"
                         ) -> tuple[DataFrame, Observation]:
    """Attach the jpg, gif and other counters to ``df`` as a side metric.

    Returns the observed DataFrame and an ``Observation``; after any action
    on the DataFrame (a write, a load), ``observation.get`` holds the three
    counts, gathered in the same pass over the data.

    In Spark 4.1, a session that has observed metrics cannot train Spark ML
    models afterwards (their tasks fail to serialize), so run the model
    jobs in another session (``spark.newSession()``).
    """
    observation = Observation(name)
    cat = image_category(F.col(LINE))
    observed = df.observe(
        observation, *[F.count_if(cat == F.lit(n)).alias(n) for n in IMAGE_CATEGORIES])
    return observed, observation


def image_requests_by_month(df: DataFrame) -> DataFrame:
    """Image categories per month of year: ``month, category, cnt``."""
    s = df.select(month_of_year(LINE).alias("month"), image_category(LINE).alias("category"))
    return _count(s.filter(F.col("month").isNotNull() & F.col("category").isNotNull()),
                  "month", "category")


# ---------------------------------------------------------------- time buckets


def request_time_buckets(df: DataFrame) -> DataFrame:
    """``line_id, ip, month, hour`` for every row with at least four fields."""
    time = F.get("fields", F.lit(3))
    return cut_lines(df, "line_id").filter(F.size("fields") >= 4).select(
        "line_id", F.get("fields", F.lit(0)).alias("ip"), month_in(time).alias("month"), hour_in(time).alias("hour"))


def bucket_requests(df: DataFrame, by: str) -> DataFrame:
    """Requests tagged with ``by`` ('month' or 'hour') as ``ip, <by>``; invalid values drop."""
    if by not in ("month", "hour"):
        raise ValueError("by must be 'month' or 'hour'")
    b = request_time_buckets(df.withColumn("line_id", F.lit(None).cast("bigint"))
                             if "line_id" not in df.columns else df)
    return b.filter(F.col(by).isNotNull()).select("ip", by)


def ip_count_by_month(df: DataFrame) -> DataFrame:
    """Requests per (month of year, client as text): ``month, ip, cnt``."""
    b = request_time_buckets(df).filter(F.col("month").isNotNull())
    return _count(b.select("month", "ip"), "month", "ip")


def ip_count_by_hour(df: DataFrame) -> DataFrame:
    """Requests per (hour of day, client as text): ``hour, ip, cnt``."""
    b = request_time_buckets(df).filter(F.col("hour").isNotNull())
    return _count(b.select("hour", "ip"), "hour", "ip")


def requests_by_month_and_hour(df: DataFrame) -> DataFrame:
    """Traffic matrix ``month, hour, cnt`` from the time text as written."""
    b = request_time_buckets(df).filter(F.col("month").isNotNull() & F.col("hour").isNotNull())
    return _count(b.select("month", "hour"), "month", "hour")


def top_clients_per_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest clients of each month, competition rank, ties kept."""
    ranked = top_k_with_ties(ip_count_by_month(df), k, "cnt", partition_by=["month"])
    return ranked.select("month", "ip", "cnt", "rnk")


def distinct_clients_per_month(df: DataFrame) -> DataFrame:
    """Exact distinct clients and requests per month: ``month, clients, requests``.

    Counted in two aggregation steps (per month and client, then per
    month), so a busy client never lands whole in one task.
    """
    per_client = ip_count_by_month(df)
    return per_client.groupBy("month").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("cnt").cast("bigint").alias("requests")
    )


def status_by_month(df: DataFrame) -> DataFrame:
    """HTTP status per month of year: ``month, status, cnt``."""
    s = df.select(month_of_year(LINE).alias("month"), status_field(LINE).alias("status"))
    return _count(s.filter(F.col("month").isNotNull() & F.col("status").isNotNull()),
                  "month", "status")


def requests_per_day(df: DataFrame) -> DataFrame:
    """Requests per local calendar date written in the line: ``day, cnt``."""
    s = df.select(local_date(LINE).alias("day"))
    return _count(s.filter(F.col("day").isNotNull()), "day")


# ---------------------------------------------------------------- request records


def _cut(field: Column) -> Column:
    """A field without its first character, or '' when two characters or fewer."""
    return F.when(F.length(field) > 2, F.substring(field, 2, 1 << 30)).otherwise(F.lit(""))


def parse_access_log(df: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Request table ``ip, reqTime, reqMethod, reqURI`` cut by position.

    Rows with a null line or under seven fields are dropped (see
    :func:`rejected_lines`).  A leading or doubled space shifts the later
    fields; that is kept, as are '' values.
    """
    ip, time, method, uri = (F.get("fields", F.lit(k - 1)) for k in (1, 4, 6, 7))
    return cut_lines(df, *keep).filter(F.size("fields") >= 7).select(
        *keep, ip.alias("ip"), _cut(time).alias("reqTime"), _cut(method).alias("reqMethod"), uri.alias("reqURI"),
        month_in(time).alias("month"))


def parsed_requests(df: DataFrame) -> DataFrame:
    """``line_id, ip, reqTime, reqMethod, reqURI`` for every accepted row."""
    return parse_access_log(df).drop("month")


def requests_by_method(df: DataFrame) -> DataFrame:
    """Parsed requests per method text: ``reqMethod, cnt``."""
    return _count(parse_access_log(df, keep=()).select("reqMethod"), "reqMethod")


def uri_count(df: DataFrame) -> DataFrame:
    """Parsed requests per requested URI text: ``reqURI, cnt``."""
    return _count(parse_access_log(df, keep=()).select("reqURI"), "reqURI")


def uri_path_prefix_count(df: DataFrame) -> DataFrame:
    """Parsed requests per first URI path segment (``/images``, ``/api`` ...): ``prefix, cnt``.

    The prefix is the URI up to the second '/', '?' or '#'; a URI not
    starting with '/' (a shifted or odd line) has prefix ''.
    """
    uri = parse_access_log(df, keep=()).select("reqURI")
    prefix = F.regexp_extract(F.col("reqURI"), r"\A/[^/?#]*", 0).alias("prefix")
    return _count(uri.select(prefix), "prefix")


def error_rate_by_uri_prefix(df: DataFrame) -> DataFrame:
    """Per first URI path segment: requests with a status, errors (4xx/5xx), error share.

    Rows are parsed requests whose status (after the quoted request) is
    valid; ``error_share`` is errors divided by requests.
    """
    p = df.filter(field_count(LINE) >= 7).select(
        F.regexp_extract(raw_field(LINE, 7), r"\A/[^/?#]*", 0).alias("prefix"),
        status_field(LINE).alias("status"),
    ).filter(F.col("status").isNotNull())
    err = F.col("status").startswith("4") | F.col("status").startswith("5")
    return p.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(err).alias("errors")
    ).withColumn("error_share", F.col("errors") / F.col("requests"))


def hourly_bandwidth(df: DataFrame) -> DataFrame:
    """Per UTC hour of request instant: requests and bytes sent, replays once.

    Bytes sum the byte fields made only of digits; copies of a shipped line
    (same line_id) count once.  Lateness and dedup use a small projection,
    so the raw line is never shuffled.
    """
    t = timed_requests(df.select("line_id", LINE))
    raw = response_bytes_text(F.col(LINE))
    b = F.when(raw.rlike(r"\A[0-9]+\z"), raw)
    once = t.select("line_id", F.window("instant", "1 hour")["start"].alias("hour_start"),
                    b.alias("_bytes")).dropDuplicates(["line_id"])
    return once.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        _byte_sum(F.col("_bytes")).alias("bytes"),
    )


def referer_domain_count(df: DataFrame) -> DataFrame:
    """Requests per referring host of Combined Log Format lines: ``domain, cnt``.

    The referer is the second quoted part of the line; its host is taken
    from an absolute URL and lower-cased.  Lines without a referer URL
    (``"-"``, empty, Common Log Format) give no row.
    """
    referer = part(F.col(LINE), '"', 4)
    host = F.lower(F.regexp_extract(referer, r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)", 1))
    return _count(df.select(host.alias("domain")).filter(F.col("domain") != ""), "domain")


# ---------------------------------------------------------------- all reports


def all_counts(df: DataFrame, code: str = "200") -> DataFrame:
    """Every count report of the log in one pass: ``report, key, cnt``.

    Each line gives a row for each report that it counts in, and these are
    counted together.  The reports are ``ip``, ``status`` (lines with
    ``code`` by the classic rule), ``status_field``, ``image`` (always three
    rows), ``month_01`` ... ``month_12`` and ``hour_00`` ... ``hour_23``.
    """
    line, time = F.col(LINE), F.get("fields", F.lit(3))
    keys = cut_lines(df, LINE).select(
        ipv4_client(line).alias("ip"), status_token(line).alias("status"), status_field(line).alias("status_field"), image_category(line).alias("image"),
        F.when(F.size("fields") >= 4, F.get("fields", F.lit(0))).alias("client"), month_in(time).alias("month"), hour_in(time).alias("hour"))
    entries = [(F.lit("ip"), F.nullif(F.col("ip"), F.lit(""))), (F.lit("status"), F.when(F.col("status") == code, F.lit(code))),
               (F.lit("status_field"), F.col("status_field")), (F.lit("image"), F.col("image")),
               (F.concat(F.lit("month_"), F.lpad(F.col("month").cast("string"), 2, "0")), F.when(F.col("month").isNotNull(), F.col("client"))),
               (F.concat(F.lit("hour_"), F.lpad(F.col("hour").cast("string"), 2, "0")), F.when(F.col("hour").isNotNull(), F.col("client")))]
    each = F.explode(F.array(*[F.struct(report.alias("report"), key.alias("key")) for report, key in entries]))
    counted = keys.select(each.alias("entry")).select("entry.*", F.lit(1).alias("n")).where("key is not null")
    always = df.sparkSession.createDataFrame([("image", c, 0) for c in IMAGE_CATEGORIES], "report string, key string, n int")
    return counted.union(always).groupBy("report", "key").agg(F.sum("n").alias("cnt"))


# ---------------------------------------------------------------- rejected lines

LOG_JOBS = ("status", "month", "hour", "parse")


def _reject_reasons(line: Column, fields: Column | None = None, time: Column | None = None) -> dict[str, Column]:
    """Per job, a reason text when the job cannot use the line, else null.

    ``fields`` and ``time`` are the line's number of fields and field 4, if
    they are at hand.
    """
    n = field_count(line) if fields is None else fields
    time = raw_field(line, 4) if time is None else time
    parts = part_count(time, "/")
    third = raw_part(time, "/", 3)
    few = (n >= 1) & (n <= 3)
    null = line.isNull()
    return {
        "status": F.when(null, F.lit("null line")).when(
            ~has_two_pieces(line), F.lit("under two word pieces")),
        "month": F.when(null, F.lit("null line")).when(few, F.lit("one to three fields")),
        "hour": F.when(null, F.lit("null line"))
        .when(few, F.lit("one to three fields"))
        .when((n >= 4) & (parts == 2), F.lit("time field has two '/'-parts"))
        .when((n >= 4) & (parts >= 3) & (F.length(third) < 7),
              F.lit("third '/'-part under seven characters")),
        "parse": F.when(null, F.lit("null line")).when(n < 7, F.lit("under seven fields")),
    }


def rejected_lines(df: DataFrame, jobs: Sequence[str] = LOG_JOBS,
                   keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Rows each log job rejects: ``*keep, job, line, reason``.

    One scan: the reasons of all requested jobs are built per row as an
    array and exploded, so no job adds a pass over the data.
    """
    unknown = set(jobs) - set(LOG_JOBS)
    if unknown:
        raise ValueError(f"unknown log jobs: {sorted(unknown)}")
    # Out of a generator, fields are cut once for all reasons, see cut_lines.
    cut = F.explode(F.array(F.struct(field_count(F.col(LINE)).alias("fields"), raw_field(F.col(LINE), 4).alias("time"))))
    reasons = _reject_reasons(F.col(LINE), F.col("_cut.fields"), F.col("_cut.time"))
    entries = F.array(
        *[F.struct(F.lit(j).alias("job"), reasons[j].alias("reason")) for j in jobs]
    )
    return (
        df.select(*keep, LINE, cut.alias("_cut"))
        .select(*keep, LINE,
                  F.explode(F.filter(entries, lambda e: e["reason"].isNotNull())).alias("_r"))
        .select(*keep, F.col("_r.job").alias("job"), LINE, F.col("_r.reason").alias("reason"))
    )


def accepted_lines(df: DataFrame, job: str) -> DataFrame:
    """The complement of :func:`rejected_lines` for one job."""
    return df.filter(_reject_reasons(F.col(LINE))[job].isNull())


def raise_on_rejects(df: DataFrame, job: str) -> DataFrame:
    """Strict mode: fail the query on the first row the job rejects."""
    reason = _reject_reasons(F.col(LINE))[job]
    return df.filter(F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"{job} job rejects line: "), reason))))


# ---------------------------------------------------------------- files and arrivals


def dedup_replayed_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id``; replays are identical copies, so any survives."""
    return df.dropDuplicates(["line_id"])


def log_file_quality_summary(df: DataFrame) -> DataFrame:
    """Per file: rows, distinct line ids, null and short lines, arrival range."""
    n = field_count(LINE)
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count_if(F.col(LINE).isNull()).alias("null_lines"),
        F.count_if(F.col(LINE).isNotNull() & (n < 7)).alias("short_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def timed_requests(df: DataFrame) -> DataFrame:
    """Rows with a request instant (UTC), adding ``ip`` and ``instant``."""
    return (
        df.withColumn("instant", request_instant(LINE))
        .filter(F.col("instant").isNotNull())
        .withColumn("ip", raw_field(LINE, 1))
    )


def late_arrival_summary(df: DataFrame) -> DataFrame:
    """Per file: timed lines, those over an hour and a day late, max lateness.

    Replays are identical copies, so lateness is computed per row first and
    only ``(line_id, file_name, lateness)`` is shuffled to drop the copies,
    never the raw line.
    """
    late_us = F.unix_micros("received_at") - F.unix_micros("instant")
    t = timed_requests(df.select("line_id", "file_name", "received_at", LINE))
    once = t.select("line_id", "file_name", late_us.alias("_late_us")).dropDuplicates(["line_id"])
    return once.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("timed"),
        F.count_if(F.col("_late_us") > 3600 * 1_000_000).alias("late_hour"),
        F.count_if(F.col("_late_us") > 86400 * 1_000_000).alias("late_day"),
        F.floor(F.max("_late_us") / 1_000_000).cast("bigint").alias("max_late_s"),
    )


def client_first_last_seen(df: DataFrame) -> DataFrame:
    """Per client: first and last request instant and timed requests."""
    return timed_requests(df.select(LINE)).groupBy("ip").agg(
        F.min("instant").alias("first_seen"),
        F.max("instant").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
    )
