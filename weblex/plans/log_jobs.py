"""Access-log jobs over the ``access_log`` table.

Report jobs write sorted text reports and, where a line can break the
job, a table of rejected lines (``_rejected`` under the output folder,
ignored by readers of the report) instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.operators import logs, networks, pages, requests, sketches, traffic, uri_templates, visits
from weblex.session import fresh_path
from weblex.sources.keyed_table import KeyedTable
from weblex.sources.reports import read_bucketed_counts, read_counts, write_bucketed_counts, write_counts
from weblex.sources.tables import read_table, stored

REJECTED = "_rejected"
QUARANTINE = "_quarantine"


def _log(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log", [*cols, "line"])


def write_rejected(df: DataFrame, path: str, jobs: tuple[str, ...]) -> None:
    """Write the rows the given jobs reject (line_id, job, line, reason) as Parquet."""
    logs.rejected_lines(df, jobs).write.mode("errorifexists").parquet(path)


def ip_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                    single_file: bool = False) -> DataFrame:
    """Requests per IPv4-shaped client, written as a sorted ``ip<TAB>cnt`` report."""
    out = out_dir or fresh_path(spark, "ip_count_report")
    write_counts(logs.ip_count(_log(spark, tables_dir)), out, "ip", single_file=single_file)
    return read_counts(spark, out, "ip")


def status_count_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                        code: str = "200") -> DataFrame:
    """Lines whose status token equals ``code``, written as ``code<TAB>cnt``.

    Lines with under two word pieces are written to ``_rejected``.
    """
    out = out_dir or fresh_path(spark, "status_count_report")
    source = _log(spark, tables_dir, "line_id")
    write_counts(logs.status_count(source, code), out, "status", single_file=True)
    write_rejected(source, f"{out}/{REJECTED}", ("status",))
    return read_counts(spark, out, "status")


def _bucket_report(spark: SparkSession, tables_dir: str, out_dir: str | None, bucket: str,
                   single_file_per_bucket: bool) -> DataFrame:
    out = out_dir or fresh_path(spark, f"{bucket}ly_ip_report")
    source = _log(spark, tables_dir, "line_id")
    counts = logs.ip_count_by_month(source) if bucket == "month" else logs.ip_count_by_hour(source)
    write_bucketed_counts(counts, out, bucket, single_file_per_bucket=single_file_per_bucket)
    write_rejected(source, f"{out}/{REJECTED}", (bucket,))
    return read_bucketed_counts(spark, out, bucket)


def monthly_ip_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                      single_file_per_bucket: bool = False) -> DataFrame:
    """Requests per client per month of year, one ip-sorted report per month."""
    return _bucket_report(spark, tables_dir, out_dir, "month", single_file_per_bucket)


def hourly_ip_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
                     single_file_per_bucket: bool = False) -> DataFrame:
    """Requests per client per hour of day, one ip-sorted report per hour."""
    return _bucket_report(spark, tables_dir, out_dir, "hour", single_file_per_bucket)


def image_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per image category (jpg, gif, other); always three rows."""
    return logs.image_request_count(_log(spark, tables_dir))


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request table ``line_id, ip, reqTime, reqMethod, reqURI`` cut by position."""
    return logs.parsed_requests(_log(spark, tables_dir, "line_id"))


def request_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, ip, month, hour`` of every row with at least four fields."""
    return logs.request_time_buckets(_log(spark, tables_dir, "line_id"))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each log job cannot use, with the job and a reason."""
    return logs.rejected_lines(_log(spark, tables_dir, "line_id"))


def status_token_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status token (second-to-last word piece), every value."""
    return logs.status_token_histogram(_log(spark, tables_dir))


def status_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP status read after the quoted request."""
    return logs.status_field_count(_log(spark, tables_dir))


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per method text."""
    return logs.requests_by_method(_log(spark, tables_dir))


def uri_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per URI text."""
    return logs.uri_count(_log(spark, tables_dir))


def uri_path_prefix_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests per first URI path segment."""
    return logs.uri_path_prefix_count(_log(spark, tables_dir))


def error_rate_by_uri_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors and error share per first URI path segment."""
    return logs.error_rate_by_uri_prefix(_log(spark, tables_dir))


def hourly_bandwidth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes sent per UTC hour of request instant."""
    return logs.hourly_bandwidth(_log(spark, tables_dir, "line_id"))


def referer_domain_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referring host of Combined Log Format lines."""
    return logs.referer_domain_count(_log(spark, tables_dir))


def requests_by_month_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic matrix: requests per month of year and hour of day."""
    return logs.requests_by_month_and_hour(_log(spark, tables_dir, "line_id"))


def image_requests_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image categories per month of year."""
    return logs.image_requests_by_month(_log(spark, tables_dir))


def response_bytes_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes sent and requests without a byte count, per status."""
    return logs.response_bytes_by_status(_log(spark, tables_dir))


def status_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per IPv4-shaped client and HTTP status."""
    return logs.status_by_client(_log(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest IPv4-shaped clients with competition rank, ties kept."""
    return logs.top_clients(_log(spark, tables_dir), k)


def top_clients_per_month(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest clients of each month, ties kept."""
    return logs.top_clients_per_month(_log(spark, tables_dir, "line_id"), k)


def distinct_clients_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clients and requests per month of year."""
    return logs.distinct_clients_per_month(_log(spark, tables_dir, "line_id"))


def requests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per local calendar date written in the line."""
    return logs.requests_per_day(_log(spark, tables_dir))


def status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP status counts per month of year."""
    return logs.status_by_month(_log(spark, tables_dir))


def dedup_replayed_lines(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Keep one copy per line_id and write the result as a Parquet table."""
    out = out_dir or fresh_path(spark, "dedup_replayed_lines")
    logs.dedup_replayed_lines(read_table(spark, tables_dir, "access_log")).write.mode(
        "errorifexists").parquet(out)
    return spark.read.parquet(out)


def log_file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: rows, distinct lines, null and short lines, arrival range."""
    return logs.log_file_quality_summary(
        _log(spark, tables_dir, "line_id", "file_name", "received_at"))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: how late lines arrived after their request instant."""
    return logs.late_arrival_summary(_log(spark, tables_dir, "line_id", "file_name", "received_at"))


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: first and last request instant and timed requests."""
    return logs.client_first_last_seen(_log(spark, tables_dir))


def approx_distinct_clients_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per month (HLL sketch)."""
    return sketches.approx_distinct_clients_per_month(_log(spark, tables_dir, "line_id"))


def approx_top_clients(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """IPv4-shaped clients holding at least ``share`` of kept requests."""
    return sketches.approx_top_clients(_log(spark, tables_dir), share)


def approx_client_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: p50, p90 and p99 of requests per client."""
    return sketches.approx_client_activity_quantiles(_log(spark, tables_dir, "line_id"))


def client_traffic_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Clients clustered by normalized hour-of-day profile (k-means)."""
    from weblex.operators.clients import client_traffic_clusters as clusters
    return clusters(_log(spark, tables_dir), k)


def crawler_client_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client scored for crawler behaviour (logistic regression)."""
    from weblex.operators.clients import crawler_client_classifier as classify
    return classify(_log(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Client sessions split at gaps over ``gap_minutes`` minutes."""
    from weblex.operators.sessions import client_sessions as sessions
    return sessions(_log(spark, tables_dir, "line_id"), gap_minutes)


def client_retention_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the clients first seen in a month, how many are back in each later one."""
    return visits.client_retention_by_month(_log(spark, tables_dir))


def client_peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests that each client made within any 60 seconds."""
    return visits.client_peak_minute(_log(spark, tables_dir, "line_id"))


def typed_request_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all lines in a common format as typed requests, by UTC date; return the table.

    Lines in no common format go to ``_quarantine`` with their line_id.
    """
    out = out_dir or fresh_path(spark, "typed-requests")
    rows = requests.typed_requests(_log(spark, tables_dir, "line_id"))
    rows.filter("request is null").select("line_id", "line").write.mode("errorifexists").parquet(f"{out}/{QUARANTINE}")
    found = rows.filter("request is not null").select("line_id", "request.*")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    found.withColumn("day", day).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(out)
    return spark.read.schema(found.schema).parquet(out).select(*found.columns)


def access_log_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, strict: bool = False) -> DataFrame:
    """All count reports of the log in one run: ``report, key, cnt``."""
    out = out_dir or fresh_path(spark, "log-reports")
    return write_reports(spark, _log(spark, tables_dir, "line_id"), out, strict=strict)


def write_reports(spark: SparkSession, log: DataFrame, out: str, *, strict: bool = False) -> DataFrame:
    """Write every count of ``log`` (``line_id``, ``line``) as ``key<TAB>cnt``, a folder for each report.

    ``status`` follows the classic rule and ``status_field`` the corrected
    one.  Rejected lines are written to ``_rejected`` with a reason.  With
    ``strict`` the first of them ends the run before any report is written.
    """
    jobs = ("status", "month", "hour")
    if strict and (bad := logs.rejected_lines(log, jobs).first()):
        raise ValueError(f"the {bad['job']} report can't use line {bad['line_id']}: {bad['reason']}: {bad['line']!r}")

    write_bucketed_counts(logs.all_counts(log), out, "report", "key")
    write_rejected(log, f"{out}/{REJECTED}", jobs)
    return read_counts(spark, out, "key").select("report", "key", "cnt")


def heavy_networks(spark: SparkSession, tables_dir: str, share: str = "1/100") -> DataFrame:
    """IPv4 networks of any size with at least ``share`` of all requests beyond their heavy parts."""
    return networks.heavy_networks(stored(logs.ip_count(_log(spark, tables_dir)), "ip-counts"), share)


def uri_template_counts(spark: SparkSession, tables_dir: str, most: int = 50) -> DataFrame:
    """Requests for each kind of page, where a varying part of the URI counts as one."""
    typed = requests.typed_requests(_log(spark, tables_dir, "line_id")).select("request.uri")
    return uri_templates.uri_templates(typed, lambda df: stored(df, "uri-templates"), most)


def frequent_request_paths(spark: SparkSession, tables_dir: str, share: str = "1/1000") -> DataFrame:
    """Sequences of pages that at least ``share`` of all visits with several pages hold."""
    typed = requests.typed_requests(_log(spark, tables_dir, "line_id")).select("line_id", "request.client", "request.requested_at", "request.uri")
    asked = typed.select("line_id", "client", "requested_at", pages.page_of(F.col("uri")).alias("page")).where("page is not null")
    steps = stored(pages.page_steps(stored(asked, "page-requests")), "page-steps")
    return pages.frequent_paths(steps, lambda df: stored(df, "request-paths"), share)


def referer_page_rank(spark: SparkSession, tables_dir: str, hosts: Sequence[str] | None = None) -> DataFrame:
    """Pages ranked by the links that visitors follow, from the site's own ``hosts`` if given."""
    typed = requests.typed_requests(_log(spark, tables_dir, "line_id")).select("request.uri", "request.referer")
    return pages.page_rank(pages.page_links(typed, hosts), lambda df: stored(df, "page-rank"))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer requests than the same hour of the weeks around."""
    return traffic.traffic_anomalies(stored(traffic.requests_by_hour(_log(spark, tables_dir, "line_id")), "hourly-requests"))


def traffic_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, load: str = "first") -> DataFrame:
    """Add the log to the traffic summary in ``out_dir``; return the summary of all loads with subtotals."""
    return add_traffic(spark, _log(spark, tables_dir), out_dir or fresh_path(spark, "traffic"), load)


def add_traffic(spark: SparkSession, log: DataFrame, out: str, load: str) -> DataFrame:
    """Add ``log`` to the summary in ``out`` as ``load``, and return the rollup of all loads.

    Earlier lines are not read again.  A load that failed can be repeated
    under its name; one that is complete adds nothing the second time.
    """
    summary = KeyedTable(spark, out, ["load", "month", "status", "category"])
    summary.merge(traffic.traffic_groups(log).withColumn("load", F.lit(load)))
    return traffic.traffic_rollup(summary.read())
