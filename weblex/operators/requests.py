"""Raw log lines of both common formats as one typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblex.functions import MONTHS, strip_controls

#: CLIENT IDENT USER [TIME] "REQUEST" STATUS BYTES, and perhaps "REFERER" "AGENT".
FORMAT = (r'(?s)\A[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/(?:' + "|".join(MONTHS) + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
          r'"[^"]*" [0-9]{3} (?:[0-9]+|-)(?: "[^"]*" "[^"]*")?\z')


def typed_requests(log: DataFrame) -> DataFrame:
    """Every distinct ``line_id`` with its ``line`` and, if it fits, a ``request``.

    ``request`` is null for lines in neither format.  A line that fits is
    split at its first spaces and then at its quotes, each once: the arrays
    come out of generators, so what is read from them repeats no split.
    """
    text = strip_controls(F.col("line"))
    head = F.when(text.rlike(FORMAT), F.split(text, " ", 4))
    rows = log.select("line_id", "line").dropDuplicates(["line_id"]).select("*", F.explode(F.array(head)).alias("head"))
    rest = F.get("head", F.lit(3))
    rows = rows.select("*", F.explode(F.array(F.split(F.substr(rest, F.lit(30)), '"', -1))).alias("quoted"))
    # '[dd/Mon/yyyy:HH:MM:SS +hhmm] ' takes 29 characters.
    at = F.try_to_timestamp(F.substring(rest, 2, 26), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    request, after = F.get("quoted", F.lit(1)), F.split_part(F.get("quoted", F.lit(2)), F.lit(" "), F.lit(3))
    size = after.try_cast("bigint")
    words = F.regexp_count(request, F.lit(" ")) >= 2
    method, protocol = F.substring_index(request, " ", 1), F.substring_index(request, " ", -1)
    uri = F.substr(request, F.length(method) + 2, F.length(request) - F.length(method) - F.length(protocol) - 2)
    fields = F.struct(
        F.get("head", F.lit(0)).alias("client"), F.get("head", F.lit(2)).alias("user"), at.alias("requested_at"),
        F.when(words, method).alias("method"), F.when(words, uri).alias("uri"), F.when(words, protocol).alias("protocol"),
        F.substring(F.get("quoted", F.lit(2)), 2, 3).try_cast("int").alias("status"), size.alias("bytes"),
        F.get("quoted", F.lit(3)).alias("referer"), F.get("quoted", F.lit(5)).alias("agent"))
    fits = F.col("head").isNotNull() & at.isNotNull() & (size.isNotNull() | (after == "-"))
    return rows.select("line_id", "line", F.when(fits, fields).alias("request"))
