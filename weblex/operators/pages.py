"""Pages of a site: which requests ask for one, how visitors go from one to the next, and their rank."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A path whose last segment has no dot or ends in .html or .htm, up to the query or fragment.
PAGE = r"(?s)\A/(?:[^?#]*/)?(?:[^./?#]*|[^/?#]*\.(?i:html?))(?=[?#]|\z)"

#: Steps along links between two writes of the ranks.
STEPS = 6


def page_of(uri: Column) -> Column:
    """The page that a URI asks for, without query and fragment; null for images, scripts and the like."""
    return F.nullif(F.regexp_extract(uri, PAGE, 0), F.lit(""))


def page_steps(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``client, visit, step, page``: the pages of each visit, numbered in the order of the requests.

    ``requests`` has ``line_id, client, requested_at, page``.  A visit ends
    before a gap of more than ``gap_minutes``.  A page requested several times
    in a row is one step.  Visits and steps are numbered through for a client.

    Requests are put in order within an hour only.  What earlier hours add to
    the numbers comes from one row for each hour of a client, so no task
    needs all requests of a busy client.
    """
    def starts(at: Column, before: Column) -> Column:
        return before.isNull() | (F.unix_micros(at) - F.unix_micros(before["requested_at"]) > gap_minutes * 60_000_000)

    def moves(at: Column, page: Column, before: Column) -> Column:
        return starts(at, before) | (page != before["page"])

    request = F.struct("requested_at", "line_id", "page")
    in_hour = Window.partitionBy("client", "hour").orderBy("requested_at", "line_id")
    at, page, before = F.col("requested_at"), F.col("page"), F.col("before")
    rows = requests.withColumn("hour", F.floor(F.unix_seconds("requested_at") / 3600)).withColumn("before", F.lag(request).over(in_hour))
    # The first request of an hour is judged below, where the hour before is known.
    rows = rows.select("client", "hour", "requested_at", "line_id", "page", before.isNull().alias("first"),
                       (before.isNotNull() & starts(at, before)).cast("int").alias("starts"),
                       (before.isNotNull() & moves(at, page, before)).cast("int").alias("moves"))
    hours = rows.groupBy("client", "hour").agg(
        F.min(request).alias("head"), F.max(request).alias("tail"), F.sum("starts").alias("visits"), F.sum("moves").alias("steps"))
    in_order = Window.partitionBy("client").orderBy("hour")
    hours = hours.withColumn("before", F.lag("tail").over(in_order))
    head = F.col("head")
    hours = hours.select("client", "hour", "visits", "steps", starts(head["requested_at"], before).cast("int").alias("head_starts"),
                         moves(head["requested_at"], head["page"], before).cast("int").alias("head_moves"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def so_far(inner: str, first: str) -> Column:
        return F.coalesce(F.sum(F.col(inner) + F.col(first)).over(earlier), F.lit(0)) + F.col(first)

    hours = hours.select("client", "hour", "head_moves", so_far("visits", "head_starts").alias("visits"), so_far("steps", "head_moves").alias("steps"))
    until_now = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("visit", F.sum("starts").over(until_now)).withColumn("step", F.sum("moves").over(until_now))
    return numbered.join(hours, ["client", "hour"]).where((F.col("moves") == 1) | (F.col("first") & (F.col("head_moves") == 1))).select(
        "client", (F.col("visit") + F.col("visits")).alias("visit"), (F.col("step") + F.col("steps")).alias("step"), "page")


def frequent_paths(steps: DataFrame, keep: Callable[[DataFrame], DataFrame], share: Fraction | str = Fraction(1, 1000)) -> DataFrame:
    """``path, visits``: pages that directly follow each other in many visits, paths of any length.

    ``steps`` comes from :func:`page_steps`.  A path is frequent if at least
    two visits hold it, and at least ``share`` of the visits with two or more
    steps.

    Frequent paths grow page by page.  A longer path can only be frequent if
    both the path without its last page and the one without its first are, so
    each round joins the places of such pairs and counts the visits.  Rounds
    end with the longest frequent path.  Places are joined by visit and step,
    so neither a long visit nor a popular page fills one task.  ``keep``
    stores the rows between rounds.
    """
    visits = steps.groupBy("client", "visit").agg(F.count("*").alias("steps")).where("steps > 1").count()
    least = max(2, ceil(Fraction(share) * visits))

    def held(places: DataFrame, *keys: str) -> DataFrame:
        once = places.select("client", "visit", *keys).distinct()
        return once.groupBy(*keys).agg(F.count("*").alias("visits")).where(F.col("visits") >= least)

    known = keep(held(steps, "page").select(F.monotonically_increasing_id().alias("id"), F.array("page").alias("path"), "page", "visits"))
    places = keep(steps.join(known.select("page", "id"), "page").select("client", "visit", "step", "id"))
    found = known.select("path", "visits").where("false")
    while not known.isEmpty():
        follow = places.select("client", "visit", (F.col("step") - 1).alias("step"), F.col("id").alias("next"))
        pairs = places.join(follow, ["client", "visit", "step"])
        ends = known.select(F.col("id").alias("next"), F.element_at("path", -1).alias("end"))
        grown = held(pairs, "id", "next").join(known.select("id", "path"), "id").join(ends, "next")
        known = keep(grown.select(F.monotonically_increasing_id().alias("new"), "id", "next", F.array_append("path", F.col("end")).alias("path"), "visits"))
        places = keep(pairs.join(known.select("id", "next", "new"), ["id", "next"]).select("client", "visit", "step", F.col("new").alias("id")))
        known = known.select(F.col("new").alias("id"), "path", "visits")
        found = found.union(known.select("path", "visits"))
    return found


def page_links(requests: DataFrame, hosts: Sequence[str] | None = None) -> DataFrame:
    """``source, target``: one row for each request of a page whose referer is a page.

    ``requests`` has ``uri`` and ``referer``.  ``hosts`` are the site's own;
    without them every host counts.
    """
    url = r"(?s)\A(?i:https?)://([^/?#]+)(.*)\z"
    rest = F.regexp_extract("referer", url, 2)
    source = F.when(F.col("referer").rlike(url), page_of(F.when(rest.startswith("/"), rest).otherwise("/")))
    if hosts is not None:
        source = F.when(F.lower(F.regexp_extract("referer", url, 1)).isin([h.lower() for h in hosts]), source)
    return requests.select(source.alias("source"), page_of(F.col("uri")).alias("target")).where("source is not null and target is not null")


def page_rank(links: DataFrame, keep: Callable[[DataFrame], DataFrame], follow: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """``page, rank``: how likely a visitor is on a page after following links for long.

    A visitor follows one of the page's links (``source, target``; repeated
    ones each count) with probability ``follow``, and otherwise, or where no
    link leads on, goes to any page.  Ranks sum to 1.  A round takes several
    steps, during which the share of visitors that go to any page stays as it
    was, and then scales the ranks to sum to 1.  Rounds end once none changes a
    rank by more than ``precision`` of itself.  ``keep`` stores the rows
    between rounds.
    """
    counts = keep(links.groupBy("source", "target").agg(F.count("*").alias("cnt")))
    totals = counts.groupBy("source").agg(F.sum("cnt").alias("all"))
    shares = keep(counts.join(totals, "source").select(F.col("source").alias("page"), "target", (F.col("cnt") / F.col("all")).alias("share")))
    ends = shares.select("page", F.lit(False).alias("last")).union(shares.select("target", F.lit(True)))
    pages = keep(ends.groupBy("page").agg(F.min("last").alias("last")))
    n, last = pages.agg(F.count("*"), F.count_if("last")).first()
    ranks = pages.withColumn("rank", F.lit(1 / max(n, 1)))
    lost, change = last / max(n, 1), 1.0
    while n and change > precision:
        anywhere = (1 - follow + follow * lost) / n
        moved = ranks.select("page", "rank")
        for _ in range(STEPS):
            given = shares.join(moved, "page").select(F.col("target").alias("page"), (F.col("rank") * F.col("share")).alias("given"))
            moved = given.union(pages.select("page", F.lit(0.0))).groupBy("page").agg((anywhere + follow * F.sum("given")).alias("rank"))
        stepped = keep(moved.join(ranks.select("page", "last", F.col("rank").alias("old")), "page"))
        scale = stepped.agg(F.sum("rank")).first()[0]
        ranks = stepped.withColumn("rank", F.col("rank") / scale)
        lost, change = ranks.agg(F.sum(F.when(F.col("last"), F.col("rank")).otherwise(0.0)), F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()
    return ranks.select("page", "rank")
