"""Personal data in texts: exact rules first, then what stands in their place.

Four kinds are found by rule: e-mail addresses, IPv4 addresses, payment
card numbers and international phone numbers.  Identifiers written in other
ways are found by their context.  The two words before each identifier found
so far are a pattern, such as ``call me``.  A pattern is trusted as far as
such identifiers follow it wherever it occurs in the corpus, and a look-alike
as far as the best pattern before it; patterns and look-alikes are scored in
turn, so a look-alike that one pattern vouches for supports others.  In the
end, look-alikes after trusted patterns are taken for personal data too.

Everything here is Spark's own functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblex.llm.shared import unused, written

#: The kinds in order, each with its pattern.  They match what the plain forms
#: do: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+`` and so on.  But
#: repeats never give back, and start where a run starts or where the last
#: match ended, so that long runs take linear time and no deep stack.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold to be searched for a kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
#: Look-alikes: anything around an @, and longer runs of digits and separators.
LOOKS_LIKE = r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++|[0-9][0-9().:/\x20-]{5,}[0-9]"
#: What a text with look-alikes holds.
MAY_HOLD = r"@|[0-9][0-9().:/\x20-]{5}"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPAN = "struct<start: int, end: int, value: string, before: string>"


def occurrences(text: Column, pattern: str) -> Column:
    """All matches in a text from the left, with their places in code points.

    ``before`` holds the two words before a match, in lower case with one
    space, if they follow the match before it; else it is null.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    tail = r"(?:^|\s)(\S+)\s+(\S+)\s+$"

    def context(gap: Column) -> Column:
        end = F.lower(F.right(gap, F.lit(80)))
        return F.when(end.rlike(tail), F.concat_ws(" ", F.regexp_extract(end, tail, 1), F.regexp_extract(end, tail, 2)))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), context(pair["gap"]).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(pairs, start, add, lambda r: r["found"])


def valid(kind: str, value: Column) -> Column:
    """Whether a match is of its kind; a match that isn't gets no second try."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def guessed_kind(value: Column) -> Column:
    """The kind that a look-alike would be of, or null."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^[0-9]+([.:][0-9]+){3,}$"), "ip")
            .when(digits.between(13, 19), "card").when(digits.between(7, 12), "phone"))


def by_rule(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (an array of spans for each kind) and ``others``, the look-alikes."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")

    def of_kind(kind: str) -> Column:
        spans = F.filter(occurrences(text, KINDS[kind]), lambda s: valid(kind, s["value"]))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(none).alias(kind)

    others = F.when(text.rlike(MAY_HOLD), occurrences(text, LOOKS_LIKE)).otherwise(none)
    return docs.select("doc_id", F.struct(*map(of_kind, KINDS)).alias("base"), others.alias("others"))


def word_pairs(docs: DataFrame) -> DataFrame:
    """Each two neighbouring words of the texts as ``before``, written as :func:`occurrences` does."""
    # A column of its own, out of a generator, the array is made once per text.
    words = docs.select(F.explode(F.array(F.split(F.lower("text"), r"\s+"))).alias("words"))
    after = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    return words.select(F.inline(F.arrays_zip(F.col("words").alias("first"), after.alias("second")))).select(
        F.concat_ws(" ", "first", "second").alias("before"))


def discovered(docs: DataFrame, ruled: DataFrame, *, rounds: int = 3, support: int = 5, trust: float = 0.5) -> DataFrame:
    """``doc_id``, ``kind``, ``start`` and ``end`` of look-alikes after trusted patterns.

    A pattern counts for a kind once ``support`` different identifiers of it
    follow.  ``trust`` is the least share of its occurrences that lead to one.
    The search ends when ``rounds`` rounds in a row bring no further trusted
    pattern.
    """

    def by_kind(kind: str) -> Column:
        return F.transform(f"base.{kind}", lambda s: s.withField("kind", F.lit(kind)).withField("seed", F.lit(True)))

    known = F.flatten(F.array(*map(by_kind, KINDS)))

    def apart(span: Column) -> Column:
        return ~F.exists(known, lambda b: (span["start"] < b["end"]) & (b["start"] < span["end"]))

    others = F.transform(F.filter("others", apart), lambda s: s.withField("kind", guessed_kind(s["value"])).withField("seed", F.lit(False)))
    seen = written(ruled.select("doc_id", F.explode(F.concat(known, others)).alias("s")).select("doc_id", "s.*")
                   .where("before is not null and kind is not null"), "identifiers")
    # Which identifiers and look-alikes follow which pattern, and how often.
    followers = written(seen.groupBy("before", "kind", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "followers")
    patterns = followers.groupBy("before", "kind").agg(F.count("*").alias("values"), F.sum("n").alias("most")).where(
        F.col("values") >= support).groupBy("before").agg(F.max("most").alias("most"))
    # Texts with look-alikes alone already show most pairs too often to be trusted.
    seen_there = word_pairs(docs.where(F.col("text").rlike(MAY_HOLD))).groupBy("before").agg(F.count("*").alias("least"))
    patterns = written(patterns.join(seen_there, "before").where(F.col("most") >= trust * F.col("least")).select("before"), "patterns")
    total = word_pairs(docs).join(patterns, "before", "left_semi").groupBy("before").agg(F.count("*").alias("total"))
    graph = written(followers.join(total, "before"), "pattern-graph")
    score = graph.select("before", "kind", "value", F.col("seed").cast("double").alias("belief"))
    most = idle = 0
    while idle < rounds:
        belief = score.groupBy("kind", "value").agg(F.max("belief").alias("belief"))
        trusted = graph.join(belief, ["kind", "value"]).groupBy("before", "kind").agg(
            (F.sum(F.col("n") * F.col("belief")) / F.first("total")).alias("trust"),
            F.count(F.when(F.col("belief") >= trust, 1)).alias("support"))
        trusted = written(trusted.where(F.col("support") >= support).select("before", "kind", "trust"), "pattern-trust")
        score = graph.join(trusted, ["before", "kind"], "left").select("before", "kind", "value", F.when(
            F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("belief"))
        n = trusted.where(F.col("trust") >= trust).count()
        most, idle = n, 0 if n > most else idle + 1
    return seen.where("not seed").join(trusted.where(F.col("trust") >= trust), ["before", "kind"]).select("doc_id", "kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``base`` and ``more``.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty.  ``base``
    has an array of spans for each kind, found by rule; ``more`` is an array
    of the other spans, with their kind.  Rows of equal ``doc_id`` share what
    is discovered.
    """
    ruled = written(by_rule(docs), "personal-data")
    more = discovered(docs, ruled).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return ruled.join(more, "doc_id", "left").select("doc_id", "base", F.coalesce("more", none).alias("more"))


def spans(found: DataFrame, *, base_only: bool = False) -> Column:
    """All spans of a row as structs of ``order``, ``start``, ``end`` and ``kind``, in order."""
    def of(array: Column, i: int, kind: str) -> Column:
        return F.transform(array, lambda s: F.struct(F.lit(i).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    parts = [of(found[f"base.{k}"], i, k) for i, k in enumerate(KINDS)]
    if not base_only:
        order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
        parts.append(F.transform(found["more"], lambda s: F.struct(
            order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_sort(F.flatten(F.array(*parts)))


def summary(found: DataFrame) -> DataFrame:
    """Numbers of spans by rule, a digest of them, all spans as ``kind:start:end``, and their number."""
    def joined(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(f"base.{k}").cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(spans(found, base_only=True)).cast("binary"), 256).alias("base_sha256"), joined(spans(found)).alias("spans"),
        F.size(spans(found)).cast("long").alias("n_spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``.

    ``doc_id`` must be unique.  Where spans overlap, the first one names the
    replacement, and all that they cover goes.
    """
    found = personal_data(docs)
    order = F.array_sort(F.transform(spans(found), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    doc, cuts = unused("doc", docs), unused("cuts", docs)
    found = found.select(F.col("doc_id").alias(doc), order.alias(cuts)).where(F.size(cuts) > 0)
    text = F.col("text")

    def cut(so_far: Column, span: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        name = F.when(span["start"] >= so_far["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["out"], kept, name).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    new = F.aggregate(cuts, start, cut, lambda r: F.concat(r["out"], F.substring(text, r["at"] + 1, F.length(text))))
    rows = docs.join(found, F.col("doc_id") == F.col(doc), "left")
    return rows.withColumn("text", F.when(F.col(cuts).isNull(), text).otherwise(new)).select(*docs.columns)
