"""Networks that carry much traffic beyond what their own heavy parts explain."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ipv4_number(ip: Column) -> Column:
    """A dotted quad as one number, or null if a part is over 255; leading zeros don't matter."""
    parts = [F.split_part(ip, F.lit("."), F.lit(i)).try_cast("int") for i in (1, 2, 3, 4)]
    number = sum((p.cast("bigint") * (1 << shift) for p, shift in zip(parts[1:], (16, 8, 0), strict=True)), parts[0].cast("bigint") * (1 << 24))
    fits = parts[0] <= 255
    for p in parts[1:]:
        fits &= p <= 255
    return F.when(fits, number)


def busy_prefixes(counts: DataFrame, least: int) -> DataFrame:
    """``bits, prefix, cnt`` of every network with at least ``least`` requests.

    ``counts`` has ``address`` and ``cnt``.  A network is busy only if the
    networks around it are.  So addresses are first added up by 16 and by 24
    bits, and longer prefixes are looked at only inside busy ones.  At most
    one network in (all requests / ``least``) is busy at each length.
    """
    def added(rows: DataFrame, bits: int) -> DataFrame:
        return rows.groupBy(F.shiftright("address", 32 - bits).alias("prefix")).agg(F.sum("cnt").alias("cnt"))

    def every(rows: DataFrame, have: int, shortest: int) -> DataFrame:
        """All networks with ``shortest`` to ``have`` bits, from prefixes of ``have`` bits."""
        levels = rows.select("cnt", "prefix", F.explode(F.sequence(F.lit(shortest), F.lit(have))).alias("bits"))
        short = F.call_function("shiftright", F.col("prefix"), have - F.col("bits"))
        return levels.groupBy("bits", short.alias("prefix")).agg(F.sum("cnt").alias("cnt")).where(F.col("cnt") >= least)

    def inside(rows: DataFrame, busy: DataFrame, bits: int) -> DataFrame:
        around = busy.where(F.col("bits") == bits).select(F.col("prefix").alias("around"))
        return rows.join(around, F.shiftright("address", 32 - bits) == F.col("around"), "left_semi")

    wide = every(added(counts, 16), 16, 0)
    middle = every(added(inside(counts, wide, 16), 24), 24, 17)
    narrow = every(inside(counts, middle, 24).withColumnRenamed("address", "prefix"), 32, 25)
    return wide.unionByName(middle).unionByName(narrow)


def heavy_networks(ip_counts: DataFrame, share: Fraction | str = Fraction(1, 100)) -> DataFrame:
    """``network, own_cnt, total_cnt`` of the IPv4 networks that explain the traffic.

    ``ip_counts`` has ``ip`` and ``cnt``; addresses with a part over 255 are
    ignored.  From single addresses to the whole address space, a network is
    heavy if at least ``share`` of all requests come from it but from no
    heavy network inside it; these are ``own_cnt``.

    Networks with that many requests at all are found by Spark.  There are at
    most 33 / ``share`` of them, so the last step, which takes the heavy ones
    off those around them, handles them one by one.
    """
    spark = ip_counts.sparkSession
    counts = ip_counts.select(ipv4_number(F.col("ip")).alias("address"), "cnt").where("address is not null")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    least = max(1, ceil(Fraction(share) * total))
    heavy: list[tuple[str, int, int]] = []
    explained: dict[tuple[int, int], int] = {}
    busy = {(r["bits"], r["prefix"]): r["cnt"] for r in busy_prefixes(counts, least).collect()}
    for (bits, prefix), cnt in sorted(busy.items(), reverse=True):
        inside = explained.get((bits, prefix), 0)
        if cnt - inside >= least:
            address = prefix << (32 - bits)
            heavy.append((".".join(str(address >> s & 255) for s in (24, 16, 8, 0)) + f"/{bits}", cnt - inside, cnt))
            inside = cnt
        around = (bits - 1, prefix >> 1)
        explained[around] = explained.get(around, 0) + inside
    return spark.createDataFrame(heavy, "network string, own_cnt bigint, total_cnt bigint")
