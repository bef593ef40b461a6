"""Client sessions kept current from a stream of log rows.

Each client's sessions are state.  New requests make a session, lengthen
one, or join two into one, in whatever order they arrive.  A timer closes a
session once no request can come that still belongs to it, and its state is
dropped.  Changes are handed on as rows, see :class:`Sessions`.

A busy client's state is in one task.  Its requests are therefore put
together into stretches first, wherever they were read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

CHANGES = "ip string, starts array<bigint>, ends array<bigint>, requests array<bigint>, closed boolean, step bigint"


def stretches(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """Requests (``ip, instant``) of each batch of rows as runs without a longer gap."""
    gap = np.timedelta64(gap_minutes, "m")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.sort_values(["ip", "instant"])
            new = (rows["ip"] != rows["ip"].shift()) | (rows["instant"].diff() > gap)
            yield rows.groupby(new.cumsum()).agg(
                ip=("ip", "first"), first=("instant", "min"), last=("instant", "max"), requests=("instant", "size"))

    return requests.select("ip", "instant").mapInPandas(run, "ip string, first timestamp, last timestamp, requests bigint")


def session_changes(requests: DataFrame, gap_minutes: int, lateness: str) -> DataFrame:
    """A row for each change that :class:`Sessions` finds in a stream of requests (``ip, instant``).

    ``lateness`` is how far the instants of new rows may lie behind the
    latest one; rows behind that are dropped.
    """
    micros = [F.unix_micros(c).alias(f"{c}_us") for c in ("first", "last")]
    runs = stretches(requests, gap_minutes).withWatermark("last", lateness).select("ip", "last", *micros, "requests")
    changes = runs.groupBy("ip").transformWithState(Sessions(gap_minutes), CHANGES, "Append", "EventTime")
    each = changes.select("ip", "closed", "step", F.posexplode(F.arrays_zip("starts", "ends", "requests")).alias("at", "change"))
    return each.select(
        "ip", F.timestamp_micros("change.starts").alias("session_start"), F.timestamp_micros("change.ends").alias("session_end"),
        "change.requests", "closed", (F.col("step") + F.col("at")).alias("step"))


def current_sessions(changes: DataFrame) -> DataFrame:
    """``ip, session_start, session_end, requests, duration_s`` after all ``changes``."""
    last = F.max_by(F.struct("session_end", "requests"), "step").alias("last")
    seconds = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
    return changes.groupBy("ip", "session_start").agg(last).select("ip", "session_start", "last.*").where("requests > 0").select(
        "*", seconds.alias("duration_s"))


class Sessions(StatefulProcessor):
    """The open sessions of each client, in microseconds.

    Emits the sessions of a client that have changed, all in one row: making
    a row for each of them in Python takes longer than the rest of the work.
    A session's start names it.  One that is no more, as it now has an
    earlier start or is part of another one, comes with 0 requests.
    ``closed`` marks the last change of a session.  The changes of a client
    are numbered from ``step``, so that the latest can be told.
    """

    def __init__(self, gap_minutes: int):
        self.gap = gap_minutes * 60_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "step bigint, starts array<bigint>, ends array<bigint>, requests array<bigint>")

    def read(self) -> tuple[int, list[tuple[int, int, int]]]:
        step, *sessions = self.open.get() or (0, [], [], [])
        return step, list(zip(*sessions, strict=True))

    def write(self, step: int, sessions: list[tuple[int, int, int]]) -> None:
        """Keep the open sessions, and be called when the first of them may be over."""
        if sessions:
            self.open.update((step, *(list(c) for c in zip(*sessions, strict=True))))
            self.handle.registerTimer((min(end for _, end, _ in sessions) + self.gap) // 1000 + 1)
        else:
            self.open.clear()

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        step, before = self.read()
        new = sorted([*before, *((r.first_us, r.last_us, r.requests) for r in rows)])
        sessions = [new[0]]
        for start, end, requests in new[1:]:
            first, last, so_far = sessions[-1]
            if start - last <= self.gap:
                sessions[-1] = (first, max(last, end), so_far + requests)
            else:
                sessions.append((start, end, requests))
        starts = {s[0] for s in sessions}
        changed = [(start, start, 0) for start, _, _ in before if start not in starts] + sorted(set(sessions).difference(before))
        self.write(step + len(changed), sessions)
        yield from changes(key[0], step, changed, False)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        step, sessions = self.read()
        now = 1000 * timerValues.getCurrentWatermarkInMs()
        over = [s for s in sessions if s[1] + self.gap < now]
        if over:
            self.write(step + len(over), [s for s in sessions if s[1] + self.gap >= now])
        elif sessions:
            self.write(step, sessions)
        yield from changes(key[0], step, over, True)

    def close(self) -> None:
        pass


def changes(ip: str, step: int, sessions: list[tuple[int, int, int]], closed: bool) -> Iterator[Row]:
    if sessions:
        starts, ends, requests = map(list, zip(*sessions, strict=True))
        yield Row(ip=ip, starts=starts, ends=ends, requests=requests, closed=closed, step=step + 1)
