"""A Parquet table kept at one row per key, updated by merges.

Rows of a key never change once stored.  Each merge writes the rows of new
keys to a version folder of its own (``v=000001-<id>``, ...) and then a
commit marker; the table is all committed folders together.  A merge that
dies half-way leaves nothing behind that counts and can be rerun; rerunning
one, or merging the same rows again in any split or order, writes no row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weblex.sources import fs

_COMMIT = "_COMMITTED"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str | Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)

    def _versions(self) -> list[int]:
        out = []
        for name in fs.list_dir_names(self.spark, self.root):
            if name.startswith("v=") and fs.exists(self.spark, f"{self.root}/{name}/{_COMMIT}"):
                out.append((int(name[2:].split("-", 1)[0]), name))
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1][0] if versions else None

    def read(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(*(f"{self.root}/{name}" for _, name in versions))

    def merge(self, updates: DataFrame) -> int:
        """Store the rows of ``updates`` whose key is new; returns the version number.

        Updates are deduplicated by key first (identical replays collapse).
        Of the rows stored already only the keys are read.
        """
        fresh = updates.dropDuplicates(self.keys)
        current, version = self.read(), self.current_version() or 0
        if current is not None:
            fresh = fresh.join(current.select(*self.keys), self.keys, "left_anti")
        # A fresh folder per attempt: a crashed attempt is never overwritten.
        path = f"{self.root}/v={version + 1:06d}-{uuid.uuid4().hex[:8]}"
        fresh.select(*updates.columns).write.mode("errorifexists").parquet(path)
        if current is not None and self.spark.read.parquet(path).isEmpty():
            return version
        fs.write_marker(self.spark, f"{path}/{_COMMIT}")
        return version + 1
