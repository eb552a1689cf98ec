"""A commit log for writes to plain Parquet folders.

Every write goes to a folder of its own and counts only once a marker row for it is
written under ``_commits/kind=<kind>/id=<id>``. Readers list committed ids from the
markers, so a write that failed half-way is never read, and a committed id is never
rewritten, which makes repeated writes (replays, restarts, re-run micro-batches) no-ops.
One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = T.StructType([
    T.StructField("commit_kind", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, list[str]] | None = None

    def path(self, kind: str, key: str, ident: str) -> str:
        return f"{self.root}/{kind}/{key}={ident}"

    def ids(self, kind: str) -> list[str]:
        """Committed ids of one kind, oldest first.

        Markers (one row per commit) are read once per object and then kept up to date
        by its own commits.
        """
        if self._known is None:
            self._known = self._read()
        return list(self._known.get(kind, []))

    def _read(self) -> dict[str, list[str]]:
        try:
            markers = self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return {}
        # Ids come from the marker rows, not from folder names (which would be type-inferred).
        rows = markers.select("commit_kind", "commit_id", "committed_at").orderBy("committed_at", "commit_id").collect()
        known: dict[str, list[str]] = {}
        for r in rows:
            known.setdefault(r.commit_kind, []).append(r.commit_id)
        return known

    def is_committed(self, kind: str, ident: str) -> bool:
        return ident in self.ids(kind)

    def commit(self, kind: str, *idents: str) -> None:
        """Commit ids that were not committed before, all at once."""
        now = dt.datetime.now(dt.timezone.utc)
        marker = self.spark.createDataFrame([(kind, ident, now) for ident in idents], MARKER)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/kind={kind}/id={idents[-1]}")
        if self._known is not None:
            self._known.setdefault(kind, []).extend(idents)

    def write_once(self, kind: str, key: str, ident: str, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Write ``df`` to its own folder and commit it; False when it was committed before."""
        if self.is_committed(kind, ident):
            return False
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(kind, key, ident))
        self.commit(kind, ident)
        return True

    def write_table_once(self, kind: str, key: str, ident: str, df: DataFrame) -> DataFrame:
        """:meth:`write_once`, then read the committed table back."""
        self.write_once(kind, key, ident, df)
        return self.spark.read.parquet(self.path(kind, key, ident))

    def write_tables(self, kind: str, key: str, idents: Sequence[str], df: DataFrame) -> None:
        """Write one table for each of ``idents``, new ids that column ``key`` of ``df`` holds, and commit them together."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{self.root}/{kind}")
        self.commit(kind, *idents)
