"""The loader's store on plain Parquet: member snapshots and append-only expense batches.

Layout under one root folder::

    members/snapshot=<id>/   a complete members table per refresh
    expenses/batch=<id>/     the expense rows one load appended; a folder for each run if it loaded runs one by one
    codes/batch=<id>/        bitmap of the document codes in a batch
    pages/load=<id>/         decoded pages of a load (rewritten when a load is repeated)
    rejects/load=<id>/       records set aside by a load, with reasons
    reports/load=<id>/       the load report (one row per fetch sequence)
    marks/after=<id>/        latest stored date per member after each batch
    _commits/kind=<k>/id=<id>/   one marker row per committed write

Writes go through a :class:`~spendlens.plans.commits.CommitLog`: each goes to a folder
of its own and counts once committed, so nothing is overwritten while it is read and a
committed write is never repeated. Together with insert-if-absent this makes replays
and restarts add nothing twice. One writer per store is assumed.

The initial state is given as DataFrames (the stored tables); committed batches are
added to the expenses, and the latest committed snapshot replaces the members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators.codes import batches_holding, code_bitmap
from spendlens.operators.ingest import high_water_marks
from spendlens.plans.commits import CommitLog

#: Kind of the markers that name withdrawn loads.
WITHDRAWN = "withdrawn"


class Store:
    """Member snapshots and expense batches under ``root``, over base tables."""

    def __init__(self, spark: SparkSession, root: str, base_members: DataFrame, base_expenses: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_members = base_members.select(*schemas.MEMBER_COLUMNS)
        self.base_expenses = base_expenses.select(*schemas.EXPENSE_COLUMNS)
        self.log = CommitLog(spark, self.root)

    def path(self, kind: str, key: str, ident: str) -> str:
        return self.log.path(kind, key, ident)

    def commits(self, kind: str) -> list[str]:
        """Committed ids that count, oldest first: all but those of withdrawn loads."""
        withdrawn = set(self.log.ids(WITHDRAWN))
        return [ident for ident in self.log.ids(kind) if ident not in withdrawn]

    def withdraw(self, load_id: str) -> None:
        """Stop counting everything a load wrote, so that it can be done anew under another id."""
        if not self.is_committed(WITHDRAWN, load_id):
            self.log.commit(WITHDRAWN, load_id)

    def is_committed(self, kind: str, ident: str) -> bool:
        return self.log.is_committed(kind, ident)

    def _write_once(self, kind: str, key: str, ident: str, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        return self.log.write_once(kind, key, ident, df, partition_by)

    def _commits_before(self, kind: str, load_id: str | None) -> list[str]:
        idents = self.commits(kind)
        return idents[: idents.index(load_id)] if load_id in idents else idents

    def members(self, before: str | None = None) -> DataFrame:
        """The latest committed members snapshot, or the base table; with ``before``, as they were before that load."""
        snaps = self._commits_before("members", before)
        if not snaps:
            return self.base_members
        return self.spark.read.schema(schemas.MEMBERS).parquet(self.path("members", "snapshot", snaps[-1]))

    def expenses(self, before: str | None = None) -> DataFrame:
        """Base expenses plus every committed batch; with ``before``, as they were before that load."""
        batches = [self.path("expenses", "batch", b) for b in self._commits_before("expenses", before)]
        if not batches:
            return self.base_expenses
        return self.base_expenses.unionByName(self._read_batches(batches))

    def _read_batches(self, paths: Sequence[str]) -> DataFrame:
        """The rows of expense batches, whether or not they are divided into folders by run."""
        return self.spark.read.schema(schemas.EXPENSES).option("recursiveFileLookup", "true").parquet(*paths)

    def expenses_for(self, codes: DataFrame) -> DataFrame:
        """Base expenses plus the committed batches that may hold a ``doc_id`` of ``codes``.

        The bitmaps of the batches tell; a batch without one (a load stopped before writing it) is read too.
        """
        batches = self.commits("expenses")
        indexed = set(self.commits("codes")).intersection(batches)
        if not indexed:
            return self.expenses()
        bitmaps = self.spark.read.parquet(*[self.path("codes", "batch", b) for b in batches if b in indexed])
        holding = {row.batch for row in batches_holding(codes, bitmaps).collect()}
        paths = [self.path("expenses", "batch", b) for b in batches if b in holding or b not in indexed]
        if not paths:
            return self.base_expenses
        return self.base_expenses.unionByName(self._read_batches(paths))

    def append_expenses(self, rows: DataFrame, batch_id: str, partition_by: Sequence[str] = ()) -> bool:
        """Append one complete batch, then fold it into the marks table and write the bitmap of its codes.

        The columns ``partition_by`` divide the batch into folders.
        Returns False when the batch was committed before.
        """
        marks_before = self.marks()
        rows = rows.select(*schemas.EXPENSE_COLUMNS, *partition_by)
        written = self._write_once("expenses", "batch", batch_id, rows, partition_by)
        batch = self._read_batches([self.path("expenses", "batch", batch_id)])
        merged = (
            marks_before.unionByName(high_water_marks(batch))
            .groupBy("member_id")
            .agg(F.max("mark").alias("mark"))
        )
        self._write_once("marks", "after", batch_id, merged)
        if not self.is_committed("codes", batch_id):
            self._write_once("codes", "batch", batch_id, code_bitmap(batch, batch_id))
        return written

    def marks(self) -> DataFrame:
        """Latest stored date per member, kept as a table of one row per member.

        The table is rewritten after each appended batch from the previous table and the
        batch alone, so a load never rescans the whole expense store for its marks. When
        the table is missing or behind the latest batch (a load stopped between the two
        writes), the marks are recomputed from the expenses.
        """
        batches = self.commits("expenses")
        if not batches:
            return high_water_marks(self.base_expenses)
        if batches[-1] in self.commits("marks"):
            return self.spark.read.parquet(self.path("marks", "after", batches[-1])).select("member_id", "mark")
        return high_water_marks(self.expenses())

    def write_members(self, members: DataFrame, snapshot_id: str) -> bool:
        """Write a complete members snapshot; returns False when it was committed before."""
        return self._write_once("members", "snapshot", snapshot_id, members.select(*schemas.MEMBER_COLUMNS))

    def write_table(self, kind: str, load_id: str, df: DataFrame) -> DataFrame:
        """Write a table of a load once, committed (landed pages), and read it back."""
        return self.log.write_table_once(kind, "load", load_id, df)

    def write_derived(self, kind: str, load_id: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a table derived from a load's input (decoded pages, rejects, report) and read it back.

        Derived tables are recomputed and rewritten whole when a load is repeated, so they
        need no commit marker: a half-written one is simply replaced.
        """
        path = self.path(kind, "load", load_id)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        # With the schema given, the types of partition columns are not guessed from folder names.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
