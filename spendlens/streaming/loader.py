"""The collection run over a stream of landed pages, applied run by run.

Each micro-batch is landed in the store as a committed table of its own (a re-executed
micro-batch is skipped). Once the stream has caught up, all new runs are applied in one load, whose
result is that of loading them one after another in ascending run id (see
:func:`spendlens.plans.load.load_runs`), so marks move between runs exactly as in a sequential load.

A load's id names its last run and all pages landed for it and the runs before it. When a page lands
after its run was applied, the ids of that run and of the later ones change: the loads that hold them
are withdrawn and their runs are applied anew, with the late page in its place. Page texts are read again
only for the run that got the page: every run's decoded pages are kept under the pages landed for it. The final store
depends neither on landing order nor on how the pages are split into batches. A restart
resumes the stream from its checkpoint and skips every load already committed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import ingest
from spendlens.plans.load import load_runs
from spendlens.plans.store import Store
from spendlens.sources import pages
from spendlens.streaming.source import read_pages_stream


class RunByRunLoader:
    """Applies landed runs of pages to a store.

    ``apply`` loads neighbouring runs, given with the landed batches that hold them; by default the full
    collection run (members and expenses), or only the roster with ``members_only``.
    """

    def __init__(self, store: Store, members_only: bool = False):
        self.store = store
        self.apply: Callable[[dict[int, list[str]], str], None] = self._apply_roster if members_only else self._apply_full

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Write the micro-batch once, then record which runs it holds (a few rows)."""
        ident = f"{batch_id:012d}"
        landed = self.store.write_table("landing", ident, batch)
        self.store.write_table("landed_runs", ident, landed.select("run_id").distinct().withColumn("batch", F.lit(ident)))

    def runs_landed(self) -> dict[int, list[str]]:
        """Run id -> landed batches holding its pages, in order, from the small per-batch run lists."""
        idents = self.store.commits("landed_runs")
        if not idents:
            return {}
        listing = self.store.spark.read.parquet(*[self.store.path("landed_runs", "load", i) for i in idents])
        runs: dict[int, list[str]] = {}
        for row in listing.orderBy("run_id", "batch").collect():
            runs.setdefault(row.run_id, []).append(row.batch)
        return runs

    def run_pages(self, runs: dict[int, list[str]]) -> DataFrame:
        """The landed pages from the first to the last of ``runs``, read only from the batches that hold them."""
        paths = [self.store.path("landing", "load", b) for b in sorted({b for batches in runs.values() for b in batches})]
        return self.store.spark.read.parquet(*paths).filter(F.col("run_id").between(min(runs), max(runs)))

    def apply_landed(self, final: bool = False) -> list[int]:
        """Apply every run that is new or has got late pages, and the runs after it; returns those runs.

        The newest run may still be landing, so it waits unless ``final``.
        """
        landed = self.runs_landed()
        wanted: dict[str, int] = {}
        seen = hashlib.sha1()
        for run in landed:
            seen.update(f"{run}:{','.join(landed[run])};".encode())
            wanted[f"run-{run}-{seen.hexdigest()}"] = run
        for load_id in {*self.store.commits("expenses"), *self.store.commits("members")} - set(wanted):
            self.store.withdraw(load_id)
        # A load covers all runs up to its last one that no load before it covers.
        done = max((wanted[load_id] for load_id in self.store.commits("members")), default=None)
        ready = list(wanted.items()) if final else list(wanted.items())[:-1]
        new = {run: load_id for load_id, run in ready if done is None or run > done}
        if new:
            self.apply({run: landed[run] for run in new}, new[max(new)])
        return list(new)

    def _decoded(self, runs: dict[int, list[str]]) -> DataFrame:
        """The decoded pages of ``runs``; those of a run are written once for the same landed batches."""
        idents = {run: f"run-{run}-{hashlib.sha1(','.join(batches).encode()).hexdigest()}" for run, batches in runs.items()}
        known = set(self.store.commits("decoded"))
        missing = {run: ident for run, ident in idents.items() if ident not in known}
        if missing:
            named = self.store.spark.createDataFrame(list(missing.items()), "run_id long, load string")
            landed = self.run_pages({run: runs[run] for run in missing}).join(F.broadcast(named), "run_id")
            self.store.log.write_tables("decoded", "load", list(missing.values()), pages.pages_with_stops(landed, in_order=True))
        return self.store.spark.read.parquet(*[self.store.path("decoded", "load", ident) for ident in idents.values()])

    def _apply_full(self, runs: dict[int, list[str]], load_id: str) -> None:
        load_runs(self.store, self._decoded(runs), load_id)

    def _apply_roster(self, runs: dict[int, list[str]], load_id: str) -> None:
        roster = pages.roster_records(self.run_pages(runs).filter(F.col("member_id").isNull()))
        updates = ingest.latest_member_records(ingest.normalize_members(roster), keep_order=True)
        # Runs can overlap in time: the record fetched last wins, whichever run brought it.
        seen = self.store.commits("seen_members")
        if seen:
            before = self.store.spark.read.parquet(self.store.path("seen_members", "load", seen[-1]))
            updates = ingest.latest_member_records(updates.unionByName(before), keep_order=True)
        newest = self.store.write_table("seen_members", load_id, updates)
        self.store.write_members(ingest.upsert_members(self.store.members(), newest), load_id)


def run_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    members_only: bool = False,
    max_files_per_trigger: int | None = None,
    flush_at_end: bool = True,
) -> Store:
    """Stream everything landed now (``availableNow``).

    With ``flush_at_end`` the input is complete once the stream has caught up, so the
    newest run is applied too; otherwise it waits until a newer run lands.
    """
    loader = RunByRunLoader(store, members_only=members_only)
    stream = read_pages_stream(spark, source, max_files_per_trigger)
    if members_only:
        stream = stream.filter(F.col("member_id").isNull())
    query = (
        stream.writeStream.foreachBatch(loader.land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    loader.apply_landed(final=flush_at_end)
    return store
