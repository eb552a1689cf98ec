"""The collection run as a batch job: landed pages in, refreshed store out.

One load:

1. decodes the landed pages once (dedup, terminal-page stop rule, JSON parse) and
   writes them to the store, so every later step reads the decoded copy (which also cuts
   the lineage: a lost executor recomputes from that copy, not from the JSON);
2. writes the rejected records and the load report;
3. reads the high-water marks from the expenses stored *before* the load, writes the
   first-wins candidates dated after them, and appends those whose code is not stored
   as one batch, reading only the stored batches that may hold one of the codes;
4. upserts the members from the roster and writes a new complete snapshot.

Every write is committed under the load id, so replaying a finished load or restarting
a failed one ends with the same store as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators import ingest, loadstats
from spendlens.operators.ledger import build_ledger
from spendlens.plans import ingestion
from spendlens.plans import tables as out
from spendlens.plans.store import Store
from spendlens.plans.workspace import new_workspace
from spendlens.sources import pages
from spendlens.sources.tables import read_expenses, read_members, read_raw_pages, table_path


#: Columns that tell landed pages apart without their texts.
PAGE_IDENTITY = ("run_id", "member_id", "page", "status", "fetched_at")


def _pages_digest() -> Column:
    """Aggregate that depends on every landed page and not on their order. It reads no page text."""
    total = F.sum(F.xxhash64(*PAGE_IDENTITY).cast("decimal(20,0)"))
    return F.concat_ws("-", F.count("*"), F.sha1(F.coalesce(total, F.lit(0)).cast("string")))


def load_id_for(raw_pages: DataFrame) -> str:
    """A load id that stands for the landed pages themselves.

    The same pages give the same id, so a replay adds nothing; pages that land later
    for a run already loaded give a new id, so they are loaded too.
    """
    return f"pages-{raw_pages.agg(_pages_digest()).first()[0]}"


def collect_and_load(store: Store, raw_pages: DataFrame, load_id: str, lookback_days: int | None = 0) -> DataFrame:
    """Load landed pages into the store and return the expense store after the load.

    ``lookback_days`` lets documents through that are dated up to so many days before their
    member's mark, because they were published late; ``None`` drops the date test.
    """
    return load_decoded(store, store.write_derived("pages", load_id, pages.pages_with_stops(raw_pages)), load_id, lookback_days)


def _checked_records(store: Store, decoded: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Roster and expense records of decoded pages, once the load's rejects and report are written."""
    records = pages.records_of(decoded)
    roster = pages.roster_fields(records, keep_record=True)
    expenses_in = pages.expense_fields(records, keep_record=True)
    store.write_derived("rejects", load_id, loadstats.rejected_records(roster, expenses_in))
    store.write_derived("reports", load_id, loadstats.report_from_pages(decoded))
    return roster, expenses_in


def load_decoded(store: Store, decoded: DataFrame, load_id: str, lookback_days: int | None = 0) -> DataFrame:
    """:func:`collect_and_load` for pages that were decoded (:func:`pages_with_stops`) and written before."""
    members_before = store.members()
    marks = store.marks()
    roster, expenses_in = _checked_records(store, decoded, load_id)

    # First-wins candidates are written once: both joins of the store lookup read this copy.
    kept = ingest.incremental_filter(ingest.normalize_expenses(expenses_in), marks, lookback_days)
    candidates = store.write_derived("candidates", load_id, ingest.first_per_key(kept, "doc_id", ingest.RECORD_ORDER))
    appended = ingest.insert_absent(candidates, store.expenses_for(candidates), "doc_id").select(*schemas.EXPENSE_COLUMNS)
    store.append_expenses(appended, load_id)

    refreshed = ingest.roster_refresh(ingest.normalize_members(roster), members_before)
    store.write_members(refreshed, load_id)
    return store.expenses()


def _appended_by_run(store: Store, rows: DataFrame, load_id: str) -> DataFrame:
    """The rows of ``rows`` (new codes, dated after the stored marks) that loading their runs in turn appends.

    What a run appends depends on the marks that earlier runs left, and these on what they appended. The marks are first
    taken as if every row had been appended, then from the rows appended under these marks, until they stay the same. Each
    round settles at least one more run for good, so the end is what loading run after run gives. A further round is only
    needed where a member's latest document was not appended, as another row had its code first.
    """
    appended, before, turn = rows, None, 0
    while True:
        limits = store.write_derived("limits", f"{load_id}-{turn}", ingest.run_limits(rows, appended))
        state = limits.agg(F.count("*"), F.sum(F.xxhash64("run_id", "member_id", "limit").cast("decimal(38,0)"))).first()
        if state == before:
            return appended
        appended = store.write_derived("appended", f"{load_id}-{turn}", ingest.appended_within(rows, limits))
        before, turn = state, turn + 1


def load_runs(store: Store, decoded: DataFrame, load_id: str) -> DataFrame:
    """Load the decoded pages of any number of runs as if each run were loaded after the one before it.

    All runs are worked on together, so the number of Spark jobs does not grow with theirs. Every run's new expenses get a
    folder of their own in the batch, and what each run changes in the members is written by run.
    """
    members_before = store.members()
    marks = store.marks()
    roster, expenses_in = _checked_records(store, decoded, load_id)

    kept = ingest.incremental_filter(ingest.normalize_expenses(expenses_in), marks).drop("mark")
    candidates = store.write_derived("candidates", load_id, kept)
    new = store.write_derived("new", load_id, ingest.insert_absent(candidates, store.expenses_for(candidates)))
    appended = _appended_by_run(store, new, load_id)
    store.append_expenses(appended.repartitionByRange("run_id", "doc_id"), load_id, ["run_id"])

    by_run = ingest.last_per_key(ingest.normalize_members(roster), ["run_id", "member_id"], ingest.ROSTER_ORDER)
    updates = store.write_derived("member_updates", load_id, by_run)
    store.write_members(ingest.upsert_members(members_before, ingest.last_per_key(updates, "member_id", ["run_id"])), load_id)
    return store.expenses()


def sequential_run_load(store: Store, raw_pages: DataFrame) -> DataFrame:
    """Apply the landed runs one by one in ascending run id; marks move between runs."""
    load_id = f"runs-{load_id_for(raw_pages)}"
    return load_runs(store, store.write_derived("pages", load_id, pages.pages_with_stops(raw_pages)), load_id)


def open_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> Store:
    """A store over the stored tables of ``tables_dir``, writing under ``root``."""
    root = root or new_workspace(spark, "store")
    return Store(
        spark,
        root,
        read_members(spark, table_path(tables_dir, "members")),
        read_expenses(spark, table_path(tables_dir, "expenses")),
    )


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_pages(spark, table_path(tables_dir, "raw_pages"))


def collect_and_load_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One load of every landed page into a store over the given tables."""
    raw = _raw(spark, tables_dir)
    return collect_and_load(open_store(spark, tables_dir, root), raw, load_id_for(raw))


def load_with_lookback(
    spark: SparkSession, tables_dir: str, root: str | None = None, lookback_days: int | None = 90
) -> DataFrame:
    """The expense store after a load that also takes documents published late.

    ``late`` marks the appended rows dated on or before their member's mark.
    """
    raw = _raw(spark, tables_dir)
    store = open_store(spark, tables_dir, root)
    before = store.expenses()
    marks = store.marks()
    after = collect_and_load(store, raw, f"{load_id_for(raw)}-back-{lookback_days}", lookback_days)
    known = before.select("doc_id", F.lit(True).alias("known"))
    late = F.col("known").isNull() & (F.col("doc_date") <= F.col("mark"))
    return (
        after.join(known, "doc_id", "left")
        .join(marks, "member_id", "left")
        .select(*schemas.EXPENSE_COLUMNS, F.coalesce(late, F.lit(False)).alias("late"))
    )


def sequential_run_load_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return sequential_run_load(open_store(spark, tables_dir, root), _raw(spark, tables_dir))


def roster_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the members from the landed roster pages and write the new snapshot.

    Roster records without an id or a name are written to the rejects beside it.
    """
    store = open_store(spark, tables_dir, root)
    raw = _raw(spark, tables_dir).filter(F.col("member_id").isNull())
    decoded = store.write_derived("pages", "roster", pages.pages_with_stops(raw))
    roster = pages.roster_fields(pages.records_of(decoded), keep_record=True)
    store.write_derived("rejects", "roster", loadstats.roster_rejects(roster))
    store.write_members(ingest.roster_refresh(ingest.normalize_members(roster), store.members()), "roster")
    return store.members()


def rejected_records_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every landed record that cannot be loaded, with its reason, beside the store."""
    store = open_store(spark, tables_dir, root)
    raw = _raw(spark, tables_dir)
    decoded = store.write_derived("pages", "all", pages.pages_with_stops(raw))
    records = pages.records_of(decoded)
    rejects = loadstats.rejected_records(
        pages.roster_fields(records, keep_record=True), pages.expense_fields(records, keep_record=True)
    )
    return store.write_derived("rejects", "all", rejects)


def ledger_after_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed pages, then rebuild and write the ledger from the refreshed store."""
    store = open_store(spark, tables_dir, root)
    raw = _raw(spark, tables_dir)
    collect_and_load(store, raw, load_id_for(raw))
    path = f"{store.root}/ledger"
    out.write_ledger(build_ledger(store.expenses(), store.members()), path)
    return out.read_ledger(spark, path)


def refresh_stored_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the stored expenses, brought up to the newest landed version of each document, as a new snapshot.

    ``path`` is a folder that does not exist yet; the default is a new one.
    """
    path = path or new_workspace(spark, "refreshed-expenses")
    ingestion.document_versions(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)
