"""Loader jobs over a directory of tables: decoding, normalising and checking one load.

Each job takes ``(spark, tables_dir)`` and reads the landed pages (``raw_pages``) and,
where needed, the stored ``members`` and ``expenses``. They compute what a load would
do without writing anything; :mod:`spendlens.plans.load` performs the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import claims, ingest, loadstats, suppliers
from spendlens.sources import pages
from spendlens.sources.tables import read_expenses, read_members, read_raw_pages, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_pages(spark, table_path(tables_dir, "raw_pages"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_expenses(spark, table_path(tables_dir, "expenses"))


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_members(spark, table_path(tables_dir, "members"))


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_expenses(pages.expense_records(_raw(spark, tables_dir)))


def _roster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_members(pages.roster_records(_raw(spark, tables_dir)))


def decode_expense_pages(spark, tables_dir):
    """Records of the kept expense pages, one row per record."""
    return pages.expense_records(_raw(spark, tables_dir))


def decode_roster_pages(spark, tables_dir):
    """Records of the kept roster pages, with presence flags for optional keys."""
    return pages.roster_records(_raw(spark, tables_dir))


def normalize_members(spark, tables_dir):
    """Member rows from roster records, with defaults for absent party and state."""
    return _roster_members(spark, tables_dir)


def normalize_expenses(spark, tables_dir):
    """Typed expense rows; undated records dropped, unloadable ones excluded."""
    return _normalized(spark, tables_dir)


def rejected_records(spark, tables_dir):
    """Every record that cannot be loaded, with its reason (computed, not written)."""
    raw = _raw(spark, tables_dir)
    return loadstats.rejected_records(
        pages.roster_records(raw, keep_record=True), pages.expense_records(raw, keep_record=True)
    )


def high_water_marks(spark, tables_dir):
    """Latest stored document date per member."""
    return ingest.high_water_marks(_stored(spark, tables_dir))


def incremental_filter(spark, tables_dir, lookback_days=0):
    """Incoming rows dated after their member's mark (all rows without a mark)."""
    return ingest.incremental_filter(
        _normalized(spark, tables_dir), ingest.high_water_marks(_stored(spark, tables_dir)), lookback_days
    )


def appended_expenses(spark, tables_dir):
    """The rows one load appends: mark filter, first-wins, insert-if-absent."""
    return ingest.appended_expenses(_normalized(spark, tables_dir), _stored(spark, tables_dir))


def appended_without_marks(spark, tables_dir):
    """What insert-if-absent alone would append, with no date mark."""
    return ingest.appended_without_marks(_normalized(spark, tables_dir), _stored(spark, tables_dir))


def late_documents(spark, tables_dir):
    """Codes never stored because they arrived dated on or before the mark."""
    return ingest.late_documents(_normalized(spark, tables_dir), _stored(spark, tables_dir))


def load_report(spark, tables_dir):
    """Per fetch sequence: pages, records and why reading stopped."""
    return loadstats.load_report(_raw(spark, tables_dir))


def run_summary(spark, tables_dir):
    """One monitoring line per collection run."""
    return loadstats.run_summary(_raw(spark, tables_dir))


def duplicate_landed_pages(spark, tables_dir):
    """Pages landed more than once, with their distinct versions."""
    return loadstats.duplicate_landed_pages(_raw(spark, tables_dir))


def doc_id_conflicts(spark, tables_dir):
    """Document codes seen with more than one version."""
    return loadstats.doc_id_conflicts(_normalized(spark, tables_dir), _stored(spark, tables_dir))


def member_changes(spark, tables_dir):
    """Members a roster refresh adds or changes."""
    return loadstats.member_changes(_roster_members(spark, tables_dir), _members(spark, tables_dir))


def roster_refresh(spark, tables_dir):
    """Stored members refreshed from the roster pages (computed, not written)."""
    return ingest.roster_refresh(_roster_members(spark, tables_dir), _members(spark, tables_dir))


def load_freshness(spark, tables_dir):
    """Per member, how far the stored history lags the newest document seen."""
    return loadstats.load_freshness(_normalized(spark, tables_dir), _stored(spark, tables_dir))


def fetch_plan(spark, tables_dir):
    """The members each run must fetch, in roster order."""
    return loadstats.fetch_plan(pages.roster_records(_raw(spark, tables_dir)))


def members_to_refetch(spark, tables_dir):
    """Planned members never fetched or stopped early, with the page to resume from."""
    raw = _raw(spark, tables_dir)
    return loadstats.members_to_refetch(loadstats.planned_members(pages.roster_records(raw)), loadstats.load_report(raw))


def load_member_summary(spark, tables_dir):
    """Per member, what became of each incoming expense record."""
    return loadstats.load_member_summary(pages.expense_records(_raw(spark, tables_dir)), _stored(spark, tables_dir))


def member_party_history(spark, tables_dir):
    """Every (member, party) the roster pages showed, with runs and times."""
    return loadstats.member_party_history(pages.roster_records(_raw(spark, tables_dir)))


def amended_documents(spark, tables_dir):
    """Document codes that arrive in more than one version, with the runs of each version."""
    return loadstats.amended_documents(_normalized(spark, tables_dir))


def supplier_payments(spark, tables_dir):
    """Spend per supplier on the landed pages, with the member who spent most there."""
    records = pages.expense_records(_raw(spark, tables_dir), keep_record=True).withColumn("supplier", pages.supplier_name())
    return claims.supplier_payments(ingest.normalize_expenses(records, keep=["fetched_at", "supplier"]))


def supplier_name_matches(spark, tables_dir, min_similarity=0.7):
    """Pairs of suppliers that are probably one firm, with what each received."""
    return suppliers.supplier_name_matches(supplier_payments(spark, tables_dir), min_similarity)


def double_counted_claims(spark, tables_dir):
    """Claims that stored and newly landed documents hold under several codes."""
    return claims.double_counted_claims(_stored(spark, tables_dir), appended_without_marks(spark, tables_dir))


def document_versions(spark, tables_dir):
    """Stored expenses with the newest landed version of each document (computed, not written)."""
    versions = ingest.normalize_expenses(pages.expense_records(_raw(spark, tables_dir)), keep=["fetched_at"])
    return claims.refreshed_documents(_stored(spark, tables_dir), versions)
