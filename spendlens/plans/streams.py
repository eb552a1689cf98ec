"""Streaming jobs over a directory of tables, writing under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.ledger import build_ledger
from spendlens.plans.load import open_store
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import read_expenses, read_members, table_path
from spendlens.streaming import alerts, feed, loader, page_status, top_spenders


def collect_and_load_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The collection run over ``raw_pages`` read as a stream; returns the expense store."""
    store = open_store(spark, tables_dir, root)
    loader.run_stream(spark, table_path(tables_dir, "raw_pages"), store, f"{store.root}/_stream")
    return store.expenses()


def roster_refresh_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Members kept current from roster pages read as a stream; returns the final members."""
    store = open_store(spark, tables_dir, root)
    loader.run_stream(spark, table_path(tables_dir, "raw_pages"), store, f"{store.root}/_stream", members_only=True)
    return store.members()


def page_status_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed pages counted by run, kind and status as a stream; returns the final counts."""
    root = root or new_workspace(spark, "page-status")
    return page_status.run_page_status_stream(
        spark, table_path(tables_dir, "raw_pages"), f"{root}/out", f"{root}/_stream"
    )


def outlier_alert_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """New documents above ten times the ledger's mean amount, found while pages land; returns all alerts."""
    root = root or new_workspace(spark, "alerts")
    expenses = read_expenses(spark, table_path(tables_dir, "expenses"))
    ledger = build_ledger(expenses, read_members(spark, table_path(tables_dir, "members")))
    source = table_path(tables_dir, "raw_pages")
    return alerts.run_outlier_alerts(spark, source, ledger, expenses, f"{root}/out", f"{root}/_stream")


def new_document_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every document that lands and is not stored, issued once while pages land; returns all issued."""
    root = root or new_workspace(spark, "feed")
    expenses = read_expenses(spark, table_path(tables_dir, "expenses"))
    return feed.run_document_feed(spark, table_path(tables_dir, "raw_pages"), expenses, f"{root}/out", f"{root}/_stream")


def live_top_spenders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The biggest spenders of the expenses read as a stream, with bounds of what they spent."""
    root = root or new_workspace(spark, "top-spenders")
    return top_spenders.run_top_spenders(spark, table_path(tables_dir, "expenses"), f"{root}/out", f"{root}/_stream")
