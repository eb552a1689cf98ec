"""The streaming loaders end with the batch results, also across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators.ledger import build_ledger
from spendlens.plans import ingestion, load, streams
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import read_expenses, read_members, read_raw_pages, table_path
from spendlens.streaming import alerts, loader, page_status


def land_runs(spark, raw, folder, runs):
    """Land the pages of some runs as files of a landing folder (a copy made for the test)."""
    for run in runs:
        raw.filter(F.col("run_id") == run).coalesce(1).write.mode("overwrite").parquet(f"{folder}/run={run}")


def test_stream_load_with_restart_equals_sequential_load(spark, sf001):
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages")).cache()
    work = new_workspace(spark, "stream-test")
    landing = f"{work}/landing"
    store = load.open_store(spark, sf001, f"{work}/store")
    runs = sorted(r.run_id for r in raw.select("run_id").distinct().collect())
    land_runs(spark, raw.drop("run"), landing, runs[:1])
    # First start sees run 1 only; the stream is then stopped and restarted after more runs land.
    loader.run_stream(spark, f"{landing}/*", store, f"{work}/checkpoint", flush_at_end=False)
    land_runs(spark, raw, landing, runs[1:])
    restarted = load.open_store(spark, sf001, f"{work}/store")
    loader.run_stream(spark, f"{landing}/*", restarted, f"{work}/checkpoint")
    got = sorted(map(tuple, restarted.expenses().collect()))
    expected = sorted(map(tuple, load.sequential_run_load_job(spark, sf001).collect()))
    assert got == expected


def test_roster_stream_equals_batch_refresh(spark, sf001):
    work = new_workspace(spark, "roster-stream-test")
    store = load.open_store(spark, sf001, f"{work}/store")
    loader.run_stream(spark, table_path(sf001, "raw_pages"), store, f"{work}/checkpoint", members_only=True)
    got = sorted(map(tuple, store.members().collect()), key=str)
    expected = sorted(map(tuple, ingestion.roster_refresh(spark, sf001).collect()), key=str)
    assert got == expected


def test_page_status_stream_equals_batch_counts(spark, odd):
    work = new_workspace(spark, "status-test")
    got = page_status.run_page_status_stream(spark, table_path(odd, "raw_pages"), f"{work}/out", f"{work}/ck")
    expected = page_status.page_status_counts(read_raw_pages(spark, table_path(odd, "raw_pages")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_late_pages_and_any_landing_order_give_the_sequential_store(spark, sf001):
    """Pages of early runs land after later runs were applied, in several passes."""
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages")).cache()
    work = new_workspace(spark, "late-test")
    part = F.pmod(F.xxhash64("run_id", "member_id", "page"), F.lit(3))
    for turn in range(3):
        # The first passes hold pages of all runs, so later passes bring late pages to each of them.
        raw.filter(part == turn).coalesce(1).write.parquet(f"{work}/landing/{turn}")
        store = load.open_store(spark, sf001, f"{work}/store")
        loader.run_stream(spark, f"{work}/landing/*", store, f"{work}/checkpoint", flush_at_end=turn != 1)
    expected_store = load.open_store(spark, sf001)
    load.sequential_run_load(expected_store, raw)
    for table in ("expenses", "members"):
        got, expected = (sorted(map(tuple, getattr(s, table)().collect()), key=str) for s in (store, expected_store))
        assert got == expected
    assert loader.RunByRunLoader(load.open_store(spark, sf001, f"{work}/store")).apply_landed(final=True) == []


def test_a_late_page_is_the_only_reason_to_decode_a_run_again(spark, sf001):
    """The pages are made up for the test. The late one takes a code that a later run had brought first."""
    work = new_workspace(spark, "decode-test")
    at = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
    body = '{"dados": [{"codDocumento": "made-up-%s", "dataDocumento": "2999-01-0%d", "valorDocumento": %d}]}'
    passes = [[(run, 1, 1, 200, body % (run, run, run), None, at) for run in (1, 2, 3)], [(1, 2, 1, 200, body % (3, 1, 9), None, at)]]
    for turn, rows in enumerate(passes):
        spark.createDataFrame(rows, schemas.RAW_PAGES).coalesce(1).write.parquet(f"{work}/landing/{turn}")
        store = load.open_store(spark, sf001, f"{work}/store")
        loader.run_stream(spark, f"{work}/landing/*", store, f"{work}/checkpoint")
    got = {row.doc_id: (row.member_id, int(row.amount)) for row in store.expenses().where("doc_id like 'made-up-%'").collect()}
    assert got == {"made-up-1": (1, 1), "made-up-2": (1, 2), "made-up-3": (2, 9)}
    assert sorted(ident.split("-")[1] for ident in store.commits("decoded")) == ["1", "1", "2", "3"]


def test_alerts_survive_restarts_and_repeated_pages(spark, sf001):
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages"))
    work = new_workspace(spark, "alert-test")
    stored = read_expenses(spark, table_path(sf001, "expenses"))
    ledger = build_ledger(stored, read_members(spark, table_path(sf001, "members")))
    for turn in range(2):
        raw.coalesce(1).write.parquet(f"{work}/landing/{turn}")
        got = alerts.run_outlier_alerts(spark, f"{work}/landing/*", ledger, stored, f"{work}/out", f"{work}/checkpoint")
        expected = streams.outlier_alert_stream(spark, sf001)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
