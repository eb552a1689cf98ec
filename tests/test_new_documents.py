"""The index of stored codes, the document feed, and API reads that break off and resume."""

import json

from pyspark.sql import functions as F

from spendlens.operators import codes
from spendlens.operators.ingest import high_water_marks
from spendlens.plans import collect, load
from spendlens.plans.workspace import new_workspace
from spendlens.sources import http
from spendlens.sources.pages import expense_records
from spendlens.sources.tables import read_expenses, read_raw_pages, table_path
from spendlens.streaming import feed
from spendlens.streaming.source import landed_documents
from tests.fixtures import expenses_df, members_df
from tests.test_streaming import land_runs


def batch_of(spark, name, n):
    """Made-up expenses with codes of their own."""
    code = F.concat(F.lit(name), F.col("id").cast("string"))
    return spark.range(n).select(
        code.alias("doc_id"), F.lit(1).cast("long").alias("member_id"), F.lit("2024-05-01").cast("date").alias("doc_date"),
        F.lit(5).cast("decimal(18,2)").alias("amount"), F.lit("AIR").alias("category"),
    )


def test_a_load_reads_only_batches_that_may_hold_a_code(spark):
    store = load.Store(spark, new_workspace(spark, "codes-test"), members_df(spark), expenses_df(spark))
    for name in ("a", "b", "c"):
        store.append_expenses(batch_of(spark, name, 3_000), name)
    base = store.base_expenses.count()
    wanted = spark.createDataFrame([("b17",), ("b2999",), ("d01",), ("nowhere",)], "doc_id string")
    found = store.expenses_for(wanted)
    assert {path.split("batch=")[1].split("/")[0] for path in found.inputFiles()} == {"b"}
    assert found.count() == base + 3_000
    assert store.expenses_for(wanted.where("doc_id = 'd01'")).count() == base
    assert store.expenses().count() == base + 9_000


def test_bitmaps_miss_no_code_and_rarely_name_a_wrong_batch(spark):
    held = batch_of(spark, "x", 20_000)
    bitmap = codes.code_bitmap(held, "x").unionByName(codes.code_bitmap(batch_of(spark, "y", 10), "y")).cache()
    for part in (0, 19_999):
        one = held.where(F.col("doc_id") == f"x{part}")
        assert [row.batch for row in codes.batches_holding(one, bitmap).collect()] == ["x"]
    wrong = sum(codes.batches_holding(batch_of(spark, f"z{i}-", 100), bitmap).count() for i in range(5))
    assert wrong <= 1
    assert codes.batches_holding(held.limit(0), bitmap).count() == 0


def test_each_new_document_is_issued_once_across_restarts(spark, sf001):
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages")).cache()
    stored = read_expenses(spark, table_path(sf001, "expenses"))
    work = new_workspace(spark, "feed-test")
    runs = sorted(row.run_id for row in raw.select("run_id").distinct().collect())
    issued = []
    for i, run in enumerate(runs):
        land_runs(spark, raw, f"{work}/landing", [run])
        if i == 1:  # a page that landed before comes again, under another run
            raw.where(F.col("run_id") == runs[0]).coalesce(1).write.parquet(f"{work}/landing/run=again")
        issued.append(feed.run_document_feed(spark, f"{work}/landing/*", stored, f"{work}/out", f"{work}/checkpoint", 1).collect())
    assert all(set(before) <= set(after) for before, after in zip(issued, issued[1:]))
    assert 0 < len(issued[0]) < len(issued[-1])
    landed = landed_documents(raw)
    expected = {row.doc_id for row in landed.join(stored, "doc_id", "left_anti").select("doc_id").distinct().collect()}
    assert sorted(row.doc_id for row in issued[-1]) == sorted(expected)
    records = {tuple(row) for row in landed.select("doc_id", "member_id", "doc_date", "amount", "category").collect()}
    marks = {row.member_id: row.mark for row in high_water_marks(stored).collect()}
    for row in issued[-1]:
        assert tuple(row)[:5] in records
        assert row.late == (row.member_id in marks and row.doc_date <= marks[row.member_id])


PAGES = {1: 3, 2: 1, 3: 0, 4: 5}
FAST = http.FetchOptions(pause_seconds=0.0, retries=1, backoff_seconds=0.0)


def api(fail_page, least_page):
    """Made-up API: member m has PAGES[m] pages. ``fail_page`` answers 503; pages before ``least_page`` must not be asked for."""

    def answer(url, params, timeout):
        member, page = int(url.split("/")[-2]), params["pagina"]
        if page == fail_page:
            return 503, ""
        if page < least_page:
            return 200, json.dumps({"dados": [{"codDocumento": "asked again", "dataDocumento": "2024-06-01"}]})
        records = [{"codDocumento": f"{member}-{page}", "dataDocumento": "2024-06-01"}] if page <= PAGES[member] else []
        return 200, json.dumps({"dados": records})

    return lambda options: answer


def test_a_broken_read_resumes_at_the_page_where_it_ended(spark):
    store = load.Store(spark, new_workspace(spark, "resume-test"), members_df(spark), expenses_df(spark))
    members = spark.createDataFrame([(m,) for m in PAGES], "member_id long")
    first = collect.fetch_expenses(store, 9, members, 2, FAST, api(fail_page=3, least_page=1))
    progress = {row.member_id: (row.next_page, row.finished) for row in collect.read_progress(first).collect()}
    assert progress == {1: (3, False), 2: (2, True), 3: (1, True), 4: (3, False)}
    second = collect.resume_expenses(store, 9, 2, FAST, api(fail_page=5, least_page=3))
    third = collect.resume_expenses(store, 9, 2, FAST, api(fail_page=None, least_page=5))
    asked = {(row.member_id, row.page) for row in third.collect()}
    assert asked == {(4, 5), (4, 6)}
    codes_read = [row.doc_code for row in expense_records(first.unionByName(second).unionByName(third)).collect()]
    assert sorted(codes_read) == sorted(f"{m}-{page}" for m, n in PAGES.items() for page in range(1, n + 1))
    assert collect.resume_expenses(store, 9, 2, FAST, api(None, 99)).count() == 0
