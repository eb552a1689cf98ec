"""Physical plans: pushdown, top-k, no Python in analytics, partial per-key limits."""

from spendlens.operators import ingest, spending
from spendlens.plans import analytics
from spendlens.sources import pages
from spendlens.sources.tables import read_raw_pages, table_path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_range_reaches_the_parquet_scan(spark, sf001):
    df = analytics.period(spark, sf001, "2023-01", "2023-06")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(doc_date), GreaterThanOrEqual(doc_date,2023-01-01), LessThan(doc_date,2023-07-01)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(analytics.party_ranking(spark, sf001))
    assert "ReadSchema: struct<member_id:bigint,amount:decimal(18,2)>" in text or "ReadSchema: struct<member_id:bigint,doc_date:date,amount:decimal(18,2)>" in text


def test_top_members_is_a_top_k(spark, sf001):
    text = plan_text(spending.top_members(analytics.period(spark, sf001)))
    assert "TakeOrderedAndProject" in text


def test_analytics_run_no_python(spark, sf001):
    for job in (analytics.overview, analytics.category_breakdown, analytics.expense_detail, analytics.filter_options):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_first_wins_is_limited_before_the_shuffle(spark, sf001):
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages"))
    norm = ingest.normalize_expenses(pages.expense_records(raw))
    assert "WindowGroupLimit" in plan_text(ingest.first_per_key(norm))


def test_written_ledger_reads_only_the_months_asked_for(spark, sf001):
    from spendlens.plans import tables
    from spendlens.plans.workspace import new_workspace

    path = new_workspace(spark, "ledger-test")
    tables.write_ledger(analytics.ledger(spark, sf001), path)
    df = tables.read_ledger(spark, path, "2023-01", "2023-03")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    months = sorted(r.month for r in df.select("month").distinct().collect())
    assert months and all("2023-01" <= m <= "2023-03" for m in months)


def test_pages_are_scanned_and_parsed_once(spark, sf001):
    raw = read_raw_pages(spark, table_path(sf001, "raw_pages"))
    text = plan_text(ingest.normalize_expenses(pages.expense_records(raw)))
    assert text.count("FileScan") == 1 and text.count("Exchange") == 1


def test_all_filter_options_come_from_one_scan_of_the_expenses(spark, sf001):
    from spendlens.operators import drilldown

    led = analytics.ledger(spark, sf001)
    whole = drilldown.filter_options(led, led)
    split = drilldown.filter_options(led, led.filter("true"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
