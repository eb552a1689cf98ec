"""Properties that hold on any input: replays, totals, partitioning."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.operators import drilldown, spending
from spendlens.operators.ledger import build_ledger, in_period
from spendlens.plans import analytics, load
from spendlens.sources.tables import read_expenses, read_members, table_path


def test_party_totals_plus_null_party_equal_the_total(spark, odd):
    period = analytics.period(spark, odd)
    total = spending.overview(period).first().total
    parties = spending.party_ranking(period).agg(F.sum("total")).first()[0] or Decimal(0)
    null_party = period.filter(F.col("party").isNull()).agg(F.sum("amount")).first()[0] or Decimal(0)
    assert parties + null_party == total


def test_breakdown_sums_to_category_totals_when_positive(spark, sf001):
    period = analytics.period(spark, sf001).filter(F.col("amount") > 0)
    breakdown = drilldown.category_breakdown(period).groupBy("member_label").agg(F.sum("total").alias("b"))
    totals = drilldown.category_totals(period).groupBy("member_label").agg(F.sum("total").alias("t"))
    bad = breakdown.join(totals, "member_label").filter(F.col("b") != F.col("t"))
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    e = read_expenses(spark, table_path(odd, "expenses"))
    m = read_members(spark, table_path(odd, "members"))
    a = build_ledger(e, m)
    b = build_ledger(e.repartition(13, "doc_id"), m.repartition(3))
    for op in (spending.party_ranking, spending.member_spend_ranking, drilldown.category_breakdown):
        assert sorted(map(tuple, op(a).collect())) == sorted(map(tuple, op(b).collect()))


def test_replay_adds_nothing(spark, sf001):
    store = load.open_store(spark, sf001)
    raw = load._raw(spark, sf001)
    first = sorted(map(tuple, load.collect_and_load(store, raw, "a").collect()))
    second = sorted(map(tuple, load.collect_and_load(store, raw, "b").collect()))
    assert first == second
    assert len(first) == len({r[0] for r in first})  # one row per doc_id


def test_restart_after_partial_load_matches(spark, sf001):
    # A load that committed its expense batch but died before the members snapshot.
    raw = load._raw(spark, sf001)
    whole = load.open_store(spark, sf001)
    expected = sorted(map(tuple, load.collect_and_load(whole, raw, "x").collect()))
    broken = load.open_store(spark, sf001)
    from spendlens.operators import ingest
    from spendlens.sources import pages
    stored = broken.expenses()
    appended = ingest.appended_expenses(ingest.normalize_expenses(pages.expense_records(raw)), stored)
    broken.append_expenses(appended, "x")
    restarted = load.open_store(spark, sf001, broken.root)
    assert sorted(map(tuple, load.collect_and_load(restarted, raw, "x").collect())) == expected
    assert restarted.members().count() == whole.members().count()


def test_period_filter_bounds(spark, sf001):
    led = analytics.ledger(spark, sf001)
    months = [r.month for r in in_period(led, "2023-02", "2023-02").select("month").distinct().collect()]
    assert months in ([], ["2023-02"])


def test_insert_absent_gives_the_same_rows_with_and_without_broadcasts(spark, sf001):
    from spendlens.operators import ingest
    from spendlens.sources import pages

    raw = load._raw(spark, sf001)
    stored = read_expenses(spark, table_path(sf001, "expenses"))
    winners = ingest.first_per_key(ingest.normalize_expenses(pages.expense_records(raw)))
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    results = []
    for threshold in (default, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        results.append(sorted(map(tuple, ingest.insert_absent(winners, stored).collect())))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", default)
    assert results[0] == results[1]

def test_maintained_marks_equal_recomputed_marks(spark, sf001):
    from spendlens.operators import ingest

    store = load.open_store(spark, sf001)
    load.sequential_run_load(store, load._raw(spark, sf001))
    maintained = sorted(map(tuple, store.marks().collect()))
    recomputed = sorted(map(tuple, ingest.high_water_marks(store.expenses()).collect()))
    assert maintained == recomputed
