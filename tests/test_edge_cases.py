"""Edge cases of the loading and dashboard rules.

Every page, record and amount below is made up for the tests; some are malformed on purpose.
"""

import json
from decimal import Decimal

import pytest

from spendlens.operators import drilldown, ingest, loadstats, spending
from spendlens.operators.ledger import build_ledger, in_parties, in_period, select_members
from spendlens.sources import pages
from tests.fixtures import D, day, expenses_df, members_df, raw_pages_df


def test_new_page_after_a_fully_stored_page_loads(spark):
    # Page 1 holds 100 documents already stored; page 2 holds new ones. Both are read.
    stored_rows = [(f"s{i:03d}", 1, day("2024-01-01"), D("1.00"), "X") for i in range(100)]
    page1 = json.dumps({"dados": [{"dataDocumento": "2024-01-01", "codDocumento": f"s{i:03d}", "valorDocumento": 1}
                                  for i in range(100)]})
    page2 = json.dumps({"dados": [{"dataDocumento": "2024-02-01", "codDocumento": "new1", "valorDocumento": 5}]})
    raw = raw_pages_df(spark, [(1, 1, 1, 200, page1), (1, 1, 2, 200, page2), (1, 1, 3, 200, '{"dados":[]}')])
    appended = ingest.appended_expenses(ingest.normalize_expenses(pages.expense_records(raw)), expenses_df(spark, stored_rows))
    assert [r.doc_id for r in appended.collect()] == ["new1"]


def test_malformed_dates_and_missing_ids_are_set_aside(spark):
    recs = [{"dataDocumento": d, "codDocumento": f"c{i}", "valorDocumento": 1}
            for i, d in enumerate(["31/12/2024", "2024-02-30T00:00:00", "2024-13-01", "2024-05-06 10:30:00", ""])]
    roster = '{"dados":[{"nome":"No Id"},{"id":2},{"id":3,"nome":"Ok"}]}'
    raw = raw_pages_df(spark, [(1, None, 1, 200, roster), (1, 7, 1, 200, json.dumps({"dados": recs}))])
    rejects = sorted((r.source, r.pos, r.reason) for r in loadstats.rejected_records(
        pages.roster_records(raw, keep_record=True), pages.expense_records(raw, keep_record=True)).collect())
    assert rejects == [("expense", 0, "bad_date"), ("expense", 1, "bad_date"), ("expense", 2, "bad_date"),
                       ("roster", 0, "no_key"), ("roster", 1, "no_name")]
    ok = ingest.normalize_expenses(pages.expense_records(raw)).collect()
    assert [(r.doc_id, r.doc_date) for r in ok] == [("c3", day("2024-05-06"))]


def test_amount_on_the_threshold_is_not_an_outlier(spark):
    # Nine zero amounts and one of 10.00: the mean is 1.00, the threshold 10.00, and the
    # amount equal to it is not an outlier.
    rows = [(f"x{i}", 1, day("2024-01-01"), D("0.00"), "A") for i in range(9)] + [("big", 1, day("2024-01-02"), D("10.00"), "A")]
    led = build_ledger(expenses_df(spark, rows), members_df(spark, [(1, "Ana", "PA", "SP")]))
    assert drilldown.outlier_summary(led, led).first().n_outliers == 0
    assert drilldown.outlier_documents(led, led).count() == 0


def test_negative_total_and_a_real_outros_category(spark):
    rows = [
        ("a", 1, day("2024-01-01"), D("-100.00"), "REFUND"),
        ("b", 1, day("2024-01-02"), D("-1.00"), "SMALL"),
        ("c", 1, day("2024-01-03"), D("1.00"), "Outros"),
        ("d", 1, day("2024-01-04"), D("0.50"), "TINY"),
    ]
    led = build_ledger(expenses_df(spark, rows), members_df(spark, [(1, "Ana", "PA", "SP")]))
    got = {(r.category, r.is_other): r.total for r in drilldown.category_breakdown(led).collect()}
    # t = -99.50; 0.02t = -1.99: only REFUND (v <= -1.99) is major; the tail sums to 0.50 > 0.
    assert got == {("REFUND", False): Decimal("-100.00"), ("Outros", True): Decimal("0.50")}
    rows.append(("e", 1, day("2024-01-05"), D("500.00"), "Outros"))
    led = build_ledger(expenses_df(spark, rows), members_df(spark, [(1, "Ana", "PA", "SP")]))
    got = {(r.category, r.is_other): r.total for r in drilldown.category_breakdown(led).collect()}
    assert got[("Outros", False)] == Decimal("501.00")


def test_tie_for_third_place_is_broken_by_name(spark):
    members = [(i, n, "P", "S") for i, n in enumerate(["Zé", "Bia", "Caio", "Ada"], start=1)]
    rows = [(f"d{i}", i, day("2024-01-01"), D(a), "X") for i, a in [(1, "50"), (2, "40"), (3, "10"), (4, "10")]]
    led = build_ledger(expenses_df(spark, rows), members_df(spark, members))
    top = [(r.position, r.name) for r in spending.top_members(led).collect()]
    assert top == [(1, "Zé"), (2, "Bia"), (3, "Ada")]


def test_scopes(spark):
    led = build_ledger(expenses_df(spark), members_df(spark))
    assert in_period(led, "2024-03", "2024-01").count() == 0
    assert in_period(led, "2023-01", "2023-02").count() == 0
    assert in_parties(led, []).count() == 0
    assert select_members(led, []).count() == 0
    with pytest.raises(ValueError):
        select_members(led, [f"m{i}" for i in range(6)])
    assert select_members(led, [f"m{i}" for i in range(6)], max_selected=None).count() == 0
    with pytest.raises(ValueError):
        in_period(led, "2024-13", None)


def test_empty_period_overview_is_zero(spark):
    led = build_ledger(expenses_df(spark), members_df(spark))
    row = spending.overview(in_period(led, "2030-01", "2030-12")).first()
    assert (row.total, row.n_members, row.mean_per_member) == (Decimal("0.00"), 0, 0.0)
    assert drilldown.outlier_summary(in_period(led, "2030-01", None), in_period(led, "2030-01", None)).first().has_outliers is False


def test_duplicate_pages_keep_latest_copy(spark):
    old = '{"dados":[{"dataDocumento":"2024-01-01","codDocumento":"k1","valorDocumento":1}]}'
    new = '{"dados":[{"dataDocumento":"2024-01-01","codDocumento":"k1","valorDocumento":2}]}'
    landed = raw_pages_df(spark, [(1, 1, 1, 200, old), (1, 1, 1, 200, new)])
    raw = landed.unionByName(landed.filter("page = 1 AND body LIKE '%2}]}'"))  # an identical second copy
    recs = pages.expense_records(raw).collect()
    assert [(r.doc_code, r.amount) for r in recs] == [("k1", Decimal("2.00"))]
    dup = loadstats.duplicate_landed_pages(raw).first()
    assert (dup.copies, dup.versions) == (3, 2)


def test_terminal_page_kinds(spark):
    bodies = [None, "  \n\t", '{"dados":[{"a":1}', '{"dados":null}', '{"dados":{"a":1}}', "[1,2]", '{"x":1}']
    reasons = []
    for i, body in enumerate(bodies):
        raw = raw_pages_df(spark, [(1, 1, 1, 200, body)])
        reasons.append(loadstats.load_report(raw).first().stop_reason)
    assert reasons == ["blank", "blank", "invalid_json", "no_records", "no_records", "no_records", "no_records"]
    raw = raw_pages_df(spark, [(1, 1, 1, 503, None)])
    assert loadstats.load_report(raw).first().stop_reason == "http_503"


def test_code_as_number_keeps_digits_and_amount_rounds_half_up(spark):
    body = '{"dados":[{"dataDocumento":"2024-01-01","codDocumento":123,"valorDocumento":10.555},' \
           '{"dataDocumento":"2024-01-01","codDocumento":"000123","valorDocumento":-0.005}]}'
    recs = pages.expense_records(raw_pages_df(spark, [(1, 1, 1, 200, body)])).collect()
    assert [(r.doc_code, r.amount) for r in recs] == [("123", Decimal("10.56")), ("000123", Decimal("-0.01"))]


def test_late_documents_and_lookback(spark):
    stored = expenses_df(spark, [("s1", 1, day("2024-03-10"), D("1.00"), "X")])
    body = json.dumps({"dados": [
        {"dataDocumento": "2024-03-01", "codDocumento": "late", "valorDocumento": 1},
        {"dataDocumento": "2024-03-11", "codDocumento": "new", "valorDocumento": 1},
    ]})
    norm = ingest.normalize_expenses(pages.expense_records(raw_pages_df(spark, [(1, 1, 1, 200, body)])))
    late = ingest.late_documents(norm, stored).collect()
    assert [(r.doc_id, r.days_late) for r in late] == [("late", 9)]
    wide = ingest.incremental_filter(norm, ingest.high_water_marks(stored), lookback_days=10)
    assert sorted(r.doc_id for r in wide.collect()) == ["late", "new"]


def test_category_variant_groups_match_a_brute_force_grouping(spark, odd):
    import unicodedata

    from spendlens.operators import quality
    from spendlens.plans import analytics

    led = analytics.ledger(spark, odd)
    got = {r.canonical: (r.variants, r.n_docs) for r in quality.category_variant_groups(led).collect()}

    def fold(text):
        base = unicodedata.normalize("NFD", text.strip().rstrip(".")).casefold()
        return "".join(ch for ch in base if not unicodedata.combining(ch))

    groups = {}
    for r in led.groupBy("category").count().collect():
        if r.category is not None:
            groups.setdefault(fold(r.category), []).append((r.category, r["count"]))
    expected = {min(c for c, _ in g): (sorted(c for c, _ in g), sum(n for _, n in g)) for g in groups.values() if len(g) > 1}
    assert got == expected


def test_refund_summary_on_hand_made_rows(spark):
    rows = [("a", 1, day("2024-01-01"), D("100.00"), "X"), ("b", 1, day("2024-01-02"), D("-25.00"), "X"),
            ("c", 1, day("2024-01-03"), None, "X"), ("d", 1, day("2024-01-04"), D("-5.00"), "Y")]
    led = build_ledger(expenses_df(spark, rows), members_df(spark, [(1, "Ana", "PA", "SP")]))
    got = {r.category: (r.claimed, r.refunded, r.net, r.n_refunds, r.refund_ratio) for r in spending.refund_summary(led).collect()}
    assert got == {"X": (D("100.00"), D("25.00"), D("75.00"), 1, 0.25), "Y": (D("0.00"), D("5.00"), D("-5.00"), 1, None)}
