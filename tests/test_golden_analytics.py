"""Dashboard figures on a hand-made ledger whose every value was worked out by hand."""

from decimal import Decimal

import pytest

from spendlens.operators import drilldown, spending
from spendlens.operators.ledger import build_ledger, in_period, selected_rows
from tests.fixtures import PERIOD, SELECTION, expenses_df, members_df


@pytest.fixture(scope="module")
def ledger(spark):
    return build_ledger(expenses_df(spark), members_df(spark)).cache()


@pytest.fixture(scope="module")
def period(ledger):
    return in_period(ledger, *PERIOD)


@pytest.fixture(scope="module")
def selected(ledger):
    return selected_rows(ledger, SELECTION, *PERIOD)


def test_row_counts(ledger, period, selected):
    assert ledger.count() == 14  # the orphan d15 vanishes
    assert period.count() == 13
    assert selected.count() == 10


def test_overview(period):
    row = spending.overview(period).first()
    assert row.total == Decimal("10680.00")
    assert row.n_members == 3  # Ana, Bruno, Davi: namesakes count once
    assert row.mean_per_member == 3560.0


def test_party_ranking(period):
    rows = [tuple(r) for r in spending.party_ranking(period).collect()]
    assert rows == [("PA", Decimal("10320.00"), 2, 5160.0, 1), ("PB", Decimal("0.00"), 1, 0.0, 2)]


def test_top_members(period):
    rows = [tuple(r) for r in spending.top_members(period).collect()]
    # Davi's 360.00 is left out: his party is null.
    assert rows == [(1, "Ana", "PA", Decimal("10040.00")), (2, "Bruno", "PA", Decimal("280.00")), (3, "Ana", "PB", Decimal("0.00"))]


def test_outliers(selected, period):
    summary = drilldown.outlier_summary(selected, period).first()
    assert summary.mean_per_doc == 890.0  # 10680 over 12 non-null amounts
    assert summary.threshold == 8900.0
    assert summary.n_outliers == 1 and summary.has_outliers
    docs = [r.doc_id for r in drilldown.outlier_documents(selected, period).collect()]
    assert docs == ["d01"]


def test_member_totals(selected):
    rows = {r.member_label: r.total for r in drilldown.member_totals(selected).collect()}
    assert rows == {"Ana (PA)": Decimal("10040.00"), "Bruno (PA)": Decimal("280.00"), "Ana (PB)": Decimal("0.00")}


def test_category_breakdown(selected):
    rows = {(r.member_label, r.category, r.is_other): r.total for r in drilldown.category_breakdown(selected).collect()}
    assert rows == {
        ("Ana (PA)", "AIR", False): Decimal("9600.00"),
        ("Ana (PA)", "FUEL", False): Decimal("200.00"),  # exactly 2% is major
        ("Ana (PA)", "Outros", True): Decimal("200.00"),
        ("Bruno (PA)", "FUEL", False): Decimal("300.00"),  # the negative tail is dropped
        ("Ana (PB)", "FUEL", False): Decimal("100.00"),  # zero total: only positive categories
    }
    shares = {(r.member_label, r.category): r.share for r in drilldown.category_breakdown(selected).collect()}
    assert shares[("Ana (PA)", "AIR")] == pytest.approx(0.96)
    assert shares[("Bruno (PA)", "FUEL")] == 1.0


def test_monthly_series(selected):
    rows = {(r.member_label, r.month): r.total for r in drilldown.monthly_series(selected).collect()}
    assert rows == {
        ("Ana (PA)", "2024-01"): Decimal("9840.00"),
        ("Ana (PA)", "2024-03"): Decimal("200.00"),
        ("Bruno (PA)", "2024-02"): Decimal("280.00"),
        ("Ana (PB)", "2024-01"): Decimal("0.00"),
    }


def test_category_index(ledger):
    rows = [(r.category, r.position, r.slot) for r in drilldown.category_index(ledger).orderBy("position").collect()]
    assert rows == [("AIR", 0, 0), ("FUEL", 1, 1), ("PHONE", 2, 2), ("POST", 3, 3)]


def test_expense_detail_order_and_text(selected):
    rows = drilldown.expense_detail(selected).collect()
    assert [r.doc_id for r in rows][:3] == ["d04", "d03", "d08"]
    texts = {r.doc_id: r.amount_text for r in rows}
    assert texts["d07"] == "R$ -20.00" and texts["d01"] == "R$ 9600.00" and texts["d08"] is None


def test_export_grouped_text(period):
    rows = {r.doc_id: (r.amount_text, r.amount_grouped) for r in drilldown.expense_export(period).collect()}
    assert rows["d01"] == ("R$ 9600.00", "R$ 9,600.00")
    assert rows["d07"] == ("R$ -20.00", "R$ -20.00")


def test_filter_options(ledger, period):
    rows = drilldown.filter_options(ledger, period, ["PA"]).collect()
    by_facet = {}
    for r in rows:
        by_facet.setdefault(r.facet, []).append((r.position, r.value))
    assert sorted(by_facet["member"]) == [(0, "Ana (PA)"), (1, "Bruno (PA)")]
    assert sorted(by_facet["party"]) == [(0, "PA"), (1, "PB")]
    assert [v for _, v in sorted(by_facet["month"])] == ["2024-01", "2024-02", "2024-03", "2024-04"]
