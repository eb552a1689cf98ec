"""Dashboard jobs over a directory of stored tables, with the dashboard's defaults.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a lazy
DataFrame. Defaults: the period is the whole ledger, the party filter keeps every
non-null party, and the member selection is the labels of :data:`DEFAULT_MEMBER_IDS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import member_label
from spendlens.operators import drilldown, levels, members, quality, sketches, spending
from spendlens.operators.ledger import MAX_SELECTED, build_ledger, in_period, months_later, period_condition, selected_rows
from spendlens.plans import tables as out
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import read_expenses, read_members, read_party_terms, table_path

# Members whose labels form the default drill-down selection: the three largest spenders
# of the stored history.
DEFAULT_MEMBER_IDS = (990101, 990215, 990377)


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_members(spark, table_path(tables_dir, "members"))


def _expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_expenses(spark, table_path(tables_dir, "expenses"))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table built on the fly from the stored tables."""
    return build_ledger(_expenses(spark, tables_dir), _members(spark, tables_dir))


def period(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return in_period(ledger(spark, tables_dir), start, end)


def labels_of(members: DataFrame, member_ids: Sequence[int]) -> list[str]:
    """Labels of the given member ids, resolved like a selection widget would.

    Bounded by ``len(member_ids)`` rows, so collecting them is safe.
    """
    rows = (
        members.filter(F.col("member_id").isin(list(member_ids)))
        .select(member_label().alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
        .limit(len(member_ids))
        .collect()
    )
    return sorted(r.label for r in rows)


def _selected(
    spark: SparkSession,
    tables_dir: str,
    start: str | None,
    end: str | None,
    parties: Sequence[str] | None,
    labels: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    led = ledger(spark, tables_dir)
    if labels is None:
        labels = labels_of(_members(spark, tables_dir), DEFAULT_MEMBER_IDS)
    return in_period(led, start, end), selected_rows(led, labels, start, end, parties, MAX_SELECTED)


def build_ledger_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the ledger partitioned by month and return it as read back from the files."""
    path = path or new_workspace(spark, "ledger")
    out.write_ledger(ledger(spark, tables_dir), path)
    return out.read_ledger(spark, path)


def period_filter(spark, tables_dir, start=None, end=None):
    """Ledger rows whose month lies in [start, end]."""
    return period(spark, tables_dir, start, end)


def overview(spark, tables_dir, start=None, end=None):
    """Total spend, distinct spenders and mean spend per spender of the period."""
    return spending.overview(period(spark, tables_dir, start, end))


def party_ranking(spark, tables_dir, start=None, end=None):
    """Spend, spenders and mean per spender of each party, ranked by total."""
    return spending.party_ranking(period(spark, tables_dir, start, end))


def party_mean_vs_national(spark, tables_dir, start=None, end=None):
    """Parties ranked by mean spend per spender, beside the period's overall mean."""
    return spending.party_mean_vs_national(period(spark, tables_dir, start, end))


def top_members(spark, tables_dir, start=None, end=None):
    """The three biggest spenders of the period by (name, party)."""
    return spending.top_members(period(spark, tables_dir, start, end))


def member_spend_ranking(spark, tables_dir, start=None, end=None):
    """Every (name, party) of the period ranked by total spend."""
    return spending.member_spend_ranking(period(spark, tables_dir, start, end))


def top_members_by_party(spark, tables_dir, start=None, end=None):
    """The three biggest spenders within each party."""
    return spending.top_members_by_party(period(spark, tables_dir, start, end))


def top_members_by_month(spark, tables_dir, start=None, end=None):
    """The three biggest spenders of each month."""
    return spending.top_members_by_month(period(spark, tables_dir, start, end))


def period_overview_by_month(spark, tables_dir, start=None, end=None):
    """Headline figures of each month of the period, as a trend."""
    return spending.period_overview_by_month(period(spark, tables_dir, start, end))


def monthly_party_totals(spark, tables_dir, start=None, end=None):
    """Spend, documents and spenders per month and party."""
    return spending.monthly_party_totals(period(spark, tables_dir, start, end))


def monthly_category_totals(spark, tables_dir, start=None, end=None):
    """Spend and documents per month and category."""
    return spending.monthly_category_totals(period(spark, tables_dir, start, end))


def party_category_totals(spark, tables_dir, start=None, end=None):
    """Spend per party and category with the category's share of the party."""
    return spending.party_category_totals(period(spark, tables_dir, start, end))


def category_totals_national(spark, tables_dir, start=None, end=None):
    """Spend per category across all members with its share of the whole."""
    return spending.category_totals_national(period(spark, tables_dir, start, end))


def member_activity_summary(spark, tables_dir):
    """One profile row per member id over the whole ledger."""
    return spending.member_activity_summary(ledger(spark, tables_dir))


def approx_overview(spark, tables_dir, start=None, end=None):
    """Headline figures with an estimated number of spenders (HyperLogLog++)."""
    return spending.approx_overview(period(spark, tables_dir, start, end))


def approx_party_spenders(spark, tables_dir, start=None, end=None):
    """Spend per party with an estimated number of spenders."""
    return spending.approx_party_spenders(period(spark, tables_dir, start, end))


def filter_options(spark, tables_dir, start=None, end=None, parties=None):
    """The values each dashboard filter offers, with their positions."""
    led = ledger(spark, tables_dir)
    period = led if start is None and end is None else in_period(led, start, end)
    return drilldown.filter_options(led, period, parties)


def member_totals(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Total spend of each selected member label."""
    _, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.member_totals(sel)


def outlier_summary(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """The outlier threshold of the period and how many selected documents exceed it."""
    per, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.outlier_summary(sel, per)


def outlier_documents(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Selected documents above ten times the period's mean per document, largest first."""
    per, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.outlier_documents(sel, per)


def category_totals(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Spend per category of each selected member label."""
    _, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.category_totals(sel)


def category_breakdown(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Each selected member's major categories plus the folded long tail."""
    _, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.category_breakdown(sel)


def monthly_series(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Monthly spend of each selected member label."""
    _, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.monthly_series(sel)


def expense_detail(spark, tables_dir, start=None, end=None, parties=None, labels=None):
    """Every selected document, newest first, with the amount as text."""
    _, sel = _selected(spark, tables_dir, start, end, parties, labels)
    return drilldown.expense_detail(sel)


def category_index(spark, tables_dir):
    """A stable colour slot for every category of the whole ledger."""
    return drilldown.category_index(ledger(spark, tables_dir))


def outlier_documents_all_members(spark, tables_dir, start=None, end=None):
    """Every period document above ten times the mean per document."""
    per = period(spark, tables_dir, start, end)
    return drilldown.outlier_documents_all_members(per)


def outlier_counts_by_member(spark, tables_dir, start=None, end=None):
    """Per member id, documents and outliers in the period."""
    return drilldown.outlier_counts_by_member(period(spark, tables_dir, start, end))


def category_breakdown_all_members(spark, tables_dir, start=None, end=None):
    """The long-tail category breakdown of every member label."""
    return drilldown.category_breakdown(period(spark, tables_dir, start, end))


def monthly_series_all_members(spark, tables_dir, start=None, end=None):
    """Monthly spend and documents of every member label."""
    return drilldown.monthly_series(period(spark, tables_dir, start, end), with_docs=True)


def expense_export(spark, tables_dir, start=None, end=None, path=None):
    """Write the period's export partitioned by month and return it as read back."""
    path = path or new_workspace(spark, "export")
    out.write_export(drilldown.expense_export(period(spark, tables_dir, start, end)), path)
    return out.read_export(spark, path)


def orphan_expenses(spark, tables_dir):
    """Stored expenses whose member is missing from the members table."""
    return quality.orphan_expenses(_expenses(spark, tables_dir), _members(spark, tables_dir))


def members_without_expenses(spark, tables_dir):
    """Stored members with no stored expense."""
    return quality.members_without_expenses(_members(spark, tables_dir), _expenses(spark, tables_dir))


def namesake_groups(spark, tables_dir):
    """Names held by several member ids, with their combined spend."""
    return quality.namesake_groups(_members(spark, tables_dir), _expenses(spark, tables_dir))


def refund_summary(spark, tables_dir, start=None, end=None):
    """Claims, refunds, net and refund ratio per member label and category."""
    return spending.refund_summary(period(spark, tables_dir, start, end))


def category_variant_groups(spark, tables_dir):
    """Category spellings that differ only by case, accents or trailing punctuation."""
    return quality.category_variant_groups(ledger(spark, tables_dir))


def house_overview_by_id(spark, tables_dir, start=None, end=None):
    """Headline figures, party ranking and member ranking with members told apart by id."""
    return members.house_overview_by_id(period(spark, tables_dir, start, end))


def member_vs_state_median(spark, tables_dir, start=None, end=None):
    """Each member's monthly spend beside the median of the members of their state."""
    expenses = _expenses(spark, tables_dir).where(period_condition(start, end))
    return members.member_vs_state_median(expenses, _members(spark, tables_dir))


def party_switch_spend(spark, tables_dir):
    """Spend before and after each party switch, by the party held when the document was dated."""
    terms = read_party_terms(spark, table_path(tables_dir, "party_terms"))
    return members.party_switch_spend(_expenses(spark, tables_dir), _members(spark, tables_dir), terms)


def _stored_sketches(spark: SparkSession, rows: DataFrame, name: str, path: str | None) -> DataFrame:
    path = path or new_workspace(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def spender_turnover(spark, tables_dir, start_a=None, end_a=None, start_b=None, end_b=None, path=None):
    """Spenders that each party kept, gained and lost between two periods.

    By default the ledger's first twelve months are compared with its last twelve. ``path`` is a new folder for the monthly sketches.
    """
    monthly = _stored_sketches(spark, sketches.spenders_by_month(ledger(spark, tables_dir)), "spenders", path)
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first = last = "0001-01"
    a = (start_a or first, end_a or months_later(first, 11))
    b = (start_b or months_later(last, -11), end_b or last)
    return sketches.spender_turnover(monthly, a, b)


def category_outliers(spark, tables_dir, start=None, end=None, path=None):
    """Documents above ten times the median amount of their category.

    ``path`` is a new folder for the monthly sketches of amounts.
    """
    monthly = _stored_sketches(spark, sketches.amounts_by_month(period(spark, tables_dir, start, end)), "amounts", path)
    return sketches.category_outliers(period(spark, tables_dir, start, end), sketches.typical_amounts(monthly, start, end))


def spend_level_changes(spark, tables_dir, start=None, end=None):
    """Stretches of even monthly spend of every member label, with the change between them."""
    return levels.spend_level_changes(monthly_series_all_members(spark, tables_dir, start, end))
