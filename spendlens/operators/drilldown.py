"""Drill-down on selected members: outliers, category breakdowns, monthly series, listings.

The outlier baseline is always the whole period (every member, outliers and refunds
included); candidates are passed separately, so the same baseline serves a selection
or every member. Comparisons with the baseline are exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum, money_text, ratio
from spendlens.functions.ranking import positions

# An amount above this multiple of the period's mean per document is an outlier.
OUTLIER_FACTOR = 10
# Categories below this share of a member's total fold into the tail row.
MIN_SHARE = Decimal("0.02")
# Name of the tail row of a breakdown, and of the reserved colour slot.
OTHER = "Outros"
# Number of colour slots cycled through by the category index.
N_SLOTS = 26


def member_totals(selected: DataFrame) -> DataFrame:
    """Total spend per selected member label."""
    return selected.groupBy("member_label").agg(money_sum().alias("total"))


def outlier_baseline(period: DataFrame, factor: int | Decimal = OUTLIER_FACTOR) -> DataFrame:
    """One row: the period's mean amount per document and ``factor`` times it.

    Also carries the exact sum and count of non-null amounts, which the outlier test
    uses instead of the rounded mean.
    """
    agg = period.agg(F.sum("amount").alias("amount_sum"), F.count("amount").alias("amount_count"))
    return baseline_from_totals(agg, factor)


def baseline_from_totals(totals: DataFrame, factor: int | Decimal = OUTLIER_FACTOR) -> DataFrame:
    """The outlier baseline from a one-row table of ``amount_sum`` and ``amount_count``."""
    agg = totals
    mean = ratio(F.col("amount_sum"), F.col("amount_count"))
    return agg.select(
        mean.alias("mean_per_doc"),
        (mean * float(factor)).alias("threshold"),
        "amount_sum",
        "amount_count",
        F.lit(Decimal(str(factor))).alias("factor"),
    )


def _above(baseline_attached: DataFrame) -> DataFrame:
    # amount > factor * sum / count  <=>  amount * count > factor * sum  (count > 0), exactly.
    lhs = F.col("amount") * F.col("amount_count").cast("decimal(20,0)")
    rhs = F.col("factor") * F.col("amount_sum")
    return baseline_attached.withColumn("is_outlier", F.coalesce((F.col("amount_count") > 0) & (lhs > rhs), F.lit(False)))


def flag_outliers(
    candidates: DataFrame,
    period: DataFrame | None,
    factor: int | Decimal = OUTLIER_FACTOR,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Candidates with the baseline columns attached and an ``is_outlier`` flag.

    The baseline (computed from ``period`` unless given) is a single aggregated row, so
    the broadcast cross join has a fixed size.
    """
    baseline = baseline if baseline is not None else outlier_baseline(period, factor)
    return _above(candidates.crossJoin(F.broadcast(baseline)))


def outlier_summary(
    selected: DataFrame,
    period: DataFrame | None,
    factor: int | Decimal = OUTLIER_FACTOR,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """The baseline and how many selected documents exceed it."""
    baseline = baseline if baseline is not None else outlier_baseline(period, factor)
    counts = flag_outliers(selected, None, factor, baseline).agg(F.count_if("is_outlier").alias("n_outliers"))
    return (
        baseline
        .crossJoin(F.broadcast(counts))
        .select("mean_per_doc", "threshold", "n_outliers", (F.col("n_outliers") > 0).alias("has_outliers"))
    )


def outlier_documents(
    selected: DataFrame,
    period: DataFrame | None,
    factor: int | Decimal = OUTLIER_FACTOR,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Selected documents above the threshold, largest amount first (ties by doc_id)."""
    return (
        flag_outliers(selected, period, factor, baseline)
        .filter("is_outlier")
        .select("doc_id", "doc_date", "name", "amount", "category")
        .orderBy(F.col("amount").desc(), F.col("doc_id").asc())
    )


def outlier_documents_all_members(period: DataFrame, factor: int | Decimal = OUTLIER_FACTOR) -> DataFrame:
    """Every period document above the threshold, with its multiple of the mean."""
    return (
        flag_outliers(period, period, factor)
        .filter("is_outlier")
        .select(
            "doc_id", "member_id", "name", "party", "doc_date", "amount", "category",
            (F.col("amount").cast("double") / F.col("mean_per_doc")).alias("ratio"),
        )
    )


def outlier_counts_by_member(period: DataFrame, factor: int | Decimal = OUTLIER_FACTOR) -> DataFrame:
    """Per member id with period rows: documents, outliers and the outliers' total."""
    flagged = flag_outliers(period, period, factor)
    return flagged.groupBy("member_id", "name", "party").agg(
        F.count("*").alias("n_docs"),
        F.count_if("is_outlier").alias("n_outliers"),
        money_sum(F.when(F.col("is_outlier"), F.col("amount"))).alias("outlier_total"),
    )


def category_totals(selected: DataFrame) -> DataFrame:
    """Spend per (member label, category); spelling variants stay separate."""
    return (
        selected.filter(F.col("category").isNotNull())
        .groupBy("member_label", "category")
        .agg(money_sum().alias("total"))
    )


def category_breakdown(scope: DataFrame, min_share: Decimal | float = MIN_SHARE, other: str = OTHER) -> DataFrame:
    """Per member label, the major categories plus one tail row folding the rest.

    With category sum ``v`` and label total ``t`` (null categories left out), a category
    is major when ``v >= min_share*t`` for ``t > 0``, ``v <= min_share*t`` for ``t < 0``
    and ``v > 0`` for ``t = 0``. The tail row (``is_other``) is emitted only when its sum
    is positive; a real category named like the tail keeps its own row. ``share`` is
    each row's part of the emitted rows' sum. Windows run over aggregated
    (label, category) rows only.
    """
    share = F.lit(Decimal(str(min_share)))
    per_label = Window.partitionBy("member_label")
    totals = category_totals(scope.filter(F.col("member_label").isNotNull()))
    t = F.sum("total").over(per_label)
    v = F.col("total")
    major = F.when(t > 0, v >= share * t).when(t < 0, v <= share * t).otherwise(v > 0)
    bucketed = totals.withColumn("is_other", ~major).withColumn(
        "category", F.when(F.col("is_other"), F.lit(other)).otherwise(F.col("category"))
    )
    rows = (
        bucketed.groupBy("member_label", "category", "is_other")
        .agg(F.sum("total").cast("decimal(38,2)").alias("total"))
        .filter(~F.col("is_other") | (F.col("total") > 0))
    )
    return rows.withColumn("share", ratio(F.col("total"), F.sum("total").over(per_label)))


def category_index(ledger: DataFrame, n_slots: int = N_SLOTS, other: str = OTHER) -> DataFrame:
    """A colour slot per distinct category of the whole ledger, in code-point order.

    The tail name gets the reserved slot -1. Positions come from
    :func:`~spendlens.functions.ranking.positions` over the distinct categories.
    """
    categories = ledger.filter(F.col("category").isNotNull()).select("category").distinct()
    return (
        positions(categories, [F.col("category").asc()], start=0)
        .withColumn("position", F.col("position").cast("int"))
        .withColumn("slot", F.when(F.col("category") == other, -1).otherwise(F.pmod("position", F.lit(n_slots))))
        .select("category", "position", "slot")
    )


def monthly_series(scope: DataFrame, with_docs: bool = False) -> DataFrame:
    """Spend per (month, member label); months without documents are not filled in."""
    aggs = [money_sum().alias("total")]
    if with_docs:
        aggs.append(F.count("*").alias("n_docs"))
    return scope.filter(F.col("member_label").isNotNull()).groupBy("month", "member_label").agg(*aggs)


def expense_detail(selected: DataFrame) -> DataFrame:
    """Every selected document, newest first, with the amount as display text."""
    return selected.select(
        "doc_id", "doc_date", "name", "party", "amount", "category", money_text("amount").alias("amount_text")
    ).orderBy(F.col("doc_date").desc(), F.col("doc_id").asc())


def expense_export(period: DataFrame) -> DataFrame:
    """Every period document with both money display formats."""
    return period.withColumn("amount_text", money_text("amount")).withColumn(
        "amount_grouped", money_text("amount", grouped=True)
    )


def filter_options(ledger: DataFrame, period: DataFrame, parties: list[str] | None = None) -> DataFrame:
    """The values each dashboard filter offers, with their 0-based position.

    Months and categories come from the whole ledger, parties from the period, and
    member labels from the period rows of the chosen parties (default: all). With the
    ledger itself as the period, one pass over it gives all four.
    """
    def facets(df: DataFrame, **values: Column) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("facet"), value.alias("value")) for name, value in values.items()]
        return df.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull()).distinct()

    whole = {"month": F.col("month"), "category": F.col("category")}
    chosen = F.col("party").isNotNull() if parties is None else F.col("party").isin(list(parties))
    own = {"party": F.col("party"), "member": F.when(chosen, F.col("member_label"))}
    options = facets(ledger, **whole, **own) if period is ledger else facets(ledger, **whole).unionByName(facets(period, **own))
    ranked = positions(options, [F.col("value").asc()], partition_by=["facet"], start=0)
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))
