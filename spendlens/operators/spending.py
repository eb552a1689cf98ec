"""Period-level spending figures: headline numbers, party and member rankings, trends.

Each function takes a period (ledger rows already narrowed by
:func:`spendlens.operators.ledger.in_period`) and returns a small aggregate. The
aggregates run as partial (map-side) plus final hash aggregation, so a hot member
never concentrates raw rows in one task. Rankings use windows only over the
aggregated rows (one per party, member or month), never over expense rows.

Spenders are counted by distinct non-null name and ranked by (name, party): namesakes
merge, as they do on the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum, ratio
from spendlens.functions.ranking import positions

# Size of the podium.
TOP_K = 3


def overview(period: DataFrame) -> DataFrame:
    """One row: total spend, distinct spenders and mean spend per spender (0 with none)."""
    agg = period.agg(money_sum().alias("total"), F.count_distinct("name").alias("n_members"))
    return agg.select(
        "total",
        "n_members",
        ratio(F.col("total"), F.col("n_members"), default=F.lit(0.0)).alias("mean_per_member"),
    )


def party_summary(period: DataFrame) -> DataFrame:
    """Per non-null party: total, distinct spenders and their ratio (null with none)."""
    return (
        period.filter(F.col("party").isNotNull())
        .groupBy("party")
        .agg(money_sum().alias("total"), F.count_distinct("name").alias("n_members"))
        .withColumn("mean_per_member", ratio(F.col("total"), F.col("n_members")))
    )


def party_ranking(period: DataFrame) -> DataFrame:
    """Parties ranked by total spend descending, ties by party code."""
    w = Window.orderBy(F.col("total").desc(), F.col("party").asc())
    return (
        party_summary(period)
        .withColumn("position", F.row_number().over(w))
        .select("party", "total", "n_members", "mean_per_member", "position")
    )


def party_mean_vs_national(period: DataFrame) -> DataFrame:
    """Parties ranked by mean per spender, beside the period's overall mean per spender.

    The national mean is the overview's (total over distinct spenders), not a mean of
    party means. It is a one-row aggregate attached with a broadcast cross join.
    """
    national = overview(period).select(F.col("mean_per_member").alias("national_mean"))
    w = Window.orderBy(F.col("mean_per_member").desc_nulls_last(), F.col("party").asc())
    return (
        party_summary(period)
        .crossJoin(F.broadcast(national))
        .withColumn("above", F.col("mean_per_member") > F.col("national_mean"))
        .withColumn("position", F.row_number().over(w))
        .select("party", "mean_per_member", "national_mean", "above", "position")
    )


def _member_groups(period: DataFrame, *keys: str) -> DataFrame:
    return (
        period.filter(F.col("name").isNotNull() & F.col("party").isNotNull())
        .groupBy(*keys, "name", "party")
        .agg(money_sum().alias("total"), F.count("*").alias("n_docs"))
    )


def top_members(period: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` biggest spenders by (name, party); ties by name then party.

    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``), with no full sort.
    """
    top = _member_groups(period).orderBy(F.col("total").desc(), "name", "party").limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("name").asc(), F.col("party").asc())
    return top.select(F.row_number().over(w).alias("position"), "name", "party", "total")


def member_spend_ranking(period: DataFrame) -> DataFrame:
    """Every (name, party) of the period ranked by total; positions are distinct.

    Positions are computed with :func:`~spendlens.functions.ranking.positions`, so the
    spender groups are never gathered into one task however many members there are.
    """
    order = [F.col("total").desc(), F.col("name").asc(), F.col("party").asc()]
    return positions(_member_groups(period), order).select("position", "name", "party", "total", "n_docs")


def top_members_by_party(period: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` biggest spenders within each party (ties by name)."""
    w = Window.partitionBy("party").orderBy(F.col("total").desc(), F.col("name").asc())
    return (
        _member_groups(period)
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("party", "position", "name", "total")
    )


def top_members_by_month(period: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` biggest spenders of each month (ties by name, then party)."""
    w = Window.partitionBy("month").orderBy(F.col("total").desc(), F.col("name").asc(), F.col("party").asc())
    return (
        _member_groups(period, "month")
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("month", "position", "name", "party", "total")
    )


def period_overview_by_month(period: DataFrame) -> DataFrame:
    """Headline figures per month of the period."""
    return period.groupBy("month").agg(
        money_sum().alias("total"),
        F.count("*").alias("n_docs"),
        F.count_distinct("name").alias("n_members"),
    ).select(
        "month", "total", "n_docs", "n_members",
        ratio(F.col("total"), F.col("n_members"), default=F.lit(0.0)).alias("mean_per_member"),
    )


def monthly_party_totals(period: DataFrame) -> DataFrame:
    """Spend, documents and distinct spenders per (month, party)."""
    return (
        period.filter(F.col("party").isNotNull())
        .groupBy("month", "party")
        .agg(money_sum().alias("total"), F.count("*").alias("n_docs"), F.count_distinct("name").alias("n_members"))
    )


def monthly_category_totals(period: DataFrame) -> DataFrame:
    """Spend and documents per (month, category); category text compared exactly."""
    return (
        period.filter(F.col("category").isNotNull())
        .groupBy("month", "category")
        .agg(money_sum().alias("total"), F.count("*").alias("n_docs"))
    )


def party_category_totals(period: DataFrame) -> DataFrame:
    """Spend per (party, category) and its share of the party's categorised spend."""
    totals = (
        period.filter(F.col("party").isNotNull() & F.col("category").isNotNull())
        .groupBy("party", "category")
        .agg(money_sum().alias("total"))
    )
    party_total = F.sum("total").over(Window.partitionBy("party"))
    return totals.withColumn("share", ratio(F.col("total"), party_total))


def category_totals_national(period: DataFrame) -> DataFrame:
    """Spend, documents and distinct member ids per category, with its share of all categorised spend."""
    totals = (
        period.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum().alias("total"), F.count("*").alias("n_docs"), F.count_distinct("member_id").alias("n_members"))
    )
    grand = totals.agg(F.sum("total").alias("_grand"))
    return (
        totals.crossJoin(F.broadcast(grand))
        .withColumn("share", ratio(F.col("total"), F.col("_grand")))
        .drop("_grand")
    )


def member_activity_summary(ledger: DataFrame) -> DataFrame:
    """One profile row per member id over the whole ledger."""
    # name, party and label depend on member_id alone, so grouping by them adds no groups.
    return ledger.groupBy("member_id", "name", "party", "member_label").agg(
        F.count("*").alias("n_docs"),
        F.min("doc_date").alias("first_date"),
        F.max("doc_date").alias("last_date"),
        money_sum().alias("total"),
        F.count_if(F.col("amount") < 0).alias("n_refunds"),
        F.count_if(F.col("amount").isNull()).alias("n_null_amounts"),
    )


def approx_overview(period: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline figures with a HyperLogLog++ estimate of distinct spenders.

    ``rsd`` is the target relative standard deviation of the estimate; the sketch is
    merged across partitions, so its memory does not grow with the data.
    """
    agg = period.agg(
        money_sum().alias("total"),
        F.approx_count_distinct("name", rsd).cast("double").alias("n_members_est"),
    )
    return agg.select(
        "total", "n_members_est",
        ratio(F.col("total"), F.col("n_members_est"), default=F.lit(0.0)).alias("mean_per_member_est"),
    )


def approx_party_spenders(period: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Spend per party with an estimated number of distinct spenders."""
    return (
        period.filter(F.col("party").isNotNull())
        .groupBy("party")
        .agg(money_sum().alias("total"), F.approx_count_distinct("name", rsd).cast("double").alias("n_members_est"))
        .withColumn("mean_per_member_est", ratio(F.col("total"), F.col("n_members_est")))
    )


def refund_summary(period: DataFrame) -> DataFrame:
    """Per member label and category: claims, refunds (negative amounts), net and refund ratio.

    ``refund_ratio`` is refunded over claimed (both as positive numbers), null without claims.
    """
    amount = F.col("amount")
    return (
        period.filter(F.col("member_label").isNotNull() & F.col("category").isNotNull())
        .groupBy("member_label", "category")
        .agg(
            money_sum(F.when(amount > 0, amount)).alias("claimed"),
            money_sum(F.when(amount < 0, -amount)).alias("refunded"),
            money_sum().alias("net"),
            F.count_if(amount < 0).alias("n_refunds"),
        )
        .withColumn("refund_ratio", ratio(F.col("refunded"), F.col("claimed")))
    )
