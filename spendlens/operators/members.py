"""Spending figures that tell members apart by id, and the parties they held over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum, month_key, ratio
from spendlens.functions.ranking import positions
from spendlens.operators.ingest import NO_STATE


def house_overview_by_id(period: DataFrame) -> DataFrame:
    """Headline figures, parties and members of a period in one table, told apart by ``section``.

    Spenders are counted and ranked by member id, so namesakes never merge. The period is aggregated
    once, to one row per member; the ranked members are written by
    :func:`~spendlens.functions.ranking.positions` and the other sections are built from that copy.
    """
    per_member = period.groupBy("member_id", "name", "party").agg(money_sum().alias("total"))
    members = positions(per_member, [F.col("total").desc(), F.col("member_id").asc()])
    figures = [money_sum("total").alias("total"), F.count("*").alias("n_members")]
    mean = ratio(F.col("total"), F.col("n_members"), default=F.lit(0.0))
    overall = members.agg(*figures).withColumn("mean_per_member", mean)
    by_total = Window.orderBy(F.col("total").desc(), F.col("party").asc())  # one row per party
    parties = (
        members.where("party is not null")
        .groupBy("party")
        .agg(*figures)
        .withColumn("mean_per_member", mean)
        .withColumn("position", F.row_number().over(by_total).cast("long"))
    )
    sections = overall.withColumn("section", F.lit("overall"))
    for name, rows in (("party", parties), ("member", members)):
        sections = sections.unionByName(rows.withColumn("section", F.lit(name)), allowMissingColumns=True)
    return sections.select(
        "section", "party", "member_id", "position", "name", "total", "n_members", "mean_per_member"
    )


def member_vs_state_median(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's mean spend per active month beside the median of their state's members.

    Members without a known state are left out. The median is exact: members are numbered by their mean within
    each state without gathering a state in one task, and the middle one or two rows are averaged.
    """
    known = members.where(F.col("state").isNotNull() & (F.col("state") != NO_STATE)).select("member_id", "name", "state")
    spend = expenses.groupBy("member_id").agg(
        F.count_distinct(month_key("doc_date")).alias("months"), money_sum().alias("total")
    )
    means = spend.join(known, "member_id").withColumn("monthly_mean", ratio(F.col("total"), F.col("months")))
    ranked = positions(means, [F.col("monthly_mean").asc()], partition_by=["state"])
    sizes = ranked.groupBy("state").agg(F.count("*").alias("n_members"))
    medians = (
        ranked.join(sizes, "state")
        .where("position between (n_members + 1) div 2 and n_members div 2 + 1")
        .groupBy("state", "n_members")
        .agg(F.avg("monthly_mean").alias("state_median"))
    )
    return ranked.join(medians, "state").select(
        "member_id", "name", "state", "months", "total", "monthly_mean", "n_members", "state_median",
        ratio(F.col("monthly_mean"), F.col("state_median")).alias("ratio"),
    )


def party_stretches(terms: DataFrame) -> DataFrame:
    """Unbroken stretches of one party per member: ``party`` from ``since`` until before ``until``.

    Of entries with the same start date the highest ``term_id`` counts; entries that repeat the party already
    held start nothing new. Null is a party like any other. ``until`` is null for the last stretch.
    """
    by_date = Window.partitionBy("member_id").orderBy("start_date")
    before = F.lag(F.struct("party")).over(by_date)
    return (
        terms.groupBy("member_id", "start_date")
        .agg(F.max_by(F.struct("party"), "term_id").alias("held"))
        .select("member_id", "start_date", "held.party")
        .withColumn("before", before)
        .where(F.col("before").isNull() | ~F.col("before.party").eqNullSafe(F.col("party")))
        .select("member_id", "party", F.col("start_date").alias("since"), F.lead("start_date").over(by_date).alias("until"))
    )


def party_switch_spend(expenses: DataFrame, members: DataFrame, terms: DataFrame) -> DataFrame:
    """Spend before and after every party switch of the stored members.

    "Before" reaches back to the previous switch (or the first known party), "after" up to the next
    one. Expenses are summed per member and day before they meet the stretches, so a member with very many
    documents brings one row per day to the join.
    """
    stretches = party_stretches(terms).join(members.select("member_id", "name"), "member_id")
    daily = expenses.groupBy("member_id", "doc_date").agg(F.count("*").alias("n"), money_sum().alias("spent"))
    within = (
        (daily["member_id"] == stretches["member_id"])
        & (F.col("doc_date") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("doc_date") < F.col("until")))
    )
    spend = (
        stretches.join(daily, within, "left")
        .groupBy(stretches["member_id"], "name", "party", "since")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_docs"), money_sum("spent").alias("total"))
    )
    last = F.lag(F.struct("party", "n_docs", "total")).over(Window.partitionBy("member_id").orderBy("since"))
    return spend.withColumn("last", last).where("last is not null").select(
        "member_id",
        F.col("since").alias("switch_date"),
        "name",
        F.col("last.party").alias("party_before"),
        F.col("party").alias("party_after"),
        F.col("last.n_docs").alias("n_docs_before"),
        F.col("last.total").alias("total_before"),
        F.col("n_docs").alias("n_docs_after"),
        F.col("total").alias("total_after"),
    )
