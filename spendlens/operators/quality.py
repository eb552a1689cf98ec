"""Checks on the stored tables: what the dashboard's inner join and name grouping hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum


def orphan_expenses(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Stored expenses whose member id is missing from the members table."""
    return expenses.join(members.select("member_id"), "member_id", "left_anti").select(
        "doc_id", "member_id", "doc_date", "amount", "category"
    )


def members_without_expenses(members: DataFrame, expenses: DataFrame) -> DataFrame:
    """Stored members with no stored expense.

    The expense side is reduced to its distinct member ids first (partial aggregation
    on each map task), so the anti join shuffles one row per member, not per expense.
    """
    spenders = expenses.select("member_id").distinct()
    return members.join(spenders, "member_id", "left_anti").select("member_id", "name", "party", "state")


def namesake_groups(members: DataFrame, expenses: DataFrame) -> DataFrame:
    """Names held by two or more member ids, with their ids and combined stored spend.

    Expenses are summed per member id before the join, so only one row per member
    meets the (small) namesake table.
    """
    shared = (
        members.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("member_id")).alias("member_ids"), F.count("*").alias("n_members"))
        .filter(F.col("n_members") >= 2)
    )
    ids = shared.select("name", F.explode("member_ids").alias("member_id"))
    spend = expenses.groupBy("member_id").agg(F.sum("amount").alias("member_total"))
    totals = ids.join(spend, "member_id", "left").groupBy("name").agg(money_sum("member_total").alias("total"))
    return shared.join(totals, "name", "left").select(
        "name", "member_ids", "n_members", F.coalesce("total", F.lit(0).cast("decimal(38,2)")).alias("total")
    )


def category_key(category: Column | str = "category") -> Column:
    """Category text compared without case, accents (composed or not) or a trailing space or period.

    Uses the ICU ``UNICODE_CI_AI`` collation, so the comparison runs in the JVM.
    """
    c = F.col(category) if isinstance(category, str) else category
    return F.collate(F.regexp_replace(F.trim(c), r"\.+$", ""), "UNICODE_CI_AI")


def category_variant_groups(ledger: DataFrame) -> DataFrame:
    """Category texts that differ only in case, accents or trailing punctuation.

    Exact-text grouping (used everywhere else) splits such spellings; this shows each
    group with its variants, documents and spend. ``canonical`` is the lowest variant in
    code-point order. Only groups with two or more distinct texts are listed.
    """
    per_text = (
        ledger.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("n_docs"), F.sum("amount").alias("total"))
    )
    return (
        per_text.groupBy(category_key("category").alias("_key"))
        .agg(
            F.min(F.col("category").cast("string")).alias("canonical"),
            F.array_sort(F.collect_list(F.col("category").cast("string"))).alias("variants"),
            F.count("*").alias("n_variants"),
            F.sum("n_docs").cast("long").alias("n_docs"),
            money_sum("total").alias("total"),
        )
        .filter(F.col("n_variants") >= 2)
        .drop("_key")
    )
