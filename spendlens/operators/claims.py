"""Checks and updates of single claims: suppliers, double counting, amended documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum, ratio
from spendlens.operators.ingest import last_per_key
from spendlens.schemas import EXPENSE_COLUMNS, MONEY_SUM

#: Columns in which the source amends a document.
AMENDABLE = ("doc_date", "amount", "category")


def supplier_payments(versions: DataFrame) -> DataFrame:
    """Spend per supplier, and the member who spent most there.

    ``versions`` are incoming expense rows with ``supplier`` and ``fetched_at``; the newest row of each
    document counts. Rows are summed per supplier and member first, so one busy supplier is spread
    over its members. A missing supplier is a row of its own.
    """
    newest = last_per_key(versions, "doc_id", ("fetched_at", "run_id", "member_id", "page", "pos"))
    by_member = newest.groupBy("supplier", "member_id").agg(F.count("*").alias("n"), money_sum().alias("spent"))
    top = F.max_by(F.struct("member_id", "spent"), F.struct("spent", -F.col("member_id")))
    return (
        by_member.groupBy("supplier")
        .agg(
            F.sum("n").alias("n_docs"),
            F.count("*").alias("n_members"),
            money_sum("spent").alias("total"),
            top.alias("top"),
        )
        .select(
            "supplier", "n_docs", "n_members", "total",
            F.col("top.member_id").alias("top_member_id"),
            F.col("top.spent").alias("top_total"),
            ratio(F.col("top.spent"), F.col("total")).alias("top_share"),
        )
    )


def double_counted_claims(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Claims held under several document codes: same member, date, amount and category.

    ``incoming`` holds documents that are not stored. ``excess`` is the spend counted too often if the
    codes are one claim. Rows without an amount, or with amount 0, are left out.
    """
    rows = stored.select(*EXPENSE_COLUMNS, F.lit(True).alias("is_stored")).unionByName(
        incoming.select(*EXPENSE_COLUMNS, F.lit(False).alias("is_stored"))
    )
    return (
        rows.where("amount <> 0")
        .groupBy("member_id", "doc_date", "amount", "category")
        .agg(
            F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
            F.count("*").alias("n_docs"),
            F.count_if("is_stored").alias("n_stored"),
        )
        .where("n_docs > 1")
        .withColumn("excess", (F.col("amount") * (F.col("n_docs") - 1)).cast(MONEY_SUM))
    )


def refreshed_documents(stored: DataFrame, versions: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Stored expenses with the newest incoming version of each document, and whether it ``amended`` them.

    ``versions`` are incoming expense rows with ``fetched_at``. Only versions under the document's stored member
    count. Nothing is added or removed; a null in the newest version overwrites. The columns ``keep`` of the stored
    rows are carried along as they were.
    """
    newest = last_per_key(versions, ["doc_id", "member_id"], ("fetched_at", "run_id", "page", "pos"))
    found = stored.join(newest.select("doc_id", "member_id", F.struct(*AMENDABLE).alias("new")), ["doc_id", "member_id"], "left")
    known = F.col("new").isNotNull()
    same = F.col("new").eqNullSafe(F.struct(*AMENDABLE))
    value = lambda name: F.when(known, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name)
    return found.select("doc_id", "member_id", *map(value, AMENDABLE), (known & ~same).alias("amended"), *keep)
