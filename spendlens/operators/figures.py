"""Published monthly figures per party and category, kept current by the rows that changed.

The figures are folded from finer counts, with one row per month, party, category and name: its documents and their total.
Rows that leave the ledger are taken off and rows that enter are added. The figures before and after are counted in the same
pass, so the ledger is shuffled once for both. Names are kept apart because a name counts as a spender as long as one of its
documents is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum

GROUP = ("month", "party", "category")
FIGURES = ("n_docs", "n_members", "total")


def name_counts(ledger: DataFrame) -> DataFrame:
    """Documents and total of every name in every group of the ledger."""
    return ledger.groupBy(*GROUP, "name").agg(F.count("*").alias("n_docs"), money_sum().alias("total"))


def changed_name_counts(ledger: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """:func:`name_counts` of the ledger, and again after the rows ``removed`` left and ``added`` came."""
    times = lambda rows, before, after: rows.select(*GROUP, "name", "amount", F.lit(before).alias("before"), F.lit(after).alias("after"))
    rows = times(ledger, 1, 1).unionByName(times(removed, 0, -1)).unionByName(times(added, 0, 1))
    counts = [
        count
        for version in ("before", "after")
        for count in (
            F.sum(version).alias(f"n_docs_{version}"),
            money_sum(F.col("amount") * F.col(version)).alias(f"total_{version}"),
        )
    ]
    return rows.groupBy(*GROUP, "name").agg(*counts)


def _figures(version: str = "") -> list[Column]:
    n_docs = F.col(f"n_docs{version}")
    return [
        F.sum(n_docs).alias(f"n_docs{version}"),
        F.count(F.when(n_docs != 0, F.col("name"))).alias(f"n_members{version}"),
        money_sum(f"total{version}").alias(f"total{version}"),
    ]


def published_figures(counts: DataFrame) -> DataFrame:
    """Documents, distinct spenders and total of every month, party and category."""
    return counts.groupBy(*GROUP).agg(*_figures())


def revisions(counts: DataFrame) -> DataFrame:
    """Both versions of all figures side by side, 0 where a group has no documents, and whether any was ``revised``.

    ``counts`` are those of :func:`changed_name_counts`.
    """
    same = [F.col(f"{figure}_before") == F.col(f"{figure}_after") for figure in FIGURES]
    merged = counts.groupBy(*GROUP).agg(*_figures("_before"), *_figures("_after"))
    return merged.withColumn("revised", ~(same[0] & same[1] & same[2]))
