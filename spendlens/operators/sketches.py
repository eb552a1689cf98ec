"""Sketches of the ledger kept by month: who spent (theta), and how much is usual (KLL).

A sketch stands for the rows that went into it, in a few kilobytes. Sketches of single months can be merged into
any period, so questions about periods read a small table instead of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that a theta sketch keeps, as a power of two. Below it counts are exact; above it they are off by about 0.4%.
SPENDER_ENTRIES = 16
#: Size of a KLL sketch; ranks are off by about 0.2%.
AMOUNT_ENTRIES = 2_000


def spenders_by_month(ledger: DataFrame) -> DataFrame:
    """Distinct spenders of each month and party, as sketches. Months without a known party or name stay."""
    # The mark keeps an empty name, which a sketch would pass over.
    named = F.theta_sketch_agg(F.concat(F.lit("="), F.col("name")), SPENDER_ENTRIES)
    return ledger.groupBy("month", "party").agg(named.alias("spenders"))


def _spenders(sketches: DataFrame, start: str, end: str, name: str) -> DataFrame:
    period = sketches.where(F.col("party").isNotNull() & F.col("month").between(start, end))
    return period.groupBy("party").agg(F.theta_union_agg("spenders", SPENDER_ENTRIES).alias(name))


def spender_turnover(sketches: DataFrame, a: tuple[str, str], b: tuple[str, str]) -> DataFrame:
    """Per party, spenders of both periods (``kept``), of ``b`` only (``gained``) and of ``a`` only (``lost``).

    A period is its first and last month. Periods may overlap. Parties without a spender in either are left out.
    """
    both = _spenders(sketches, *a, "a").join(_spenders(sketches, *b, "b"), "party", "full")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    # A party without rows in one period has no sketch for it.
    only = lambda one, other: F.coalesce(count(F.theta_difference(one, other)), count(one), F.lit(0.0))
    kept = F.coalesce(count(F.theta_intersection("a", "b")), F.lit(0.0))
    counted = both.select("party", kept.alias("kept"), only("b", "a").alias("gained"), only("a", "b").alias("lost"))
    return counted.where(F.col("kept") + F.col("gained") + F.col("lost") > 0)


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def amounts_by_month(ledger: DataFrame) -> DataFrame:
    """Amounts of each month and category in cents, as sketches."""
    known = ledger.where("category is not null and amount is not null")
    return known.groupBy("month", "category").agg(F.kll_sketch_agg_bigint(_cents(F.col("amount")), AMOUNT_ENTRIES).alias("amounts"))


def typical_amounts(sketches: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """The median amount of each category in a period, as ``typical``."""
    period = sketches.where((F.col("month") >= (start or "")) & (F.lit(end is None) | (F.col("month") <= (end or ""))))
    merged = period.groupBy("category").agg(F.kll_merge_agg_bigint("amounts", AMOUNT_ENTRIES).alias("amounts"))
    middle = F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5))
    return merged.select("category", (middle.cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("typical"))


def category_outliers(period: DataFrame, typical: DataFrame, factor: int = 10) -> DataFrame:
    """Documents above ``factor`` times the typical amount of their category.

    A few very large documents hardly move a median, so they cannot raise the limit that they are held against. Categories
    whose typical amount is not positive are left out.
    """
    limits = typical.where("typical > 0")
    found = period.join(limits, "category").where(F.col("amount") > F.col("typical") * factor)
    return found.select("doc_id", "member_id", "name", "doc_date", "amount", "category", "typical")
