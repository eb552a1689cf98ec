"""The analysis table (ledger) and the scopes the dashboard narrows it to.

The ledger is every stored expense joined to its member's current row. Scopes nest:
period, then parties, then selected member labels.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import member_label, month_key
from spendlens.schemas import LEDGER_COLUMNS

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")

# Widget limit of the member drill-down.
MAX_SELECTED = 5


def build_ledger(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join of expenses to members with the derived label and month.

    Orphan expenses and members without expenses drop out. A member's whole history
    counts under its current party. ``members`` is the dimension: Catalyst broadcasts
    it when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join (with adaptive skew handling) otherwise.
    """
    e = expenses.select("doc_id", "member_id", "doc_date", "amount", "category")
    m = members.select("member_id", "name", "party")
    return (
        e.join(m, "member_id", "inner")
        .withColumn("member_label", member_label("name", "party"))
        .withColumn("month", month_key("doc_date"))
        .select(*LEDGER_COLUMNS)
    )


def month_start(month: str) -> dt.date:
    """First day of a ``yyyy-MM`` month; raises ``ValueError`` on other text."""
    m = _MONTH.match(month or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must be yyyy-MM, got {month!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), 1)


def month_after(month: str) -> dt.date:
    d = month_start(month)
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def months_later(month: str, n: int) -> str:
    """The ``yyyy-MM`` month ``n`` months later (earlier if negative), not before year 1."""
    first = month_start(month)
    year, rest = divmod(max(first.year * 12 + first.month - 1 + n, 12), 12)
    return f"{year:04}-{rest + 1:02}"


def period_condition(start: str | None = None, end: str | None = None, date_col: str = "doc_date") -> Column:
    """Predicate of a month range, both ends inclusive, as a date range.

    A range on the date column is pushed into the Parquet scan (a predicate on a
    formatted month is not). ``None`` leaves that end open; start after end is empty.
    """
    cond = F.lit(True)
    if start is not None and end is not None and month_start(start) > month_start(end):
        return F.lit(False)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(month_start(start)))
    if end is not None:
        cond = cond & (F.col(date_col) < F.lit(month_after(end)))
    return cond


def in_period(ledger: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Ledger rows whose month lies in ``[start, end]`` (``yyyy-MM``; ``None`` = open).

    Filters the date range, which Catalyst pushes into the expense scan. A ledger stored
    partitioned by month is pruned by :func:`month_partition_condition` at read time.
    """
    return ledger.filter(period_condition(start, end))


def month_partition_condition(start: str | None = None, end: str | None = None, month_col: str = "month") -> Column:
    """The month range as a predicate on a ``yyyy-MM`` partition column (prunes folders)."""
    if start is not None and end is not None and month_start(start) > month_start(end):
        return F.lit(False)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(month_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(month_col) <= F.lit(end))
    return cond


def in_parties(df: DataFrame, parties: Sequence[str] | None = None) -> DataFrame:
    """Rows of the given parties; ``None`` means every non-null party, ``[]`` none."""
    if parties is None:
        return df.filter(F.col("party").isNotNull())
    return df.filter(F.col("party").isin(list(parties)))


def select_members(df: DataFrame, labels: Sequence[str], max_selected: int | None = MAX_SELECTED) -> DataFrame:
    """Rows of the selected member labels; an empty selection selects nothing.

    ``max_selected`` is the dashboard's limit on the selection width; ``None`` lifts it.
    """
    labels = list(dict.fromkeys(labels))
    if max_selected is not None and len(labels) > max_selected:
        raise ValueError(f"at most {max_selected} members can be selected, got {len(labels)}")
    return df.filter(F.col("member_label").isin(labels))


def selected_rows(
    ledger: DataFrame,
    labels: Sequence[str],
    start: str | None = None,
    end: str | None = None,
    parties: Sequence[str] | None = None,
    max_selected: int | None = MAX_SELECTED,
) -> DataFrame:
    """Period, then parties, then member labels: the drill-down scope."""
    period = in_period(ledger, start, end)
    return select_members(in_parties(period, parties), labels, max_selected)
