"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schemas import MONEY_SUM

# The dashboard labels a member as "name (party)".
LABEL_OPEN = " ("
LABEL_CLOSE = ")"
# Currency prefix of displayed amounts (Brazilian real).
CURRENCY_PREFIX = "R$ "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_label(name: Column | str = "name", party: Column | str = "party") -> Column:
    """``name (party)``; null when either part is null (``concat`` propagates nulls)."""
    return F.concat(_col(name), F.lit(LABEL_OPEN), _col(party), F.lit(LABEL_CLOSE))


def month_key(date: Column | str = "doc_date") -> Column:
    """Month bucket of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def money_sum(amount: Column | str = "amount") -> Column:
    """Exact decimal sum that skips nulls and is 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(amount)), F.lit(0)).cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column, default: Column | None = None) -> Column:
    """``numerator / denominator`` as double; ``default`` (null if omitted) on a zero or null denominator."""
    result = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    guarded = F.when(denominator.isNull() | (denominator == 0), None).otherwise(result)
    return guarded if default is None else F.coalesce(guarded, default)


def money_text(amount: Column | str = "amount", grouped: bool = False) -> Column:
    """Display text of an amount: ``R$ 1234.50``, or ``R$ 1,234.50`` when ``grouped``.

    Decimals are rendered exactly (no detour through double), a minus sign precedes
    the digits, and a null amount gives null.
    """
    a = _col(amount)
    digits = F.format_number(a, 2) if grouped else a.cast("decimal(38,2)").cast("string")
    return F.when(a.isNull(), None).otherwise(F.concat(F.lit(CURRENCY_PREFIX), digits))


def is_blank(text: Column | str) -> Column:
    """True when the text is null or holds only white space, no-break and other Unicode spaces included."""
    t = _col(text)
    return t.isNull() | ~t.rlike(r"(?U)[^\s\x1c-\x1f]")


def doc_date_from_text(text: Column | str) -> Column:
    """Date from the first 10 characters (``yyyy-MM-dd``); any time part is ignored.

    Null when the text does not start with a valid calendar date (``31/12/2024``,
    ``2024-02-30`` and month 13 are all null).
    """
    t = _col(text)
    head = F.substring(t, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
