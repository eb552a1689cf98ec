"""Column expressions shared by the operators (all built-in Spark functions)."""

from spendlens.functions.columns import (
    doc_date_from_text,
    is_blank,
    member_label,
    money_sum,
    money_text,
    month_key,
    ratio,
)

__all__ = [
    "doc_date_from_text",
    "is_blank",
    "member_label",
    "money_sum",
    "money_text",
    "month_key",
    "ratio",
]
