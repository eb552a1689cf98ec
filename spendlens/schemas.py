"""Explicit schemas of the stored and derived tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("state", T.StringType()),
])

EXPENSES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("doc_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("category", T.StringType()),
])

RAW_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PARTY_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("party", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

LEDGER = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("doc_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("member_label", T.StringType()),
    T.StructField("month", T.StringType()),
])

EXPENSE_COLUMNS = [f.name for f in EXPENSES.fields]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
