"""Writers for the analysis table and the publication export.

Both are partitioned by month so that a month range reads only the matching folders.
Rows are range-partitioned by (month, doc_id) before the write: each task then holds a
contiguous slice of months and writes few files, and a busy month is spread over
several tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlens import schemas
from spendlens.operators.ledger import month_partition_condition


def _write_by_month(df: DataFrame, path: str) -> None:
    (
        df.repartitionByRange("month", "doc_id")
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write the ledger as Parquet partitioned by ``month``."""
    _write_by_month(ledger.select(*schemas.LEDGER_COLUMNS), path)


def read_ledger(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a ledger written by :func:`write_ledger`, only the month folders of ``[start, end]``."""
    ledger = spark.read.schema(schemas.LEDGER).parquet(path).select(*schemas.LEDGER_COLUMNS)
    return ledger.filter(month_partition_condition(start, end)) if start or end else ledger


EXPORT = T.StructType(
    schemas.LEDGER.fields
    + [T.StructField("amount_text", T.StringType()), T.StructField("amount_grouped", T.StringType())]
)
EXPORT_COLUMNS = [f.name for f in EXPORT.fields]


def write_export(export: DataFrame, path: str) -> None:
    """Write the publication export as Parquet partitioned by ``month``."""
    _write_by_month(export.select(*EXPORT_COLUMNS), path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT).parquet(path).select(*EXPORT_COLUMNS)
