"""Reading landed pages as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import schemas
from spendlens.operators.ingest import normalize_expenses
from spendlens.sources import pages


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder; a single Parquet file is turned into a one-name glob
    (``{name}``) over its folder, which matches exactly that file.
    """
    head, tail = os.path.split(path.rstrip("/"))
    if tail.endswith(".parquet") and "{" not in tail:
        return f"{head}/{{{tail}}}"
    return path


def read_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(schemas.RAW_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def landed_documents(landed: DataFrame) -> DataFrame:
    """Expense rows of landed pages, each readable page counting by itself, whenever it lands."""
    readable = pages.parse_pages(landed.where("member_id is not null")).withColumn("kept", ~F.col("terminal"))
    return normalize_expenses(pages.expense_fields(pages.records_of(readable)))
