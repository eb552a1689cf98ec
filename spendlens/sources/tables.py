"""Scans of the stored tables with their declared schemas.

Reading with an explicit schema skips inference and makes the column types part of
the loader's interface rather than a property of whichever file is read first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a directory of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_members(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MEMBERS).parquet(path)


def read_expenses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EXPENSES).parquet(path)


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_PAGES).parquet(path)


def read_party_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PARTY_TERMS).parquet(path)


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three tables of the loader, keyed by name."""
    return {
        "members": read_members(spark, table_path(tables_dir, "members")),
        "expenses": read_expenses(spark, table_path(tables_dir, "expenses")),
        "raw_pages": read_raw_pages(spark, table_path(tables_dir, "raw_pages")),
    }
