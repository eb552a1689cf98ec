"""The audit list: every stored document that some check speaks against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.ranking import positions
from spendlens.plans import analytics, ingestion
from spendlens.schemas import EXPENSE_COLUMNS
from spendlens.sources.tables import read_expenses, table_path


def worklist(stored: DataFrame, checks: dict[str, DataFrame]) -> DataFrame:
    """Documents of ``stored`` whose ``doc_id`` is in the result of a check, those with most reasons first, then the largest.

    ``checks`` maps the name of each reason to its documents.
    """
    named = [codes.select("doc_id", F.lit(name).alias("reason")) for name, codes in checks.items()]
    flagged = named[0]
    for codes in named[1:]:
        flagged = flagged.unionByName(codes)
    reasons = flagged.groupBy("doc_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    found = stored.join(reasons, "doc_id").select(*EXPENSE_COLUMNS, "reasons")
    return positions(found, [F.size("reasons").desc(), F.col("amount").desc_nulls_last(), F.col("doc_id").asc()])


def audit_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that are outliers, claimed twice, in conflict with landed versions, or without a member."""
    return worklist(
        read_expenses(spark, table_path(tables_dir, "expenses")),
        {
            "outlier": analytics.outlier_documents_all_members(spark, tables_dir),
            "repeated_claim": ingestion.double_counted_claims(spark, tables_dir).select(F.explode("doc_ids").alias("doc_id")),
            "conflict": ingestion.doc_id_conflicts(spark, tables_dir),
            "orphan": analytics.orphan_expenses(spark, tables_dir),
        },
    )
