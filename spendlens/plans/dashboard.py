"""One dashboard refresh: every figure for a period, party filter and member selection.

The period is aggregated once to a member x month x category table, which is written
to the report folder (so later sections read a small table instead of the ledger).
Every figure that only needs sums and distinct names (headline figures, party
rankings, podium, member totals, breakdowns and series) is derived from it; row-level
sections (outliers and the detail listing) read only the selected members' rows.
The table has at most one row per member, month and category, whatever the number of
expense rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import drilldown, spending
from spendlens.operators.ledger import MAX_SELECTED, in_parties, in_period, select_members
from spendlens.plans.analytics import DEFAULT_MEMBER_IDS, labels_of, ledger
from spendlens.plans.workspace import new_workspace
from spendlens.sources.tables import read_members, table_path

CUBE_KEYS = ["member_id", "name", "party", "member_label", "month", "category"]


def period_cube(period: DataFrame) -> DataFrame:
    """Sums per (member, month, category) with the non-null amount count.

    The sum column is named ``amount`` so sum-based operators run on the table
    unchanged; a cell whose amounts are all null keeps a null sum.
    """
    return period.groupBy(*CUBE_KEYS).agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n_docs"), F.count("amount").alias("n_amounts")
    )


def dashboard_sections(
    led: DataFrame,
    cube: DataFrame,
    labels: Sequence[str],
    start: str | None = None,
    end: str | None = None,
    parties: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Every figure of the dashboard, keyed by section name."""
    baseline = drilldown.baseline_from_totals(
        cube.agg(F.sum("amount").alias("amount_sum"), F.sum("n_amounts").alias("amount_count"))
    )
    chosen = select_members(in_parties(cube, parties), labels, MAX_SELECTED)
    selected_rows = select_members(in_parties(in_period(led, start, end), parties), labels, MAX_SELECTED)
    return {
        "overview": spending.overview(cube),
        "party_ranking": spending.party_ranking(cube),
        "party_mean_vs_national": spending.party_mean_vs_national(cube),
        "top_members": spending.top_members(cube),
        "filter_options": drilldown.filter_options(led, cube, parties),
        "outlier_summary": drilldown.outlier_summary(selected_rows, None, baseline=baseline),
        "outlier_documents": drilldown.outlier_documents(selected_rows, None, baseline=baseline),
        "category_index": drilldown.category_index(led),
        "member_totals": drilldown.member_totals(chosen),
        "category_breakdown": drilldown.category_breakdown(chosen),
        "monthly_series": drilldown.monthly_series(chosen),
        "expense_detail": drilldown.expense_detail(selected_rows),
    }


def dashboard_report(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    parties: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every section of one refresh under ``out_dir``; returns (section, rows, path).

    Each refresh writes to a folder of its own; re-running it rewrites the same sections.
    """
    out_dir = (out_dir or new_workspace(spark, "dashboard")).rstrip("/")
    if labels is None:
        labels = labels_of(read_members(spark, table_path(tables_dir, "members")), DEFAULT_MEMBER_IDS)
    led = ledger(spark, tables_dir)
    period_cube(in_period(led, start, end)).write.mode("overwrite").parquet(f"{out_dir}/cube")
    cube = spark.read.parquet(f"{out_dir}/cube")
    index = []
    for section, df in dashboard_sections(led, cube, labels, start, end, parties).items():
        path = f"{out_dir}/{section}"
        df.write.mode("overwrite").parquet(path)
        index.append((section, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, rows bigint, path string")
