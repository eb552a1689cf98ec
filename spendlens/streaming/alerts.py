"""Alerts for new documents far above the usual amount, raised while pages land.

Every readable page counts by itself. Alerts are made distinct in streaming state, which holds only
alerts. Each micro-batch compares its few alerts with the store and commits the new ones as one table, so a restart neither
repeats nor misses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.drilldown import flag_outliers, outlier_baseline
from spendlens.plans.commits import CommitLog
from spendlens.schemas import EXPENSE_COLUMNS, EXPENSES
from spendlens.streaming.feed import issue_new, issued
from spendlens.streaming.source import landed_documents, read_pages_stream


def outlier_documents(landed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Distinct documents of ``landed`` pages above the baseline's limit."""
    above = flag_outliers(landed_documents(landed), None, baseline=baseline).where("is_outlier")
    return above.select(*EXPENSE_COLUMNS).dropDuplicates()


def run_outlier_alerts(
    spark: SparkSession, source: str, ledger: DataFrame, stored: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Stream everything landed now (``availableNow``) and return all alerts raised so far.

    The limit is taken from ``ledger`` once, when the stream starts.
    """
    baseline = outlier_baseline(ledger)
    fixed = spark.createDataFrame(baseline.collect(), baseline.schema)  # one row
    log = CommitLog(spark, out_dir)
    query = (
        outlier_documents(read_pages_stream(spark, source), fixed)
        .writeStream.foreachBatch(issue_new(log, "alerts", stored))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return issued(log, "alerts", spark.createDataFrame([], EXPENSES))
