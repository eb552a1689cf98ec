"""A feed of newly published documents, issued while their pages land.

Streaming state remembers every document code seen, so a document is issued once, with the record that came
first. Each micro-batch is then compared with the stored expenses through its own few codes, and written as one
committed table: a batch that is run again after a failure neither repeats nor misses a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.ingest import high_water_marks, insert_absent
from spendlens.plans.commits import CommitLog
from spendlens.schemas import EXPENSE_COLUMNS, EXPENSES
from spendlens.streaming.source import landed_documents, read_pages_stream


def issue_new(
    log: CommitLog, kind: str, stored: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda new: new
) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that commits the rows whose ``doc_id`` is not stored, once for each batch."""

    def issue(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(kind, str(batch_id)):
            return
        # Written first, as the comparison with the store reads the batch twice.
        seen = log.path("seen", "batch", str(batch_id))
        batch.write.mode("overwrite").parquet(seen)
        log.write_once(kind, "batch", str(batch_id), finish(insert_absent(log.spark.read.schema(EXPENSES).parquet(seen), stored)))

    return issue


def issued(log: CommitLog, kind: str, nothing: DataFrame) -> DataFrame:
    """All rows committed by :func:`issue_new`, or ``nothing``."""
    batches = [log.path(kind, "batch", ident) for ident in log.ids(kind)]
    return log.spark.read.schema(nothing.schema).parquet(*batches) if batches else nothing


def run_document_feed(
    spark: SparkSession, source: str, stored: DataFrame, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Issue the documents of all pages landed now that ``stored`` lacks, and return everything issued so far.

    ``late`` marks documents dated on or before their member's latest stored date, which a load would pass over. Those
    dates are taken once, when the feed first starts.
    """
    log = CommitLog(spark, out_dir)
    marks = log.write_table_once("marks", "at", "start", high_water_marks(stored))

    def with_late(new: DataFrame) -> DataFrame:
        late = F.coalesce(F.col("doc_date") <= F.col("mark"), F.lit(False))
        return new.join(marks, "member_id", "left").select(*EXPENSE_COLUMNS, late.alias("late"))

    query = (
        landed_documents(read_pages_stream(spark, source, max_files_per_trigger))
        .select(*EXPENSE_COLUMNS)
        .dropDuplicates(["doc_id"])
        .writeStream.foreachBatch(issue_new(log, "documents", stored, with_late))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return issued(log, "documents", spark.createDataFrame([], EXPENSES).withColumn("late", F.lit(False)))
