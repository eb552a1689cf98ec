"""Running count of landed pages by run and response class.

A page row counts once even when an identical copy lands in a later micro-batch:
rows are deduplicated in streaming state on their key columns plus SHA-256 digests of
the body and error text (so the state holds ~100 bytes per page, not the page). No
watermark bounds that state, because late-landing copies must still be recognised; use
the RocksDB state store provider for large histories.

The stream keeps one count per (run, kind, status, member); each micro-batch folds
that complete table into the final figures and writes them as a snapshot, so the
latest snapshot is always the result over everything landed so far. The checkpoint
makes a restart neither lose nor recount rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.commits import CommitLog
from spendlens.streaming.source import read_pages_stream

DEDUP_KEY = ["run_id", "member_id", "page", "status", "fetched_at", "_body_digest", "_error_digest"]


def page_kind() -> F.Column:
    return F.when(F.col("member_id").isNull(), F.lit("roster")).otherwise(F.lit("expense"))


def distinct_page_counts(pages: DataFrame) -> DataFrame:
    """Streaming: count of distinct landed rows per (run_id, kind, status, member_id)."""
    return (
        pages.withColumn("_body_digest", F.sha2(F.col("body"), 256))
        .withColumn("_error_digest", F.sha2(F.col("error"), 256))
        .dropDuplicates(DEDUP_KEY)
        .withColumn("kind", page_kind())
        .groupBy("run_id", "kind", "status", "member_id")
        .agg(F.count("*").alias("pages"))
    )


def fold_status_counts(counts: DataFrame) -> DataFrame:
    """Batch: per (run_id, kind, status) pages and distinct non-null members."""
    return counts.groupBy("run_id", "kind", "status").agg(
        F.sum("pages").cast("long").alias("pages"), F.count("member_id").alias("members")
    )


def page_status_counts(raw_pages: DataFrame) -> DataFrame:
    """The same figures computed in batch over a static table."""
    digests = raw_pages.withColumn("_body_digest", F.sha2(F.col("body"), 256)).withColumn(
        "_error_digest", F.sha2(F.col("error"), 256)
    )
    counts = (
        digests.dropDuplicates(DEDUP_KEY)
        .withColumn("kind", page_kind())
        .groupBy("run_id", "kind", "status", "member_id")
        .agg(F.count("*").alias("pages"))
    )
    return fold_status_counts(counts)


def run_page_status_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything landed now (``availableNow``) and return the latest snapshot."""
    log = CommitLog(spark, out_dir)

    def publish(counts: DataFrame, batch_id: int) -> None:
        log.write_once("status", "batch", str(batch_id), fold_status_counts(counts))

    query = (
        distinct_page_counts(read_pages_stream(spark, source))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_status(spark, out_dir)


def latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    log = CommitLog(spark, out_dir)
    batches = log.ids("status")
    if not batches:
        empty = "run_id bigint, kind string, status int, pages bigint, members bigint"
        return spark.createDataFrame([], empty)
    return spark.read.parquet(log.path("status", "batch", batches[-1])).select("run_id", "kind", "status", "pages", "members")
