"""The biggest spenders of an endless stream of expenses, in a summary of fixed size.

The summary holds at most ``COUNTERS`` members with a lower bound of their spend. When a micro-batch brings more, the
smallest counter that does not fit is taken off all of them, and members that reach zero leave. What was taken off is at most the
whole spend divided by ``COUNTERS + 1``, so it bounds what any member can have spent beyond their counter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.commits import CommitLog
from spendlens.schemas import EXPENSES
from spendlens.streaming.source import stream_path

#: Members in the summary; bounds are at most 1/401 of the whole apart.
COUNTERS = 400
#: Share of the whole, in thousandths, from which a member is listed.
LISTED = 6
#: The counter row without a member holds the whole spend and what was taken off.
SUMMARY = "member_id long, low decimal(38,2), whole decimal(38,2), slack decimal(38,2)"


def fold(spark: SparkSession, summary: list, batch: DataFrame, counters: int = COUNTERS) -> list[tuple]:
    """The summary rows after another batch of expenses. Only ``counters`` rows and one more reach the driver."""
    spent = batch.where("amount > 0 and member_id is not null").groupBy("member_id").agg(F.sum("amount").cast("decimal(38,2)").alias("low"))
    known = spark.createDataFrame([row[:2] for row in summary if row[0] is not None], "member_id long, low decimal(38,2)")
    merged = spent.unionByName(known).groupBy("member_id").agg(F.sum("low").alias("low")).persist()
    before = next((row for row in summary if row[0] is None), (None, None, Decimal(0), Decimal(0)))
    inside = sum((row[1] for row in summary if row[0] is not None), Decimal(0))
    whole = before[2] + (merged.agg(F.sum("low")).first()[0] or Decimal(0)) - inside
    top = merged.orderBy(F.desc("low"), "member_id").limit(counters + 1).collect()
    merged.unpersist()
    cut = top[counters].low if len(top) > counters else Decimal(0)
    kept = [(row.member_id, row.low - cut, None, None) for row in top[:counters] if row.low > cut]
    return [(None, None, whole, before[3] + cut), *kept]


def listed(summary: DataFrame) -> DataFrame:
    """Members with a notable share of the whole, with bounds of their spend."""
    total = summary.where("member_id is null").select(F.col("whole").alias("w"), F.col("slack").alias("s"))
    rows = summary.where("member_id is not null").crossJoin(F.broadcast(total)).where(F.col("low") * 1000 > F.col("w") * LISTED)
    return rows.select("member_id", "low", (F.col("low") + F.col("s")).cast("decimal(38,2)").alias("high"))


def run_top_spenders(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all expenses there are now and return the biggest spenders so far.

    Each micro-batch writes the summary after it as a committed table and starts from the one before, so a batch that is run again counts once.
    """
    log = CommitLog(spark, out_dir)

    def latest() -> DataFrame:
        ids = log.ids("summary")
        return spark.read.schema(SUMMARY).parquet(log.path("summary", "batch", ids[-1])) if ids else spark.createDataFrame([], SUMMARY)

    def count(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed("summary", str(batch_id)):
            rows = fold(spark, [tuple(row) for row in latest().collect()], batch)
            log.write_once("summary", "batch", str(batch_id), spark.createDataFrame(rows, SUMMARY).coalesce(1))

    reader = spark.readStream.schema(EXPENSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(stream_path(source))
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return listed(latest())
