"""Row positions over large ordered sets without gathering them into one task.

``Window.orderBy(...)`` with no partition key moves every row into a single partition.
:func:`positions` gives the same ``row_number`` by range-partitioning the rows on the order
keys, numbering each partition by itself and adding the number of rows in the partitions
before it.

Range limits come from random samples, so a second evaluation may split the rows
differently. The partitioned rows are therefore written once to the checkpoint folder;
the rows and the counts of each partition are both read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.plans.workspace import ensure_checkpoint_dir


def positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = ``start`` + the row's index in ``order`` within its ``partition_by`` group.

    Rows that tie on ``order`` get distinct positions in no particular order. Null groups count as one group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(partition_by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc() for g in groups] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid", *groups).agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_at"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_pid") == F.col("_at")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    # Without groups the offsets have one row per partition, a fixed bound: broadcast them.
    joined = ranged.join(F.broadcast(offsets) if not groups else offsets, same)
    # Within a partition the ids of consecutive rows differ by one.
    position = F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(start)
    return joined.select(*df.columns, position.cast("long").alias(name))
