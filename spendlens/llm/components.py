"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Links are rewritten in rounds until each node points at its component's smallest node:
    first every node passes its smallest neighbour to its larger neighbours, then to the
    smaller ones. The number of rounds grows with the logarithm of the longest path. No step gathers a
    node's neighbours: minima are partial aggregates, and the joins split large keys. No side of
    a join is broadcast, so the driver's memory does not depend on the number of links. Each
    round is written under ``folder`` (shared storage), so a lost executor costs one round.
    """
    spark = links.sparkSession
    links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).where(
        "node != parent"
    ).distinct().write.parquet(f"{folder}/0")
    current, before, turn = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select("node", F.col("parent").alias("component")).unionByName(
                current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
            )
        before, turn = state, turn + 1
        _to_smaller(_to_larger(current)).write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")


def _to_larger(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
    return (
        links.withColumnRenamed("parent", "hub")
        .hint("merge")
        .join(least.withColumnRenamed("node", "hub"), "hub")
        .select("node", F.col("least").alias("parent"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    others = links.hint("merge").join(least, "node").where("parent != least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return others.unionByName(least.select("node", F.col("least").alias("parent"))).distinct()
