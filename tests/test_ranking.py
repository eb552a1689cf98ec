"""Distributed positions equal a single-partition row_number."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.functions.ranking import positions
from spendlens.sources.tables import read_expenses, table_path


@pytest.mark.parametrize("num_partitions", [1, 7, 64])
def test_positions_equal_row_number(spark, odd, num_partitions):
    df = read_expenses(spark, table_path(odd, "expenses")).select("doc_id", "member_id", "amount")
    order = [F.col("amount").desc_nulls_last(), F.col("doc_id").asc()]
    got = positions(df, order, num_partitions=num_partitions).select("doc_id", "position")
    expected = df.select("doc_id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_grouped_positions_with_a_hot_group_equal_row_number(spark, odd):
    # Member 990101 holds about a tenth of the rows: its group spans several partitions.
    df = read_expenses(spark, table_path(odd, "expenses")).select("doc_id", "member_id", "doc_date")
    order = [F.col("doc_date").asc(), F.col("doc_id").asc()]
    got = positions(df, order, partition_by=["member_id"], start=0, num_partitions=16)
    w = Window.partitionBy("member_id").orderBy(*order)
    expected = df.select("doc_id", (F.row_number().over(w) - 1).alias("position"))
    assert sorted(map(tuple, got.select("doc_id", "position").collect())) == sorted(map(tuple, expected.collect()))


def test_many_groups_and_all_columns_lose_no_row(spark):
    # Made up: 50,000 rows in 40 groups with payload columns, ordered by a scrambled key.
    df = spark.range(50_000).select(
        (F.col("id") % 40).alias("run"), F.xxhash64("id").alias("key"), F.sha1(F.col("id").cast("string")).alias("payload")
    )
    got = positions(df, [F.col("key").asc()], partition_by=["run"], num_partitions=23)
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("run").orderBy("key")).cast("long"))
    assert got.columns == expected.columns
    assert got.count() == 50_000 and got.exceptAll(expected).isEmpty()
