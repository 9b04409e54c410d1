"""Tests that range-partitioned running aggregates match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlake.operators.ordering import dense_rank, add_row_numbers, running
from forumlake.sources.scratch import stage, stage_with_ids
from tests.support import collect_multiset, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: half the keys are 0, a quarter null; times repeat and can be null."""
    row_id = F.col("id")
    return stage(
        spark.range(6000).select(
            "id",
            F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 50).alias("key"),
            F.when(row_id % 13 > 0, F.pmod(F.hash("id"), 700)).alias("time"),
            (row_id % 7 - 3).alias("amount"),
            F.when(row_id % 900 == 0, row_id).alias("rare"),
        )
    )


def test_running_aggregates_carry_across_partitions(rows):
    result_df = running(
        rows,
        ["key"],
        ["time", "id"],
        {"total": F.col("amount")},
        {"seen": F.col("rare")},
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.sum("amount").over(window),
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_multiset(result_df) == collect_multiset(
        expected_df.toDF(*result_df.columns)
    )


def test_skewed_key_is_spread_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = running(rows, ["key"], ["time", "id"], {"place": F.lit(1)})
        partition_sizes = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("place").alias("rows")
        )
        assert max(row.rows for row in partition_sizes.collect()) < rows.count() / 3


def test_rows_are_numbered_with_nulls_last(rows):
    window = Window.partitionBy(F.col("id") < 0).orderBy(F.asc_nulls_last("time"), "id")
    expected_df = rows.withColumn("n", F.row_number().over(window))
    assert collect_multiset(
        add_row_numbers(rows, ["time", "id"], "n")
    ) == collect_multiset(expected_df)


def test_ties_share_a_dense_rank(rows):
    staged_df = stage_with_ids(rows.select("key", "time"))
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("time"))
    expected_df = staged_df.withColumn("n", F.dense_rank().over(window))
    assert collect_multiset(
        dense_rank(staged_df, ["key"], ["time"], "n")
    ) == collect_multiset(expected_df)
