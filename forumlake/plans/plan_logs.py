"""Jobs that analyze database query plan logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import models, plan_logs
from forumlake.operators.plan_logs import MEMORY_BUDGET_BYTES
from forumlake.plans.defaults import MODEL_SPLIT_TIME
from forumlake.sources.tables import read_table


def plan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every logged plan into one row per node."""
    plans_df = read_table(spark, data_dir, "exec_plans").select("id", "plan")
    return plan_logs.flatten_plans(plans_df)


def sort_size_report(
    spark: SparkSession, data_dir: str, *, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """List the sort nodes in estimated plans and flag those that exceed the memory budget."""
    return plan_logs.estimate_sort_sizes(
        read_table(spark, data_dir, "exec_plans"), budget
    )


def sort_outcome_report(
    spark: SparkSession, data_dir: str, *, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Compare predicted and observed disk spills for each sort node in actual plans."""
    return plan_logs.classify_sort_outcomes(
        read_table(spark, data_dir, "exec_plans"), budget
    )


def spill_boundary_per_run(
    spark: SparkSession, data_dir: str, *, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Compare the batch sizes of the first predicted and first observed spill in each run."""
    return plan_logs.find_spill_boundaries(
        read_table(spark, data_dir, "exec_plans"), budget
    )


def plan_shape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each run's estimated plan shape and node types as batch size grows."""
    return plan_logs.detect_plan_shape_changes(
        read_table(spark, data_dir, "exec_plans")
    )


def spill_classifier(
    spark: SparkSession, data_dir: str, *, split: datetime = MODEL_SPLIT_TIME
) -> DataFrame:
    """Train on plans before ``split`` to predict sort spills from planner estimates alone."""
    return models.predict_spills(read_table(spark, data_dir, "exec_plans"), split)


def sort_space_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of actual sort space usage on estimated row count and row width."""
    return models.fit_sort_space(read_table(spark, data_dir, "exec_plans"))
