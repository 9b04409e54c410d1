"""Analyze query plan logs for sorts that spill, or are predicted to spill, to disk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.json_trees import NodeField, parse_tree_nodes
from forumlake.functions.text import format_size
from forumlake.operators.ordering import running
from forumlake.sources.scratch import stage

MEMORY_BUDGET_BYTES = 64 * 1024 * 1024

# Keys and values used in the plan log and its JSON documents.
ESTIMATED, ACTUAL = "estimated", "actual"
ROOT_KEY, CHILDREN_KEY = "Plan", "Plans"
FULL_SORT = "Sort"
INCREMENTAL_SORT = "Incremental Sort"
ON_DISK = "Disk"
UNKNOWN_TYPE = "?"
NODE_TYPE = NodeField("Node Type", "node_type", str)
SIZE_FIELDS = (
    NODE_TYPE,
    NodeField("Plan Rows", "plan_rows", int),
    NodeField("Plan Width", "plan_width", int),
)
COST_FIELDS = (
    NodeField("Startup Cost", "startup_cost", float),
    NodeField("Total Cost", "total_cost", float),
)
SORT_METHOD = NodeField("Sort Method", "sort_method", str)
SPACE_TYPE = NodeField("Sort Space Type", "sort_space_type", str)
SPACE_USED = NodeField("Sort Space Used", "sort_space_used", float)


def flatten_plans(entries: DataFrame) -> DataFrame:
    """Return one row per plan node, with its entry's columns, position, type, sizes and costs."""
    nodes = parse_tree_nodes(
        F.col("plan"), ROOT_KEY, CHILDREN_KEY, SIZE_FIELDS + COST_FIELDS
    )
    return _replace_plan_with_nodes(entries, F.inline(nodes))


def estimate_sort_sizes(
    entries: DataFrame, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Return the sorts in estimated plans, with their planned size and an ``over_budget`` flag."""
    sorts_df = _get_sorts(entries, ESTIMATED, *COST_FIELDS)
    return _build_sort_report(
        sorts_df,
        format_size(F.col("sort_bytes")).alias("size_text"),
        (F.col("sort_bytes") > budget).alias("over_budget"),
    )


def classify_sort_outcomes(
    entries: DataFrame, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Return the sorts in actual plans, with a ``verdict`` comparing predicted and actual spill."""
    spill_predicted = F.col("sort_bytes") > budget
    verdict = (
        F.when(spill_predicted & _is_spilled(), "hit")
        .when(spill_predicted, "false_alarm")
        .when(_is_spilled(), "missed")
        .otherwise("in_memory")
    )
    sorts_df = _get_sorts(entries, ACTUAL, SORT_METHOD, SPACE_TYPE, *COST_FIELDS)
    return _build_sort_report(sorts_df, SORT_METHOD.name, SPACE_TYPE.name).withColumn(
        "verdict", verdict
    )


def find_spill_boundaries(
    entries: DataFrame, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Return each run's lowest batch label with a predicted spill and with an observed spill."""

    def min_batch_label(plan_type: str, condition: Column) -> Column:
        is_match = (F.col("plan_type") == plan_type) & condition
        return F.min(F.when(is_match, F.col("batch_label")))

    first_predicted = F.col("first_predicted")
    first_observed = F.col("first_observed")
    verdict = (
        F.when(first_predicted.eqNullSafe(first_observed), "match")
        .when(first_observed.isNull() | (first_predicted < first_observed), "early")
        .otherwise("late")
    )
    run_entries_df = entries.where(F.col("runid").isNotNull())
    return (
        _replace_plan_with_nodes(
            run_entries_df, F.inline_outer(_extract_sort_nodes(SPACE_TYPE))
        )
        .groupBy("runid")
        .agg(
            min_batch_label(ESTIMATED, _exceeds_budget(budget)).alias(
                "first_predicted"
            ),
            min_batch_label(ACTUAL, _is_spilled()).alias("first_observed"),
        )
        .withColumn("verdict", verdict)
    )


def detect_plan_shape_changes(entries: DataFrame) -> DataFrame:
    """Compare the latest estimated plan per run and batch label with the previous label's plan.

    A plan's shape is its sequence of levels and node types in depth-first order, which uniquely
    identifies the ordered tree. ``types_gained`` and ``types_lost`` list the node types whose
    counts increased or decreased. The comparison columns are null for a run's lowest label.
    """
    estimated_df = entries.where(F.col("plan_type") == ESTIMATED).dropna(
        subset=["runid", "grouping"]
    )
    nodes = parse_tree_nodes(F.col("plan"), ROOT_KEY, CHILDREN_KEY, [NODE_TYPE])
    node_types = F.transform(
        "nodes", lambda node: F.coalesce(node.node_type, F.lit(UNKNOWN_TYPE))
    )
    shape = F.struct(
        F.col("nodes.node_level").alias("levels"), node_types.alias("types")
    )
    latest_df = stage(
        _replace_plan_with_nodes(estimated_df, F.explode(F.array(nodes)).alias("nodes"))
        .where(F.col("nodes").isNotNull())
        .groupBy("runid", "batch_label")
        .agg(
            F.max("plan_id").alias("plan_id"), F.max_by(shape, "plan_id").alias("shape")
        )
    )
    lag_cols = {"prev_label": F.col("batch_label"), "prev_shape": F.col("shape")}
    current_types = F.col("shape.types")
    prev_types = F.col("prev_shape.types")
    return running(latest_df, ["runid"], ["batch_label"], previous=lag_cols).select(
        *("runid", "batch_label", "plan_id"),
        F.size(current_types).cast("bigint").alias("node_count"),
        "prev_label",
        (F.col("shape") != F.col("prev_shape")).alias("shape_changed"),
        _list_increased_node_types(current_types, prev_types).alias("types_gained"),
        _list_increased_node_types(prev_types, current_types).alias("types_lost"),
    )


def daily_spill_counts(
    entries: DataFrame, budget: int = MEMORY_BUDGET_BYTES
) -> DataFrame:
    """Count actual plans per day: entries, parse failures, sorts, predicted and observed spills."""
    actual_df = entries.where(
        (F.col("plan_type") == ACTUAL) & F.col("creationdate").isNotNull()
    )
    parsed_df = _replace_plan_with_nodes(
        actual_df, _extract_sort_nodes(SPACE_TYPE).alias("nodes")
    )
    spill_predicted = F.coalesce(_exceeds_budget(budget), F.lit(False))
    return (
        parsed_df.withColumn("is_unreadable", F.col("nodes").isNull())
        .select("*", F.posexplode_outer("nodes").alias("place", "node"))
        .select("creationdate", "is_unreadable", "place", "node.*")
        .groupBy(F.col("creationdate").cast("date").alias("log_day"))
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("entries"),
            F.count_if("is_unreadable").alias("unreadable"),
            F.count("place").alias("sorts"),
            F.count_if(spill_predicted).alias("predicted"),
            F.count_if(_is_spilled()).alias("spilled"),
            F.count_if(_is_spilled() & ~spill_predicted).alias("missed"),
        )
    )


def get_measured_sorts(entries: DataFrame) -> DataFrame:
    """Return full sorts in actual plans with positive estimates and a known ``spilled`` outcome."""
    sorts_df = _get_sorts(entries, ACTUAL, SPACE_TYPE, SPACE_USED)
    return sorts_df.where(
        (F.col("node_type") == FULL_SORT)
        & (F.col("plan_rows") > 0)
        & (F.col("plan_width") > 0)
        & F.col(SPACE_TYPE.name).isNotNull()
    ).withColumn("spilled", _is_spilled())


def _list_increased_node_types(types: Column, baseline_types: Column) -> Column:
    def count(values: Column, target: Column) -> Column:
        return F.size(values) - F.size(F.array_remove(values, target))

    all_types = F.array_sort(F.array_union(types, baseline_types))
    return F.array_join(
        F.filter(all_types, lambda t: count(types, t) > count(baseline_types, t)), ","
    )


def _extract_sort_nodes(*fields: NodeField) -> Column:
    sort_filter = NODE_TYPE.key, (FULL_SORT, INCREMENTAL_SORT)
    return parse_tree_nodes(
        F.col("plan"), ROOT_KEY, CHILDREN_KEY, SIZE_FIELDS + fields, sort_filter
    )


def _replace_plan_with_nodes(entries: DataFrame, nodes: Column) -> DataFrame:
    renamed_df = entries.withColumnsRenamed(
        {"id": "plan_id", "grouping": "batch_label"}
    )
    return renamed_df.select("*", nodes).drop("plan")


def _get_sorts(entries: DataFrame, plan_type: str, *fields: NodeField) -> DataFrame:
    plans_df = entries.where(F.col("plan_type") == plan_type)
    sorts_df = _replace_plan_with_nodes(
        plans_df, F.inline(_extract_sort_nodes(*fields))
    )
    return sorts_df.withColumn("sort_bytes", F.try_multiply("plan_rows", "plan_width"))


def _build_sort_report(sorts_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    size_cols, cost_cols = (
        [field.name for field in fields] for fields in (SIZE_FIELDS, COST_FIELDS)
    )
    id_cols = ["plan_id", "node_path", "batch_label", "node_level"]
    return sorts_df.select(*id_cols, *size_cols, "sort_bytes", *extra_cols, *cost_cols)


def _is_spilled() -> Column:
    return F.col(SPACE_TYPE.name) == ON_DISK


def _exceeds_budget(budget: int) -> Column:
    """Check the planned size as a double, because ``sort_bytes`` is null on bigint overflow."""
    return F.col("plan_rows").cast("double") * F.col("plan_width") > budget
