"""Skew-resistant running aggregates and ranks.

A standard window function sorts each group in a single task. Here, groups that are large relative
to the table are range-partitioned into slices. Each slice is windowed separately and then combined
with the aggregates of the preceding slices. Sampling only determines the slice boundaries, so the
results are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumlake.operators.joins import join_hot_keys, join_lookup
from forumlake.session import get_shuffle_partitions
from forumlake.sources.scratch import ROW_ID, stage

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

# Below this size, sorting a group in one task is faster than slicing it.
MIN_SLICE_ROWS = 32_768

# Approximate cap on slices per table, regardless of table size. This bounds both broadcasts.
MAX_SLICES = 16_384

_SLICE = "_slice"
_BOUNDARIES = "_cuts"
_POSITION = "_position"
_GLOBAL_KEY = "_whole_table"


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and ordered by ``order_by``.

    Each expression in ``sums`` must be non-null and yields a cumulative sum that includes the
    current row. Each expression in ``previous`` yields its last non-null value before the current
    row. ``order_by`` sorts ascending with nulls first and must be unique within a group. ``rows``
    is scanned several times, so it should be a stored or staged table.
    """
    sums, previous = sums or {}, previous or {}
    boundaries_df = _compute_slice_boundaries(rows, keys, order_by)
    if boundaries_df is None:
        return _add_running_values(rows, keys, order_by, sums, previous)

    large_groups_df = _assign_slices(rows, boundaries_df, keys, order_by, "inner")
    slice_totals_df = large_groups_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_window = _build_cumulative_window(keys, [_SLICE], -1)
    carryover_df = slice_totals_df.select(
        *keys,
        _SLICE,
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.last(name, True).over(preceding_window).alias(f"_carried_{name}")
            for name in previous
        ),
    )
    sliced_df = _assign_slices(rows, boundaries_df, keys, order_by, "left")
    partial_df = _add_running_values(
        sliced_df, [*keys, _SLICE], order_by, sums, previous
    )
    joined_df = join_lookup(
        partial_df, F.broadcast(carryover_df), [*keys, _SLICE], "left", nulls_equal=True
    )
    return joined_df.select(
        *rows.columns,
        *(
            (F.col(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
            for name in sums
        ),
        *(F.coalesce(name, f"_carried_{name}").alias(name) for name in previous),
    )


def add_row_numbers(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add consecutive global row numbers from 1. ``order_by`` must be unique; nulls sort last."""
    single_group_df = rows.withColumn(_GLOBAL_KEY, F.lit(0))
    return _add_group_row_numbers(single_group_df, [_GLOBAL_KEY], order_by, name).drop(
        _GLOBAL_KEY
    )


def dense_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's dense rank by ``order_by`` within its group, starting at 1 with nulls last.

    ``rows`` must come from ``stage_with_ids`` so that hot keys can be spread across partitions.
    """
    join_keys = [*keys, *order_by]
    ranks_df = _add_group_row_numbers(
        rows.select(join_keys).distinct(), keys, order_by, name
    )
    return join_hot_keys(
        rows, ranks_df, join_keys, "inner", unique_by=[ROW_ID], nulls_equal=True
    )


def _add_group_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    null_flags = {f"_no_{column}": F.col(column).isNull() for column in order_by}
    nulls_last_order = [
        column for pair in zip(null_flags, order_by, strict=True) for column in pair
    ]
    numbered_df = running(
        stage(rows).withColumns(null_flags), keys, nulls_last_order, {name: F.lit(1)}
    )
    return numbered_df.drop(*null_flags)


def _build_cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _add_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    cumulative_window = _build_cumulative_window(keys, order_by, Window.currentRow)
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in sums.items()}
        | {
            name: F.last(value, True).over(preceding_window)
            for name, value in previous.items()
        }
    )


def _get_slice_count(rows: DataFrame) -> int:
    return min(
        get_shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES
    )


def _compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return sorted slice boundaries for each group larger than a slice, or None if no group is."""
    row_count = rows.count()
    if row_count <= MIN_SLICE_ROWS:
        return None
    stride = (
        max(row_count // _get_slice_count(rows), MIN_SLICE_ROWS) // SAMPLES_PER_SLICE
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    boundaries_df = stage(
        rows.sample(1 / stride, seed=0)
        .select(*keys, F.struct(*order_by).alias(_POSITION), row_number.alias("_place"))
        .where(F.col("_place") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(_POSITION)).alias(_BOUNDARIES))
    )
    return None if boundaries_df.isEmpty() else boundaries_df


def _assign_slices(
    rows: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Add each row's slice index: the number of boundaries at or before it, via binary search."""
    rows = join_lookup(rows, F.broadcast(boundaries_df), keys, how, nulls_equal=True)
    rows = rows.withColumns({_POSITION: F.struct(*order_by), _SLICE: F.lit(0)})
    slice_index = F.col(_SLICE)
    for power in reversed(range(_get_slice_count(rows).bit_length())):
        reaches_boundary = F.get(_BOUNDARIES, slice_index + (2**power - 1)) <= F.col(
            _POSITION
        )
        rows = rows.withColumn(
            _SLICE,
            F.when(reaches_boundary, slice_index + 2**power).otherwise(slice_index),
        )
    return rows.drop(_BOUNDARIES, _POSITION)
