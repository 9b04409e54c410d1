"""Filter a post family's history to milestones: creation, closes, reopens and post-gap activity."""

from __future__ import annotations

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import (
    CLOSE_TYPE,
    CREATION_TYPES,
    REOPEN_TYPE,
    has_history_type,
    is_question,
)
from forumlake.operators.joins import hot_keys, join_hot_keys, filter_by_bloom
from forumlake.sources.scratch import ROW_ID, stage, stage_with_ids

GAP_DAYS = 90


def find_milestones(
    events_df: DataFrame,
    gap_days: int = GAP_DAYS,
    ties: Literal["fork", "latest"] = "fork",
) -> DataFrame:
    """Return the milestone rows of ``get_family_events``, each with a ``reason``.

    Families without a creation event are dropped. Each family's timestamps are processed in
    order, nulls last, and dated by rounding to the nearest midnight. The first timestamp emits
    the question's creation rows (``start``) and sets the milestone day. Later timestamps emit the
    question's creation, close and reopen rows (``reset``) and, once ``gap_days`` have passed
    since a milestone day, all other rows (``gap``). Every emitted row sets a new milestone day.

    ``ties`` controls timestamps that have both a reset and a non-reset row. With ``latest``, the
    new milestone day replaces the earlier ones. With ``fork``, the earlier ones also stay active.
    """
    if ties not in ("fork", "latest") or gap_days < 1:
        raise ValueError("ties must be 'fork' or 'latest', and gap_days positive")
    events_df = stage_with_ids(events_df)
    milestone_times_df = (
        _summarize_family_days(events_df, ties)
        .groupBy("parentid")
        .agg(
            F.collect_list("summary").alias("days"),
            F.bool_or("has_start").alias("has_start"),
        )
        .where("has_start")
        .select(
            "parentid",
            _find_milestone_times(F.sort_array("days"), gap_days).alias("marks"),
        )
    )
    event_time = F.col("creationdate")
    is_start = is_question() & has_history_type(*CREATION_TYPES)
    reason = (
        F.when(event_time.eqNullSafe(F.get("marks", 0)), F.when(is_start, "start"))
        .when(_is_reset_event(), "reset")
        .when(F.array_contains("marks", event_time), "gap")
    )
    return (
        join_hot_keys(
            events_df, milestone_times_df, ["parentid"], "inner", unique_by=[ROW_ID]
        )
        .withColumn("reason", reason)
        .drop("marks", ROW_ID)
        .where(F.col("reason").isNotNull())
    )


def enrich_milestones(
    milestones_df: DataFrame,
    posts_df: DataFrame,
    history_types_df: DataFrame,
    post_types_df: DataFrame,
) -> DataFrame:
    """Join post content and history and post type names onto the ``find_milestones`` output.

    Rows with unknown types are dropped, and all but the ``start`` rows are deduplicated. The
    result is ordered by family, time, post type and history type. Posts are prefiltered so that
    content is only shuffled for those with a milestone.
    """
    columns = [
        "parentid",
        "creationdate",
        "postid",
        "posthistorytypeid",
        "posttypeid",
        "reason",
    ]
    start_row_id = F.when(F.col("reason") == "start", F.col(ROW_ID)).alias("copy")
    milestones_df = stage_with_ids(milestones_df.select(columns))
    df = milestones_df.select(*columns, start_row_id).distinct()
    unique_by = df.columns
    post_cols = ["title", "owneruserid", "body", "tags"]
    lookups = {
        "posthistorytypeid": history_types_df.select(
            "id", F.col("type").alias("posthistorytype")
        ),
        "posttypeid": post_types_df.select("id", F.col("type").alias("posttype")),
        "postid": stage(
            filter_by_bloom(
                posts_df.select("id", *post_cols), "id", milestones_df.select("postid")
            )
        ),
    }
    find_hot_keys = cache(
        lambda: hot_keys(milestones_df, *([column] for column in lookups))
    )
    for column, lookup_df in lookups.items():
        join_keys = {"id": F.col(column)}
        df = join_hot_keys(
            df,
            lookup_df,
            join_keys,
            "inner",
            unique_by=unique_by,
            find_hot=find_hot_keys,
        )
    type_cols = ["posthistorytypeid", "posttypeid", "posthistorytype", "posttype"]
    return df.select(
        "parentid", "creationdate", "postid", *post_cols, *type_cols
    ).orderBy(
        "parentid", F.asc_nulls_last("creationdate"), "posttypeid", "posthistorytypeid"
    )


def _is_reset_event() -> Column:
    return is_question() & has_history_type(*CREATION_TYPES, CLOSE_TYPE, REOPEN_TYPE)


def _summarize_family_days(events_df: DataFrame, ties: str) -> DataFrame:
    """Aggregate events to one ``summary`` per family and day for ``_find_milestone_times``.

    Only a day's first timestamp can end a gap, because no milestone day is old enough after it.
    For the rest, it only matters whether any ``sets`` this day as a milestone day and whether any
    ``clears`` the earlier ones. The array collected per family is therefore bounded by the number
    of days rather than the number of events.
    """
    rounded_date = (F.col("creationdate") + F.expr("INTERVAL 12 HOURS")).cast("date")
    flags_df = events_df.select(
        "parentid",
        "creationdate",
        has_history_type(*CREATION_TYPES).alias("has_start"),
        _is_reset_event().alias("sets"),
        _is_reset_event().alias("clears"),
    )
    if ties == "fork":
        flags_df = flags_df.groupBy("parentid", "creationdate").agg(
            F.bool_or("has_start").alias("has_start"),
            F.bool_or("sets").alias("sets"),
            F.bool_and("clears").alias("clears"),
        )
    summary = F.struct(
        F.col("day").isNull().alias("undated"),
        F.col("day"),
        F.min("creationdate").alias("first_instant"),
        F.bool_or("sets").alias("sets"),
        F.bool_or("clears").alias("clears"),
    )
    return (
        flags_df.withColumn("day", F.unix_date(rounded_date))
        .groupBy("parentid", "day")
        .agg(summary.alias("summary"), F.bool_or("has_start").alias("has_start"))
    )


def _find_milestone_times(day_summaries: Column, gap_days: int) -> Column:
    """Return an array of a family's first timestamp followed by each timestamp that ends a gap."""

    def update_state(state: Column, summary: Column) -> Column:
        def is_recent(day: Column) -> Column:
            return summary["day"] - day < gap_days

        is_start_or_gap = (F.size(state["marks"]) == 0) | ~is_recent(
            F.get(state["running"], 0)
        )
        active_days = F.filter(
            state["running"], lambda day: is_recent(day) & ~summary["clears"]
        )
        return F.struct(
            _append_if(
                is_start_or_gap | summary["sets"], active_days, summary["day"]
            ).alias("running"),
            _append_if(is_start_or_gap, state["marks"], summary["first_instant"]).alias(
                "marks"
            ),
        )

    initial_state = F.struct(
        F.array().cast("array<int>").alias("running"),
        F.array().cast("array<timestamp_ntz>").alias("marks"),
    )
    return F.aggregate(
        day_summaries, initial_state, update_state, lambda state: state["marks"]
    )


def _append_if(condition: Column, values: Column, value: Column) -> Column:
    return F.when(condition, F.concat(values, F.array(value))).otherwise(values)
