"""Group post history by family: a question and its answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import CREATION_TYPES, thread_key, has_history_type
from forumlake.operators.joins import join_few_matches, join_hot_keys
from forumlake.operators.ordering import dense_rank
from forumlake.sources.scratch import ROW_ID, stage, stage_with_ids


def get_family_members(
    posts: DataFrame, columns: Sequence[str] = ("posttypeid",)
) -> DataFrame:
    """Select each post's family key as ``parentid``, its ID as ``postid``, and ``columns``."""
    return posts.select(
        thread_key().alias("parentid"), F.col("id").alias("postid"), *columns
    )


def get_distinct_families(posts: DataFrame) -> DataFrame:
    """Return one ``parentid`` per family, whether or not a post with that ID exists."""
    return posts.select(thread_key().alias("parentid")).distinct()


def get_family_events(
    history: DataFrame, members: DataFrame, few: bool = False
) -> DataFrame:
    """Join history rows, without their text, to the post columns in ``members``.

    Set ``few`` when ``members`` is a materialized table holding a small subset of all posts, to
    avoid shuffling the history of the other posts.
    """
    history_df = history.select(
        F.col("id").alias("history_id"), "creationdate", "postid", "posthistorytypeid"
    )
    post_columns = [
        column for column in members.columns if column not in ("parentid", "postid")
    ]
    join_fn = join_few_matches if few else join_hot_keys
    events = join_fn(
        history_df, members, ["postid"], "inner", unique_by=(), source=history_df
    )
    return events.select("parentid", *history_df.columns, *post_columns)


def filter_families_with_event(
    history: DataFrame, members: DataFrame, history_types: Sequence[int]
) -> DataFrame:
    """Return all events of the families in which any post has an event of ``history_types``.

    Matching families are found first, so a rare type joins only a small part of the history.
    """
    matching_events = get_family_events(
        history.where(has_history_type(*history_types)), members
    )
    families = stage(matching_events.select("parentid").distinct())
    matching_members = join_hot_keys(
        members, families, ["parentid"], "left_semi", unique_by=["postid"]
    )
    return get_family_events(history, stage(matching_members), few=True)


def rank_event_times(events: DataFrame, rank_column: str) -> DataFrame:
    """Dense-rank event times within each family, nulls last. ``events`` must have row IDs."""
    return dense_rank(events, ["parentid"], ["creationdate"], rank_column)


def rank_family_events(events: DataFrame) -> DataFrame:
    """Keep families that have a creation event, and dense-rank their events by time as ``grp``."""
    events = stage_with_ids(events)
    has_start = F.bool_or(has_history_type(*CREATION_TYPES)).alias("has_start")
    incomplete_families = stage(
        events.groupBy("parentid").agg(has_start).where(~F.col("has_start"))
    )
    valid_events = join_hot_keys(
        events, incomplete_families, ["parentid"], "left_anti", unique_by=[ROW_ID]
    )
    return rank_event_times(valid_events, "grp").drop(ROW_ID)
