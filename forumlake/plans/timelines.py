"""Jobs on post family history: timelines, closed intervals, and benchmark batches."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.posts import REOPEN_TYPE
from forumlake.operators import batches, cycles, families
from forumlake.operators.milestones import GAP_DAYS, enrich_milestones, find_milestones
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table, read_tables


def reopened_family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter post history to the families in which any post was reopened."""
    history, posts = _read_history_and_posts(spark, data_dir)
    members = families.get_family_members(posts, ["posttypeid", "owneruserid"])
    return families.filter_families_with_event(history, members, [REOPEN_TYPE])


def reopened_family_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events of reopened families that have a start event, dense-ranked by timestamp."""
    return families.rank_family_events(reopened_family_history(spark, data_dir))


@short_lived_scratch()
def reopened_timeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_days: int = GAP_DAYS,
) -> DataFrame:
    """Save each reopened family's ordered milestones, enriched with post text and type names."""
    milestones = find_milestones(
        reopened_family_history(spark, data_dir), gap_days, ties="fork"
    )
    lookups = read_tables(spark, data_dir, ["posts", "posthistorytypes", "posttypes"])
    timeline = enrich_milestones(milestones, *lookups.values())
    return Store.open(spark, out_dir, "timeline").save("reopened_timeline", timeline)


def family_milestones_latest(
    spark: SparkSession, data_dir: str, *, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return each family's milestones, measuring gaps from the latest milestone only."""
    return _build_all_milestones(spark, data_dir, gap_days, "latest")


def family_milestones_forked(
    spark: SparkSession, data_dir: str, *, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return each family's milestones, forking the gap calculation on timestamp ties.

    An event with the same timestamp as a reset keeps earlier gap start dates active.
    """
    return _build_all_milestones(spark, data_dir, gap_days, "fork")


def close_reopen_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each question's close and reopen events, counting the days and edits in between."""
    return cycles.compute_closed_intervals(*_read_history_and_posts(spark, data_dir))


def family_batch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sorted families round-robin to batches of five sizes, one row per family and size."""
    return batches.assign_thread_batches(
        families.get_distinct_families(read_table(spark, data_dir, "posts"))
    )


def family_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sorted families round-robin to batches of five sizes, one row per batch."""
    return batches.list_batches(family_batch_members(spark, data_dir))


def largest_family_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest family batch in each size tier, as input for scaling benchmarks."""
    largest_batches = batches.get_largest_batches(family_batch_members(spark, data_dir))
    return batches.list_batches(largest_batches).drop("batch_no")


def largest_family_batch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each size tier's largest batch as one row per family, which scales to any size."""
    largest_batches = batches.get_largest_batches(family_batch_members(spark, data_dir))
    return largest_batches.select("batch_label", "parentid")


def batch_ranked_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the distinct families, and rank the history of each size tier's largest batch by time."""
    history, posts = _read_history_and_posts(spark, data_dir)
    store = Store.open(spark, out_dir, "families")
    saved_families = store.save("families", families.get_distinct_families(posts))
    largest_batches = batches.get_largest_batches(
        batches.assign_thread_batches(saved_families)
    )
    return batches.rank_batch_history(history, posts, largest_batches)


def _build_all_milestones(
    spark: SparkSession, data_dir: str, gap_days: int, ties: Literal["fork", "latest"]
) -> DataFrame:
    history, posts = _read_history_and_posts(spark, data_dir)
    dated_history = history.dropna(subset="creationdate")
    events = families.get_family_events(
        dated_history, families.get_family_members(posts)
    )
    columns = [
        "history_id",
        "parentid",
        "creationdate",
        "postid",
        "posthistorytypeid",
        "reason",
    ]
    return find_milestones(events, gap_days, ties).select(columns).distinct()


def _read_history_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posthistory"), read_table(
        spark, data_dir, "posts"
    )
