"""Round-robin assignment of sorted keys to evenly sized batches, for several batch sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.families import (
    get_family_events,
    get_family_members,
    rank_event_times,
)
from forumlake.operators.frames import unpivot_values
from forumlake.operators.joins import join_few_matches, join_hot_keys
from forumlake.operators.ordering import add_row_numbers
from forumlake.sources.scratch import ROW_ID, stage, stage_with_ids

# Number of batches per label, ordered from the smallest batch size to the largest.
BATCH_DIVISORS = {"G1": 300_000, "G2": 30_000, "G3": 3_000, "G4": 300, "G5": 150}


def assign_thread_batches(
    threads: DataFrame, divisors: Mapping[str, int] = BATCH_DIVISORS
) -> DataFrame:
    """Return one row per distinct ``parentid`` and ``batch_label``, with a 1-based ``batch_no``."""
    row_index = F.col("rank") - 1
    batch_numbers = {
        label: (row_index % count + 1).cast("int") for label, count in divisors.items()
    }
    ranked = add_row_numbers(threads, ["parentid"], "rank")
    return ranked.select(
        "parentid", unpivot_values(batch_numbers, "batch_label", "batch_no")
    )


def get_largest_batches(assignments: DataFrame) -> DataFrame:
    """Return each label's largest batch. Round-robin starts at batch 1, so none is larger."""
    return assignments.where(F.col("batch_no") == 1)


def list_batches(assignments: DataFrame) -> DataFrame:
    """Return one row per batch with its sorted ``parents``. For joins, use ``assignments``."""
    return assignments.groupBy("batch_label", "batch_no").agg(
        F.count("*").alias("parent_count"),
        F.sort_array(F.collect_list("parentid")).alias("parents"),
    )


def rank_batch_history(
    history: DataFrame, posts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each label's thread history, with event times ranked within a thread as ``rwn``.

    Each thread is ranked once regardless of how many labels include it, and the post text
    columns are joined last.
    """
    labels = stage(
        assignments.groupBy("parentid").agg(
            F.collect_list("batch_label").alias("labels")
        )
    )
    members = get_family_members(posts, ["posttypeid", "title", "body"])
    members = stage(
        join_few_matches(members, labels, ["parentid"], "inner", unique_by=["postid"])
    )
    events = stage_with_ids(
        get_family_events(history, members.select("parentid", "postid"), few=True)
    )
    ranked = rank_event_times(events, "rwn")
    post_details = members.drop("parentid")
    joined = join_hot_keys(
        ranked, post_details, ["postid"], "inner", unique_by=[ROW_ID], source=events
    )
    return joined.select(
        F.explode("labels").alias("batch_label"),
        *events.drop("postid", ROW_ID).columns,
        "posttypeid",
        "title",
        "body",
        "rwn",
    )
