"""Compute the intervals during which a question was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import (
    CLOSE_TYPE,
    EDIT_TYPES,
    REOPEN_TYPE,
    has_history_type,
    is_question,
)
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.ordering import running
from forumlake.sources.scratch import stage


def compute_closed_intervals(history: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the close time, reopen time and edits while closed, per question and ``cycle_no``.

    Questions start open. Close events while closed and reopen events while open are ignored.
    """
    is_close = has_history_type(CLOSE_TYPE)
    is_reopen = has_history_type(REOPEN_TYPE)
    is_edit = has_history_type(*EDIT_TYPES)
    order_by = ["creationdate", "id"]
    events = history.where(
        F.col("creationdate").isNotNull() & (is_close | is_reopen | is_edit)
    ).select("postid", *order_by, "posthistorytypeid")
    questions = posts.where(is_question()).select(F.col("id").alias("postid"))
    ever_closed = (
        events.where(is_close).select("postid").distinct().join(questions, "postid")
    )
    events = join_hot_keys(
        events, stage(ever_closed), ["postid"], "left_semi", unique_by=()
    )
    events = stage(events.distinct())

    # The most recent close or reopen event determines the state, even if it was a no-op.
    is_closed_after = F.when(is_close | is_reopen, is_close)
    with_state = running(
        events, ["postid"], order_by, previous={"was_closed": is_closed_after}
    )
    interval_events = with_state.where(
        F.when(F.col("was_closed"), ~is_close).otherwise(is_close)
    )
    numbered = running(
        stage(interval_events),
        ["postid"],
        order_by,
        sums={"cycle_no": is_close.cast("int")},
    )

    closed_at = F.min(F.when(is_close, F.col("creationdate")))
    reopened_at = F.min(F.when(is_reopen, F.col("creationdate")))
    return numbered.groupBy(
        "postid", F.col("cycle_no").cast("int").alias("cycle_no")
    ).agg(
        closed_at.alias("closed_at"),
        reopened_at.alias("reopened_at"),
        F.datediff(reopened_at.cast("date"), closed_at.cast("date")).alias(
            "closed_days"
        ),
        F.count_if(is_edit).alias("edits"),
    )
