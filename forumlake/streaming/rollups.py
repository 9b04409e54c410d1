"""Incrementally maintained rollup tables with one row per key, independent of arrival order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import (
    CLOSE_TYPE,
    CREATION_TYPES,
    REOPEN_TYPE,
    has_history_type,
)
from forumlake.operators.activity import (
    COMMENTED,
    DEFAULT_SCORING_RULES,
    VOTED,
    extract_user_actions,
)
from forumlake.operators.engagement import union_reactions
from forumlake.operators.families import get_family_events, get_family_members
from forumlake.operators.plan_logs import daily_spill_counts
from forumlake.operators.scoring import USER_DAY_KEY, add_activity_day
from forumlake.sources.scratch import stage
from forumlake.sources.store import ChangeSet, Merge, Store
from forumlake.streaming.job import StreamJob


def _build_sum_exprs(*columns: str) -> dict[str, str]:
    return {column: f"sum({column})" for column in columns}


VERSION_COLUMNS = ("feedid", "lastactivitydate", "owneruserid", "title")

DAILY_ACTIVITY_MERGE = Merge(
    USER_DAY_KEY,
    _build_sum_exprs("comments_cnt", "votes_cnt", "points")
    | {"first_time": "min(first_time)"},
)
ANSWER_ENGAGEMENT_MERGE = Merge(
    ["answerid"],
    _build_sum_exprs("votes_cnt", "comments_cnt") | {"last_time": "max(last_time)"},
)
LATEST_VERSIONS_MERGE = Merge(
    ["id"],
    {
        column: f"max_by({column}, struct(lastactivitydate, feedid))"
        for column in VERSION_COLUMNS
    }
    | _build_sum_exprs("versions"),
)
FAMILY_STATES_MERGE = Merge(
    ["parentid"],
    {"started_at": "min(started_at)"}
    | _build_sum_exprs("closes", "reopens")
    | {"last_reopened_at": "max(last_reopened_at)", "last_turn": "max(last_turn)"},
)
SPILL_COUNTS_MERGE = Merge(
    ["log_day"],
    _build_sum_exprs(
        "entries", "unreadable", "sorts", "predicted", "spilled", "missed"
    ),
)


class Rollup(StreamJob):
    """Aggregates each batch to one row per key and upserts it into table ``name`` using ``merge``.

    ``aggregate_batch`` performs the per-batch aggregation when ``merge`` alone is not enough. If
    ``once_by`` is set, rows are deduplicated on that column across batches.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        merge: Merge,
        aggregate_batch: Callable[[DataFrame], DataFrame] | None = None,
        once_by: str | None = None,
    ) -> None:
        super().__init__(store, name)
        self.merge = merge
        self.summarize = aggregate_batch or merge.apply
        self.once_by = once_by

    def apply(self, batch_df: DataFrame) -> ChangeSet:
        tables = {}
        if self.once_by:
            dedup_table = f"{self.name}_seen"
            batch_df = stage(self.first_arrivals(batch_df, self.once_by, dedup_table))
            tables[dedup_table] = batch_df.select(self.once_by).dropna()
        new_writes = self.store.write_all(
            {**tables, self.name: self.summarize(batch_df)}
        )
        return ChangeSet(
            {**new_writes, self.name: replace(new_writes[self.name], merge=self.merge)}
        )

    def maintain(self, stream_df: DataFrame, interval: str | None) -> DataFrame:
        """Run the job and return the rollup table."""
        self.run(stream_df, interval)
        return self.store.read(self.name)


def maintain_daily_activity(
    store: Store, comments: DataFrame, votes: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain comment and vote counts, points and first activity time per user and day."""
    action = F.col("action")
    metrics_df = add_activity_day(
        extract_user_actions({"postcomments": comments, "votes": votes})
    ).select(
        *USER_DAY_KEY,
        (action == COMMENTED).cast("int").alias("comments_cnt"),
        (action == VOTED).cast("int").alias("votes_cnt"),
        DEFAULT_SCORING_RULES.score_of(action).alias("points"),
        F.col("creationdate").alias("first_time"),
    )
    return Rollup(store, "daily_activity", DAILY_ACTIVITY_MERGE).maintain(
        metrics_df, interval
    )


def maintain_answer_engagement(
    store: Store,
    answers: DataFrame,
    votes: DataFrame,
    comments: DataFrame,
    interval: str | None = None,
) -> DataFrame:
    """Maintain vote and comment counts for ``answers``, a cohort fixed on the job's first start."""
    rollup_table = "answer_engagement"
    cohort_table = "answer_cohort"
    if cohort_table not in store.tables:
        zero = F.lit(0).cast("bigint")
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        initial_df = answers.withColumns(
            {"votes_cnt": zero, "comments_cnt": zero, "last_time": null_timestamp}
        )
        initial_write = store.write(cohort_table, initial_df)
        store.publish(
            {
                cohort_table: initial_write.select("answerid"),
                rollup_table: initial_write,
            }
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return ANSWER_ENGAGEMENT_MERGE.apply(batch_df).join(
            store.read(cohort_table), "answerid"
        )

    job = Rollup(store, rollup_table, ANSWER_ENGAGEMENT_MERGE, aggregate_batch)
    return job.maintain(union_reactions(votes, comments), interval)


def maintain_latest_versions(
    store: Store, feed: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain each post's latest version and ``versions`` count. Null timestamps sort first."""
    versions_df = feed.dropna(subset="id").select(
        "id", *VERSION_COLUMNS, F.lit(1).alias("versions")
    )
    job = Rollup(store, "latest_versions", LATEST_VERSIONS_MERGE, once_by="feedid")
    return job.maintain(versions_df, interval)


def maintain_reopened_families(
    store: Store, history: DataFrame, posts: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain the start time, close and reopen counts, and closed state of reopened families.

    The stored table also includes all other families, since they may be reopened later.
    """
    is_creation = has_history_type(*CREATION_TYPES)
    is_close = has_history_type(CLOSE_TYPE)
    is_reopen = has_history_type(REOPEN_TYPE)
    event_time = F.col("creationdate")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        transition = F.struct(event_time, "history_id", is_close.alias("is_closed"))
        metrics_df = get_family_events(batch_df, get_family_members(posts, ())).select(
            "parentid",
            F.when(is_creation, event_time).alias("started_at"),
            is_close.cast("int").alias("closes"),
            is_reopen.cast("int").alias("reopens"),
            F.when(is_reopen, event_time).alias("last_reopened_at"),
            F.when(~is_creation, transition).alias("last_turn"),
        )
        return FAMILY_STATES_MERGE.apply(metrics_df)

    # Duplicate creation events can't change a minimum, so only close and reopen ids are tracked.
    events_df = history.where(
        event_time.isNotNull() & (is_creation | is_close | is_reopen)
    ).select(
        F.when(~is_creation, F.col("id")).alias("id"),
        event_time,
        "postid",
        "posthistorytypeid",
    )
    job = Rollup(store, "families", FAMILY_STATES_MERGE, aggregate_batch, once_by="id")
    reopened_df = job.maintain(events_df, interval).where(F.col("reopens") > 0)
    return reopened_df.select("*", "last_turn.is_closed").drop("last_turn")


def maintain_spill_counts(
    store: Store, log_entries: DataFrame, interval: str | None = None
) -> DataFrame:
    """Maintain ``daily_spill_counts`` over a stream of plan log entries."""
    job = Rollup(store, "spill_counts", SPILL_COUNTS_MERGE, daily_spill_counts)
    return job.maintain(log_entries, interval)
