"""Structured Streaming jobs over file sources.

Without an ``interval``, a job processes all available data and returns its table; rerunning it
with the same ``out_dir`` resumes from the checkpoint. With a trigger ``interval``, such as
``"1 minute"``, it runs until it is stopped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators.archive import Archive
from forumlake.operators.engagement import get_cohort_answers
from forumlake.operators.frames import union_with_label
from forumlake.operators.layouts import HISTORY_LAYOUT
from forumlake.operators.score_store import ScoreStore
from forumlake.plans.defaults import COHORT_AS_OF, SCORING_END, SCORING_START
from forumlake.session import map_concurrently
from forumlake.sources.forum import ACTIVITY_TABLES
from forumlake.sources.store import Store
from forumlake.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    stream_tables,
)
from forumlake.streaming import rollups
from forumlake.streaming.ingest import ArchiveIngest, DeduplicatingIngest
from forumlake.streaming.scores import WatermarkedScoreStream, RecomputingScoreStream


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = SCORING_START,
    end: datetime = SCORING_END,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running scores, recomputing them when late events or acceptances arrive."""
    job = RecomputingScoreStream(Store.open(spark, out_dir, "scores"))
    job.open_window(start, end)
    job.run(job.arrivals(stream_tables(spark, data_dir, ACTIVITY_TABLES)), interval)
    return job.rows()


def stream_scores_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = SCORING_START,
    end: datetime = SCORING_END,
    lateness_hours: int = 48,
    resume_from: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Finalize each day's scores after the allowed lateness, and quarantine later events.

    Totals resume as of ``start`` from the ``resume_from`` store, or from the job's own by default.
    """
    job = WatermarkedScoreStream(
        Store.open(spark, out_dir, "scores"), timedelta(hours=lateness_hours)
    )
    job.open_window(
        start, end, ScoreStore(Store(spark, resume_from)) if resume_from else None
    )
    job.run(
        job.arrivals(stream_tables(spark, data_dir, ACTIVITY_TABLES, whole=True)),
        interval,
    )
    return job.outcomes()


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily comment counts, vote counts and points per user."""
    comments, votes = stream_tables(spark, data_dir, ["postcomments", "votes"]).values()
    store = Store.open(spark, out_dir, "daily-activity")
    return rollups.maintain_daily_activity(store, comments, votes, interval)


def stream_answer_engagement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = COHORT_AS_OF,
    interval: str | None = None,
) -> DataFrame:
    """Maintain vote and comment counts for a one-year cohort of accepted answers."""
    answers = get_cohort_answers(read_table(spark, data_dir, "posts"), as_of)
    comments, votes = stream_tables(spark, data_dir, ["postcomments", "votes"]).values()
    store = Store.open(spark, out_dir, "engagement")
    return rollups.maintain_answer_engagement(store, answers, votes, comments, interval)


def stream_latest_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each post from the feed."""
    feed = stream_table(spark, data_dir, "post_feed")
    return rollups.maintain_latest_versions(
        Store.open(spark, out_dir, "versions"), feed, interval
    )


def stream_reopened_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Track reopened post families, with their reopen counts and current closed status."""
    history = stream_table(spark, data_dir, "posthistory")
    posts = read_table(spark, data_dir, "posts")
    store = Store.open(spark, out_dir, "families")
    return rollups.maintain_reopened_families(store, history, posts, interval)


def stream_spill_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of sorts, predicted and actual spills, and unparseable plans."""
    plan_log = stream_table(spark, data_dir, "exec_plans")
    return rollups.maintain_spill_counts(
        Store.open(spark, out_dir, "spills"), plan_log, interval
    )


def stream_history_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate post history and ingest it into a table partitioned by era and type."""
    job = DeduplicatingIngest(
        Store.open(spark, out_dir, "layout"), "posthistory", HISTORY_LAYOUT
    )
    job.run(stream_table(spark, data_dir, "posthistory"), interval)
    return job.store.read("posthistory").select(
        "id", "postid", "creationdate", "era", "leaf"
    )


def stream_archive_children(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Append new comments and votes to their post's era partition, and quarantine invalid rows."""
    archive = Archive(Store.open(spark, out_dir, "archive"))
    posts, users = read_tables(spark, data_dir, ["posts", "users"]).values()

    def ingest_table(table_name: str) -> DataFrame:
        job = ArchiveIngest(archive, table_name, posts, users)
        job.run(stream_table(spark, data_dir, table_name), interval)
        return job.outcomes()

    return union_with_label(
        map_concurrently(spark, ingest_table, ["postcomments", "votes"])
    )
