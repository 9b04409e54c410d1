"""Jobs that score users by their activity. A window ``[start, end)`` covers whole days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.times import last_day_before
from forumlake.operators import activity, models, score_reports
from forumlake.operators.cascade import CascadeDelete
from forumlake.operators.frames import Tables, create_literal_df
from forumlake.operators.score_store import CalendarMode, ScoreStore
from forumlake.operators.scoring import Ledger
from forumlake.plans.defaults import (
    ERASED_USER_ID,
    MODEL_SPLIT_TIME,
    SCORING_END,
    SCORING_MIDDLE,
    SCORING_START,
)
from forumlake.sources.forum import ACTIVITY_TABLES, FOREIGN_KEYS
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.store import Store
from forumlake.sources.tables import read_tables


def activity_events(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = SCORING_MIDDLE,
    end: datetime = SCORING_END,
    horizon: datetime = SCORING_START,
) -> DataFrame:
    """Combine a window's posts, comments and votes into one table of weighted events."""
    return activity.build_scored_events(_tables(spark, data_dir), start, end, horizon)


@short_lived_scratch()
def score_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = SCORING_START,
    end: datetime = SCORING_END,
    calendar: CalendarMode = "observed",
) -> DataFrame:
    """Score one window, resuming from any stored scores, then store and return its rows."""
    score_store = ScoreStore(Store.open(spark, out_dir, "scores"))
    score_store.update(_tables(spark, data_dir), start, end, calendar)
    return score_store.rows(start, end)


def scores_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds: Sequence[datetime] = (SCORING_START, SCORING_MIDDLE, SCORING_END),
    calendar: CalendarMode = "observed",
) -> DataFrame:
    """Incrementally score the windows between consecutive bounds and return all stored rows."""
    score_store = ScoreStore(Store.open(spark, out_dir, "scores"))
    for start, end in pairwise(bounds):
        with short_lived_scratch():
            score_store.update(_tables(spark, data_dir), start, end, calendar)
    return score_store.rows()


def scores_window_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds: Sequence[datetime] = (SCORING_START, SCORING_MIDDLE, SCORING_END),
) -> DataFrame:
    """Score adjacent windows, filling idle days to each window's end so totals match one run."""
    return scores_incremental(
        spark, data_dir, out_dir, bounds=bounds, calendar="window"
    )


@short_lived_scratch()
def score_tail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = SCORING_START,
    end: datetime = SCORING_MIDDLE,
) -> DataFrame:
    """Score one window and return each user's latest stored row, where the next window resumes."""
    score_store = ScoreStore(Store.open(spark, out_dir, "scores"))
    score_store.update(_tables(spark, data_dir), start, end)
    return score_store.tail(end)


def scores_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = SCORING_MIDDLE,
    end: datetime = SCORING_END,
) -> DataFrame:
    """Build a daily snapshot of each user's activity and end-of-day total within a window."""
    return _build_ledger(_tables(spark, data_dir), start, end).user_calendar()


def scores_all_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    end: datetime = SCORING_END,
) -> DataFrame:
    """Compute every user's total and idle counter over the full history.

    If ``out_dir`` is set, backfill that store so the next scoring window resumes from the results.
    """
    ledger = _build_ledger(_tables(spark, data_dir), None, end)
    standings_df = (
        ScoreStore(Store(spark, out_dir)).backfill(ledger)
        if out_dir
        else ledger.standings()
    )
    return standings_df.drop("rwn", "event_count")


def idle_streaks(
    spark: SparkSession, data_dir: str, *, end: datetime = SCORING_END
) -> DataFrame:
    """List every period of inactivity long enough to incur a penalty."""
    actions_df = activity.extract_user_actions(_tables(spark, data_dir), None, end)
    zero_score_df = actions_df.withColumn("score", F.lit(0))
    return Ledger.of(zero_score_df, last_day_before(end)).idle_streaks()


def score_monthly_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = SCORING_START,
    end: datetime = SCORING_END,
    places: int = 10,
) -> DataFrame:
    """Rank the top users by month-end total, with each user's month-over-month change."""
    ledger = _build_ledger(_tables(spark, data_dir), start, end)
    month_ends = score_reports.list_month_ends(start.date(), ledger.last_day)
    return score_reports.build_leaderboard(
        ledger, month_ends, places
    ).withColumnRenamed("day", "month_end")


def score_tier_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = SCORING_START,
    middle: datetime = SCORING_MIDDLE,
    end: datetime = SCORING_END,
) -> DataFrame:
    """Count user transitions between score tiers from ``middle`` to ``end``."""
    ledger = _build_ledger(_tables(spark, data_dir), start, end)
    return score_reports.count_tier_transitions(
        ledger, last_day_before(middle), ledger.last_day
    )


def scores_after_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int = ERASED_USER_ID,
    start: datetime = SCORING_START,
    end: datetime = SCORING_END,
) -> DataFrame:
    """List the other users whose totals would change after a cascading delete of ``user_id``."""
    tables = _tables(spark, data_dir)
    root_tables = {"users": create_literal_df(spark, [(user_id,)], "id bigint")}
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table in tables]
    cascade = CascadeDelete(
        {**tables, **root_tables}, foreign_keys, "users", F.lit(True)
    )
    remaining_tables = {name: cascade.survivors(name) for name in tables}
    before = _build_ledger(tables, start, end)
    after = _build_ledger(remaining_tables, start, end)
    changed_df = score_reports.find_changed_totals(before, after)
    return changed_df.where(F.col("user_id") != user_id)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active users per month, per year and overall, to size scoring runs."""
    return activity.estimate_active_users(
        activity.extract_user_actions(_tables(spark, data_dir))
    )


def idle_penalty_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = MODEL_SPLIT_TIME.date()
) -> DataFrame:
    """Predict which recently active users will stay idle long enough to incur a penalty."""
    return models.predict_inactivity(
        activity.extract_user_actions(_tables(spark, data_dir)), cutoff
    )


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir, ACTIVITY_TABLES)


def _build_ledger(tables: Tables, start: datetime | None, end: datetime) -> Ledger:
    events_df = activity.build_scored_events(tables, start, end, horizon=start)
    return Ledger.of(events_df, last_day_before(end))
