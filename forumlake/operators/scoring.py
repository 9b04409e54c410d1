"""Running user scores: events earn points and idle streaks incur penalties, with a floor of 0.

The scoring rule is sequential per user and day, but is computed without iteration. Events are
first aggregated into a ledger with one row per user and active day. Values in the idle gap after
each row are derived arithmetically, so idle days are only generated when the output needs them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.activity import DEFAULT_SCORING_RULES, ScoringRules
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.ordering import running
from forumlake.session import get_shuffle_partitions
from forumlake.sources.scratch import ROW_ID, stage

IDLE_ACTION = "idle"
USER_DAY_KEY = ["user_id", "activity_day"]
SCORE_SCHEMA = (
    "user_id bigint, creationdate timestamp_ntz, postid bigint, action string, score int, "
    "tot bigint, idle_score int, tot_idle_score int, rwn bigint"
)

# Each ledger row explodes into dozens of rows, so sizing by input would give too few partitions.
LEDGER_ROWS_PER_TASK = 5_000


def add_activity_day(df: DataFrame) -> DataFrame:
    return df.withColumn("activity_day", F.col("creationdate").cast("date"))


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Return the event count, points, and first and last event time per user and active day."""
    return (
        add_activity_day(events)
        .groupBy(USER_DAY_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.sum("score").alias("points"),
            F.min("creationdate").alias("first_time"),
            F.max("creationdate").alias("last_time"),
        )
    )


@dataclass(frozen=True)
class OpeningBalances:
    """User state at the end of ``day``: ``user_id``, ``tot``, ``tot_idle_score`` and ``rwn``.

    ``day`` is either a single date for all users or a column of ``standings``.
    """

    standings: DataFrame
    day: date | Column


@dataclass(frozen=True)
class Ledger:
    """Rows of ``aggregate_daily_activity`` and any opening balances, with end-of-day running values.

    Besides the daily aggregates, each row of ``lines`` has the running total (``tot``), the number
    of its last score row (``rwn``), the idle days carried over from an earlier run (``carried``),
    and the number of idle days that follow it (``gap``).
    """

    lines: DataFrame
    last_day: date
    rules: ScoringRules

    @classmethod
    def of(
        cls,
        events: DataFrame,
        last_day: date,
        opening_balances: OpeningBalances | None = None,
        rules: ScoringRules = DEFAULT_SCORING_RULES,
    ) -> Ledger:
        """Build a ledger that scores ``events`` through ``last_day``.

        Events must fall on or before ``last_day`` and after their user's opening balance.

        A total floored at 0 equals the unfloored balance minus its running minimum, when that is
        negative (Lindley's recursion), so window functions are enough. They run over daily rows,
        so even the most active user has at most one row per calendar day.
        """
        ledger_df = aggregate_daily_activity(events).withColumns(
            {"gain": F.col("points"), "rows": F.col("event_count"), "carried": F.lit(0)}
        )
        if opening_balances is not None:
            opening_df = opening_balances.standings.select(
                "user_id",
                F.lit(opening_balances.day).alias("activity_day"),
                F.col("tot").alias("gain"),
                F.col("rwn").alias("rows"),
                (-F.col("tot_idle_score")).alias("carried"),
            )
            ledger_df = ledger_df.unionByName(opening_df, allowMissingColumns=True)

        user_window = Window.partitionBy("user_id").orderBy("activity_day")
        running_window = user_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_day = F.coalesce(
            F.lead("activity_day").over(user_window), F.date_add(F.lit(last_day), 1)
        )
        gap = F.col("gap")
        net_change = F.col("gain") - _count_idle_penalties(gap, rules) * rules.penalty
        min_balance = F.least(F.lit(0), F.min("balance").over(running_window))
        ledger_df = (
            ledger_df.withColumn("gap", F.datediff(next_day, "activity_day") - 1)
            .withColumns(
                {
                    "balance": F.sum(net_change).over(running_window) - net_change,
                    "rwn": F.sum(F.col("rows") + gap).over(running_window) - gap,
                    "first_seen": F.min("first_time").over(running_window),
                }
            )
            .withColumn("tot", F.col("balance") - min_balance + F.col("gain"))
        )
        return cls(ledger_df.drop("gain", "rows", "balance"), last_day, rules)

    def staged(self) -> Ledger:
        """Return the ledger materialized and repartitioned for expansion into daily rows."""
        ledger_df = stage(self.lines)
        num_partitions = min(
            ledger_df.count() // LEDGER_ROWS_PER_TASK + 1,
            get_shuffle_partitions(ledger_df.sparkSession),
        )
        return replace(self, lines=ledger_df.repartition(num_partitions, *USER_DAY_KEY))

    def score_rows(
        self, events: DataFrame, idle_from: Column | None = None
    ) -> DataFrame:
        """Return one row per event and idle day. ``events`` and the ledger should both be staged."""
        return self.event_rows(events).unionByName(self.idle_rows(idle_from))

    def event_rows(self, events: DataFrame) -> DataFrame:
        """Add running totals and row numbers to events, ordered by time, post and action.

        ``events`` must come from ``stage_with_ids``.
        """
        events = add_activity_day(events)
        intraday_df = running(
            events,
            USER_DAY_KEY,
            ["creationdate", "postid", "action", ROW_ID],
            sums={"earned": F.col("score"), "place": F.lit(1)},
        )
        opening_df = self.lines.select(
            *USER_DAY_KEY,
            (F.col("tot") - F.col("points")).alias("opening_total"),
            (F.col("rwn") - F.col("event_count")).alias("opening_rows"),
        )
        joined_df = join_hot_keys(
            intraday_df,
            opening_df,
            USER_DAY_KEY,
            "inner",
            unique_by=[ROW_ID],
            source=events,
        )
        return joined_df.select(
            "user_id",
            "creationdate",
            "postid",
            "action",
            "score",
            (F.col("opening_total") + F.col("earned")).alias("tot"),
            F.lit(0).alias("idle_score"),
            F.lit(0).alias("tot_idle_score"),
            (F.col("opening_rows") + F.col("place")).alias("rwn"),
        )

    def idle_rows(self, idle_from: Column | None = None) -> DataFrame:
        """Generate a row at midnight for each day without events after a user was first seen.

        ``idle_from`` is a date evaluated per ledger row; idle days before it are skipped.
        """
        elapsed = F.col("elapsed")
        first_offset = F.greatest(
            F.lit(1), F.datediff(F.lit(idle_from), "activity_day")
        )
        return self._days_after(first_offset).select(
            "user_id",
            F.date_add("activity_day", elapsed)
            .cast("timestamp_ntz")
            .alias("creationdate"),
            F.lit(None).cast("bigint").alias("postid"),
            F.lit(IDLE_ACTION).alias("action"),
            F.lit(0).alias("score"),
            self._total_after(elapsed).alias("tot"),
            F.lit(-1).alias("idle_score"),
            self._idle_counter_after(elapsed).alias("tot_idle_score"),
            (F.col("rwn") + elapsed).alias("rwn"),
        )

    def user_calendar(self) -> DataFrame:
        """Return each user's activity and closing total for every day since their first event."""
        elapsed = F.col("elapsed")
        return self._days_after(first=0).select(
            "user_id",
            F.date_add("activity_day", elapsed).alias("activity_day"),
            "first_seen",
            F.when(elapsed == 0, F.col("event_count"))
            .otherwise(0)
            .alias("event_count"),
            F.when(elapsed == 0, F.col("points")).otherwise(0).alias("points"),
            self._total_after(elapsed).alias("tot"),
            elapsed.alias("idle_days"),
        )

    def totals_on(self, days: Sequence[date]) -> DataFrame:
        """Return ``user_id``, ``day`` and closing ``tot`` on each of ``days``, for users seen by then."""
        elapsed = F.datediff("day", "activity_day")
        return (
            self.lines.withColumn(
                "day", F.explode(F.lit(list(days)).cast("array<date>"))
            )
            .where(elapsed.between(0, F.col("gap")))
            .select("user_id", "day", self._total_after(elapsed).alias("tot"))
        )

    def standings(self) -> DataFrame:
        """Return each user's final state and aggregates, usable as a later ledger's opening balances."""
        gap = F.col("gap")
        return self.lines.groupBy("user_id").agg(
            F.min("first_time").alias("first_seen"),
            F.max("last_time").alias("last_seen"),
            F.sum("points").alias("points"),
            F.sum(_count_idle_penalties(gap, self.rules)).alias("penalties"),
            F.max_by(self._total_after(gap), "activity_day").alias("tot"),
            F.max_by(self._idle_counter_after(gap), "activity_day").alias(
                "tot_idle_score"
            ),
            F.max(F.col("rwn") + gap).alias("rwn"),
            F.sum("event_count").alias("event_count"),
        )

    def idle_streaks(self) -> DataFrame:
        """Return each idle streak long enough to incur a penalty, and whether an event ended it."""
        gap = F.col("gap")
        return self.lines.where(gap >= self.rules.idle_days).select(
            "user_id",
            F.date_add("activity_day", 1).alias("first_day"),
            F.date_add("activity_day", gap).alias("last_day"),
            gap.alias("idle_days"),
            _count_idle_penalties(gap, self.rules).cast("int").alias("penalties"),
            (F.date_add("activity_day", gap) < self.last_day).alias("came_back"),
        )

    def _days_after(self, first: int | Column) -> DataFrame:
        """Explode each ledger row into one row per ``elapsed`` day, from ``first`` through ``gap``."""
        ledger_df = self.lines.where(F.col("gap") >= first)
        return ledger_df.withColumn(
            "elapsed", F.explode(F.sequence(F.lit(first), "gap"))
        )

    def _total_after(self, idle_days: Column) -> Column:
        penalty_points = (
            _count_idle_penalties(idle_days, self.rules) * self.rules.penalty
        )
        return F.greatest(F.lit(0), F.col("tot") - penalty_points)

    def _idle_counter_after(self, idle_days: Column) -> Column:
        return -((F.col("carried") + idle_days) % self.rules.idle_days)


def get_date_range(events: DataFrame) -> tuple[date, date] | None:
    """Return the first and last event dates, or ``None`` if there are no events."""
    first_day, last_day = (
        add_activity_day(events)
        .agg(F.min("activity_day"), F.max("activity_day"))
        .first()
    )
    return None if first_day is None else (first_day, last_day)


def _count_idle_penalties(idle_days: Column, rules: ScoringRules) -> Column:
    return F.floor((F.col("carried") + idle_days) / rules.idle_days)
