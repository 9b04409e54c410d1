"""Reports computed from a scoring ledger without expanding it to one row per idle day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.frames import create_literal_df
from forumlake.operators.percentiles import TierSpec, assign_tiers
from forumlake.operators.scoring import Ledger
from forumlake.sources.scratch import stage

SCORE_TIERS = TierSpec("tot", "tier", middle_from=80, high_from=93)
UNSEEN_TIER = "unseen"


def list_month_ends(first_day: date, last_day: date) -> list[date]:
    """Return the month-end dates from ``first_day`` through ``last_day``, inclusive."""
    days = (first_day + timedelta(n) for n in range((last_day - first_day).days + 1))
    return [day for day in days if (day + timedelta(1)).day == 1]


def build_leaderboard(ledger: Ledger, days: Sequence[date], top_n: int) -> DataFrame:
    """Return the top users by total for each ``day``, with their ``gain`` since the previous one.

    Ties go to the lowest user id. Spark applies the rank limit in each task before the shuffle,
    so a day's users are never all collected in a single task.
    """
    previous_total = F.lag("tot", default=0).over(
        Window.partitionBy("user_id").orderBy("day")
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("tot"), "user_id")
    )
    return (
        ledger.totals_on(days)
        .withColumn("gain", F.col("tot") - previous_total)
        .withColumn("place", rank)
        .where(F.col("place") <= top_n)
        .select("day", "place", "user_id", "tot", "gain")
    )


def count_tier_transitions(ledger: Ledger, from_day: date, to_day: date) -> DataFrame:
    """Count users per tier transition between two days, using per-day cutoffs and keeping zeros."""
    if from_day >= to_day:
        raise ValueError("from_day must come before to_day")
    tiered_df = assign_tiers(
        stage(ledger.totals_on([from_day, to_day])), [SCORE_TIERS], by=["day"]
    )

    def get_tiers(day: date, output_col: str) -> DataFrame:
        return tiered_df.where(F.col("day") == day).select(
            "user_id", F.col("tier").alias(output_col)
        )

    transitions = (
        get_tiers(to_day, "to_tier")
        .join(get_tiers(from_day, "from_tier"), "user_id", "left")
        .fillna(UNSEEN_TIER, "from_tier")
        .groupBy("from_tier", "to_tier")
        .agg(F.count("*").alias("user_count"))
    )
    all_pairs = create_literal_df(
        tiered_df.sparkSession,
        product([UNSEEN_TIER, *SCORE_TIERS.labels], SCORE_TIERS.labels),
        "from_tier string, to_tier string",
    )
    return all_pairs.join(transitions, all_pairs.columns, "left").fillna(0)


def find_changed_totals(before: Ledger, after: Ledger) -> DataFrame:
    """Find users in ``before`` whose final total differs in ``after`` (0 if they have no events)."""

    def get_final_totals(ledger: Ledger, suffix: str) -> DataFrame:
        standings = ledger.standings().select("user_id", "tot", "event_count")
        return standings.toDF("user_id", f"tot_{suffix}", f"events_{suffix}")

    events_lost = F.col("events_before") - F.col("events_after")
    return (
        get_final_totals(before, "before")
        .join(get_final_totals(after, "after"), "user_id", "left")
        .fillna(0)
        .where(F.col("tot_before") != F.col("tot_after"))
        .select("user_id", "tot_before", "tot_after", events_lost.alias("events_lost"))
    )
