"""Tier and segment accepted answers by their vote and comment counts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.posts import is_question
from forumlake.functions.times import timestamp_ntz_lit, subtract_years
from forumlake.operators.frames import Tables
from forumlake.operators.joins import filter_by_bloom
from forumlake.operators.percentiles import TierSpec, assign_tiers
from forumlake.sources.scratch import stage

# Percentile thresholds at which the middle and high tiers start, followed by the tier labels.
VOTE_TIERS = TierSpec(
    "votes_cnt",
    "votes_sub_seg",
    60,
    90,
    ("low_vote_tier", "middle_vote_tier", "high_vote_tier"),
)
COMMENT_TIERS = TierSpec(
    "comments_cnt",
    "comments_sub_seg",
    80,
    93,
    ("low_engagement", "moderate_engagement", "high_engagement"),
)

# Each segment maps to a (comment tier, vote tier) pair.
LOW, MIDDLE, HIGH, ANY = 0, 1, 2, None
SEGMENT_TIERS = {
    "seg1": (HIGH, ANY),
    "seg2": (LOW, ANY),
    "seg3": (MIDDLE, ANY),
    "seg4": (ANY, HIGH),
    "seg5": (ANY, LOW),
    "seg6": (ANY, MIDDLE),
    "seg7": (HIGH, HIGH),
    "seg8": (LOW, HIGH),
    "seg9": (MIDDLE, MIDDLE),
    "seg10": (LOW, MIDDLE),
    "seg11": (LOW, LOW),
    "seg12": (HIGH, LOW),
}


def get_cohort_answers(
    posts: DataFrame, as_of: datetime, lookback_years: int = 1
) -> DataFrame:
    """Return distinct accepted answer IDs for questions in the inclusive lookback window."""
    return _get_cohort_accepted_answers(posts, as_of, lookback_years).distinct()


def union_reactions(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Union batch or streaming votes and comments as 0/1 counts to be summed by ``answerid``."""

    def to_counts(df: DataFrame, vote_count: int, comment_count: int) -> DataFrame:
        return df.where(F.col("postid") > 0).select(
            F.col("postid").alias("answerid"),
            F.lit(vote_count).alias("votes_cnt"),
            F.lit(comment_count).alias("comments_cnt"),
            F.col("creationdate").alias("last_time"),
        )

    return to_counts(votes, 1, 0).unionByName(to_counts(comments, 0, 1))


def add_engagement_counts(answers: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate ``answers``, a subset of a table, and add ``votes_cnt`` and ``comments_cnt``.

    Reactions to other posts are filtered out as they are read. Aggregating before the join avoids
    skew from popular posts.
    """
    count_columns = ["votes_cnt", "comments_cnt"]
    reactions = union_reactions(tables["votes"], tables["postcomments"])
    reactions = filter_by_bloom(reactions, "answerid", answers.select("answerid"))
    counts = reactions.groupBy("answerid").agg(
        *(F.sum(c).alias(c) for c in count_columns)
    )
    return answers.distinct().join(counts, "answerid", "left").fillna(0, count_columns)


def build_tiered_cohort(tables: Tables, as_of: datetime) -> DataFrame:
    """Return accepted answers for the year up to ``as_of``, with engagement counts and tiers."""
    counts = stage(
        add_engagement_counts(
            _get_cohort_accepted_answers(tables["posts"], as_of), tables
        )
    )
    return assign_tiers(counts, [VOTE_TIERS, COMMENT_TIERS])


def aggregate_tiers_by_year(tables: Tables) -> DataFrame:
    """Count answers, votes and comments by calendar year and tier pair, using yearly thresholds."""
    year = F.year("creationdate").alias("cohort_year")
    answers = _get_accepted_answers(tables["posts"]).select(year, "answerid")
    tier_specs = [
        replace(VOTE_TIERS, name="vote_tier", labels=TierSpec.labels),
        replace(COMMENT_TIERS, name="comment_tier", labels=TierSpec.labels),
    ]
    counts = stage(add_engagement_counts(answers, tables))
    return (
        assign_tiers(counts, tier_specs, by=["cohort_year"])
        .groupBy("cohort_year", "vote_tier", "comment_tier")
        .agg(
            F.count("*").alias("answers"),
            F.sum("votes_cnt").alias("votes_sum"),
            F.sum("comments_cnt").alias("comments_sum"),
        )
    )


def build_engagement_segments() -> dict[str, Column]:
    """Map each segment in ``SEGMENT_TIERS`` to a predicate on ``build_tiered_cohort`` output."""

    def in_tier(spec: TierSpec, level: int | None) -> Column:
        return F.lit(True) if level is ANY else F.col(spec.name) == spec.labels[level]

    return {
        name: in_tier(COMMENT_TIERS, comment_level) & in_tier(VOTE_TIERS, vote_level)
        for name, (comment_level, vote_level) in SEGMENT_TIERS.items()
    }


def _get_cohort_accepted_answers(
    posts: DataFrame, as_of: datetime, lookback_years: int = 1
) -> DataFrame:
    window_end = timestamp_ntz_lit(as_of)
    in_window = F.col("creationdate").between(
        subtract_years(window_end, lookback_years), window_end
    )
    return _get_accepted_answers(posts.where(in_window)).select("answerid")


def _get_accepted_answers(posts: DataFrame) -> DataFrame:
    resolved_questions = posts.where(is_question() & (F.col("acceptedanswerid") > 0))
    return resolved_questions.select(
        F.col("acceptedanswerid").alias("answerid"), "creationdate"
    )
