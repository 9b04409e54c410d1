"""Combine questions, answers, comments and votes into one table of scored events."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import in_time_range
from forumlake.operators.frames import Tables, union_all

# Action types and their default points.
ASKED = "asked"
ACCEPTED = "accepted answer"
ANSWERED = "not accepted answer"
COMMENTED = "commented"
VOTED = "voted"
ACTION_POINTS = {ASKED: 3, ACCEPTED: 10, ANSWERED: 5, COMMENTED: 2, VOTED: 1}

# A HyperLogLog sketch with 2**14 registers estimates distinct counts to within about 1%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class ScoringRules:
    """The ``points`` per action and the ``penalty`` per ``idle_days`` consecutive inactive days."""

    points: Mapping[str, int] = field(default_factory=ACTION_POINTS.copy)
    idle_days: int = 30
    penalty: int = 5

    def __post_init__(self) -> None:
        if set(self.points) != set(ACTION_POINTS):
            raise ValueError(
                f"points must be given for exactly {sorted(ACTION_POINTS)}"
            )
        if min(self.penalty, *self.points.values()) < 0 or self.idle_days < 1:
            raise ValueError(
                "points and penalty can't be negative, and idle_days must be positive"
            )

    def score_of(self, action: Column) -> Column:
        return F.coalesce(
            *(F.when(action == name, points) for name, points in self.points.items())
        )


DEFAULT_SCORING_RULES = ScoringRules()


def extract_user_actions(
    tables: Tables, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return actions in ``[start, end)``: ``user_id``, ``creationdate``, ``postid``, ``action``.

    Accepts any of the three source tables, batch or streaming. Ids must be positive, and duplicates
    are kept. A post's ``parentid`` must be 0 (a question) or positive (an answer, not yet
    classified as accepted or not).
    """
    parent_id = F.col("parentid")
    action_sources = [
        ("posts", "owneruserid", "id", ASKED, parent_id == 0),
        ("posts", "owneruserid", "id", ANSWERED, parent_id > 0),
        ("postcomments", "userid", "postid", COMMENTED, F.lit(True)),
        ("votes", "userid", "postid", VOTED, F.lit(True)),
    ]
    actions = union_all(
        tables[table]
        .where(condition)
        .select(user_column, "creationdate", post_column, F.lit(action))
        .toDF("user_id", "creationdate", "postid", "action")
        for table, user_column, post_column, action, condition in action_sources
        if table in tables
    )
    has_valid_ids = (F.col("user_id") > 0) & (F.col("postid") > 0)
    return actions.where(has_valid_ids & in_time_range("creationdate", start, end))


def get_accepted_answers(posts: DataFrame, horizon: datetime | None) -> DataFrame:
    """Return answers accepted by posts created since ``horizon``, as ``postid`` with duplicates."""
    questions_df = posts.where(
        (F.col("acceptedanswerid") > 0) & in_time_range("creationdate", horizon, None)
    )
    return questions_df.select(F.col("acceptedanswerid").alias("postid"))


def classify_answers(actions: DataFrame, accepted_answers: DataFrame) -> DataFrame:
    """Relabel accepted answers as ``ACCEPTED``. Non-answer actions bypass the join."""
    is_answer = F.col("action") == ANSWERED
    labels_df = accepted_answers.distinct().withColumn("verdict", F.lit(ACCEPTED))
    answers_df = actions.where(is_answer).join(labels_df, "postid", "left")
    classified_df = answers_df.withColumn(
        "action", F.coalesce("verdict", "action")
    ).drop("verdict")
    return actions.where(~is_answer).unionByName(classified_df)


def score_actions(
    actions: DataFrame,
    accepted_answers: DataFrame,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Turn ``extract_user_actions`` output into events: classify answers and add a ``score``."""
    return classify_answers(actions, accepted_answers).withColumn(
        "score", rules.score_of(F.col("action"))
    )


def build_scored_events(
    tables: Tables,
    start: datetime | None,
    end: datetime | None,
    horizon: datetime | None,
    rules: ScoringRules = DEFAULT_SCORING_RULES,
) -> DataFrame:
    """Build events for ``[start, end)``, taking acceptance from posts created since ``horizon``."""
    accepted_answers = get_accepted_answers(tables["posts"], horizon)
    return score_actions(
        extract_user_actions(tables, start, end), accepted_answers, rules
    )


def estimate_active_users(actions: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct users per month, per year and for ``all``.

    Only the monthly HyperLogLog sketches are built from raw rows; longer periods merge them.
    """
    month = F.trunc(F.col("creationdate").cast("date"), "month")
    monthly_df = actions.groupBy(month.alias("month")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
    )
    year = F.format_string("%04d", F.year("month"))
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    return (
        monthly_df.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_est"),
        )
    )
