"""Jobs that assign posts to percentile tiers and analyze segment overlap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.posts import is_question
from forumlake.functions.text import parse_tags
from forumlake.functions.times import micros_between
from forumlake.operators import engagement, memberships, percentiles
from forumlake.operators import segments as sets
from forumlake.operators.frames import materialize_report, union_with_label
from forumlake.plans.defaults import COHORT_AS_OF
from forumlake.session import run_concurrently
from forumlake.sources.forum import ACTIVITY_TABLES
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table, read_tables

POST_METRICS = ("score", "viewcount", "lifetime_us")


def engagement_tiers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = COHORT_AS_OF
) -> DataFrame:
    """Return vote and comment counts and tiers for a one-year cohort of accepted answers."""
    return engagement.build_tiered_cohort(
        read_tables(spark, data_dir, ACTIVITY_TABLES), as_of
    )


def engagement_tiers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier accepted answers using each calendar year's percentiles and aggregate by tier."""
    return engagement.aggregate_tiers_by_year(
        read_tables(spark, data_dir, ACTIVITY_TABLES)
    )


def percentile_cuts(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (0, 60, 80, 90, 93, 100),
) -> DataFrame:
    """Compute exact percentiles of post score, view count and lifetime."""
    return percentiles.compute_percentiles(
        _read_post_metrics(spark, data_dir), POST_METRICS, percents
    )


def approx_percentile_cuts(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (60, 80, 90, 93)
) -> DataFrame:
    """Estimate percentiles of post score, view count and lifetime in a single scan."""
    return percentiles.estimate_percentiles(
        _read_post_metrics(spark, data_dir), POST_METRICS, percents
    )


def segment_sizes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = COHORT_AS_OF
) -> DataFrame:
    """Return one row with the accepted answer count for each of the twelve engagement segments."""
    answers_df = engagement_tiers(spark, data_dir, as_of=as_of)
    return sets.compute_segment_sizes(
        answers_df, "answerid", engagement.build_engagement_segments()
    )


def segment_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = COHORT_AS_OF,
    segments: sets.Segments | None = None,
) -> DataFrame:
    """Publish the intersection, union and difference matrices for segments of accepted answers.

    ``segments`` maps names to predicates on the ``engagement_tiers`` rows and defaults to the twelve
    engagement segments. The segment totals used to validate the matrices are also published.
    """
    pairs_df, sizes_df = _build_validated_pairs(spark, data_dir, as_of, segments)
    table_names = {
        operation: f"segment_matrix_{operation}" for operation in sets.SET_OPERATIONS
    }
    matrices = {
        name: sets.pivot_matrix(pairs_df, op, sizes_df.columns)
        for op, name in table_names.items()
    }
    store = Store.open(spark, out_dir, "matrices")
    store.publish(store.write_all({**matrices, "segment_totals": sizes_df}))
    return union_with_label(
        {op: store.read(name) for op, name in table_names.items()}, "operation"
    )


def segment_relations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = COHORT_AS_OF,
    segments: sets.Segments | None = None,
) -> DataFrame:
    """Validate the set identities and classify the set relation of each segment pair."""
    return sets.classify_segment_relations(
        *_build_validated_pairs(spark, data_dir, as_of, segments)
    )


def segment_pairs_three_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post owner overlaps across six predicates, any of which can evaluate to null."""
    conditions = {
        "question": is_question(),
        "liked": F.col("score") > 0,
        "viewed": F.col("viewcount") >= 1000,
        "solved": F.col("acceptedanswerid") > 0,
        "discussed": F.col("commentcount") > 0,
        "revisited": F.col("lastactivitydate") > F.col("creationdate"),
    }
    return sets.count_segment_pairs(
        read_table(spark, data_dir, "posts"), "owneruserid", conditions
    )


def badge_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full set operation matrices, treating each badge's holders as a segment."""
    return memberships.build_membership_matrix(
        read_table(spark, data_dir, "badges"), "userid", "name"
    )


def approx_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the set operation matrices for badge segments using one sketch per badge."""
    badges_df = read_table(spark, data_dir, "badges")
    return memberships.estimate_membership_matrix(badges_df, "userid", "name")


def tag_segment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count question overlaps for each pair of tags that co-occur on at least one question."""
    questions_df = read_table(spark, data_dir, "posts").where(is_question())
    overlaps_df = memberships.count_segment_overlaps(questions_df, parse_tags("tags"))
    return overlaps_df.withColumnsRenamed({"segment_a": "tag_a", "segment_b": "tag_b"})


def _read_post_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lifetime = micros_between("creationdate", "lastactivitydate")
    return read_table(spark, data_dir, "posts").withColumn("lifetime_us", lifetime)


@short_lived_scratch()
def _build_validated_pairs(
    spark: SparkSession, data_dir: str, as_of: datetime, segments: sets.Segments | None
) -> tuple[DataFrame, DataFrame]:
    segments = segments or engagement.build_engagement_segments()
    answers_df = engagement_tiers(spark, data_dir, as_of=as_of)
    pairs_df, sizes_df = run_concurrently(
        spark,
        lambda: materialize_report(
            sets.count_segment_pairs(answers_df, "answerid", segments)
        ),
        lambda: materialize_report(
            sets.compute_segment_sizes(answers_df, "answerid", segments)
        ),
    )
    sets.require_set_identities(pairs_df, sizes_df)
    return pairs_df, sizes_df
