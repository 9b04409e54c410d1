"""Jobs that look up the latest post activity and the latest post versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import recency
from forumlake.sources.tables import read_table


def latest_activity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact latest activity time of all posts, the baseline for the cheaper lookups."""
    return recency.get_exact_max(
        read_table(spark, data_dir, "posts"), "lastactivitydate"
    )


def latest_activity_by_newest_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the latest activity time using the most recently created post."""
    posts_df = read_table(spark, data_dir, "posts")
    return recency.get_latest_by_proxy(posts_df, "lastactivitydate", "creationdate")


def latest_activity_bounded(
    spark: SparkSession, data_dir: str, *, lookback_years: int = 1
) -> DataFrame:
    """Return the latest activity time of posts created within ``lookback_years`` of the newest."""
    posts_df = read_table(spark, data_dir, "posts")
    return recency.get_bounded_max(
        posts_df, "lastactivitydate", "creationdate", lookback_years
    )


def latest_version_per_post(
    spark: SparkSession, data_dir: str, *, ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest feed version of each post, optionally limited to the posts in ``ids``.

    Versions are ordered by creation time and then activity time, with nulls treated as latest.
    """
    columns = ["id", "feedid", "creationdate", "lastactivitydate", "title"]
    versions_df = read_table(spark, data_dir, "post_feed").select(columns)
    order_by = [
        *recency.order_nulls_greatest("creationdate", "lastactivitydate"),
        "feedid",
    ]
    return recency.get_latest_per_key(versions_df, "id", order_by, ids)


def backfill_bound_audit(
    spark: SparkSession, data_dir: str, *, lookback_years: int = 1
) -> DataFrame:
    """Compare the proxy and bounded lookups with the exact latest activity time for each owner."""
    owned_posts_df = read_table(spark, data_dir, "posts").where(
        F.col("owneruserid") > 0
    )
    return recency.audit_lookback(
        owned_posts_df,
        "owneruserid",
        "lastactivitydate",
        "creationdate",
        lookback_years,
    )
