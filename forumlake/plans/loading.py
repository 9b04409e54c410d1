"""Jobs that ingest CSV dumps and the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import integrity, loading, profiles, recency
from forumlake.sources.forum import CORE_SPECS, CORE_TABLES, POSTS
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table

# Columns updated by a newer version of a post, in addition to its activity timestamp.
VERSIONED_COLUMNS = ("owneruserid", "acceptedanswerid", "title", "tags", "body")


def load_csv_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV dumps of the seven core tables and profile every stored column."""
    store = Store.open(spark, out_dir, "tables")
    loading.load_dump(store, data_dir, CORE_SPECS)
    return profiles.profile_columns({name: store.read(name) for name in CORE_TABLES})


def post_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and validate each feed record, writing valid posts and rejected records separately."""
    store = Store.open(spark, out_dir, "feed")
    feed = read_table(spark, data_dir, "post_feed")
    validated = loading.load_feed(
        store, feed, POSTS.with_optional("id"), delivery="feedid"
    )
    parsed_columns = ["posttypeid", "owneruserid", "score", "viewcount", "closeddate"]
    return validated.select("feedid", "id", *parsed_columns, "faults", "is_valid")


def assign_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to feed posts that lack one, in creation order, after the highest existing id."""
    feed = read_table(spark, data_dir, "post_feed")
    used_ids = (
        read_table(spark, data_dir, "posts").select("id").unionByName(feed.select("id"))
    )
    posts_without_id = (
        feed.where(F.col("id").isNull()).select("feedid", "creationdate").distinct()
    )
    return integrity.assign_ids(posts_without_id, used_ids, ["creationdate", "feedid"])


def posts_merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each post's latest feed version into posts and return the merge outcome per post.

    The merge target is the store's ``posts`` table if it exists, otherwise the input table.
    """
    store = Store.open(spark, out_dir, "merged-posts")
    posts = (
        store.read("posts")
        if "posts" in store.tables
        else read_table(spark, data_dir, "posts")
    )
    feed = read_table(spark, data_dir, "post_feed")
    valid_feed = feed.dropna(subset=["id", "creationdate", "lastactivitydate"])
    latest = recency.get_latest_per_key(
        valid_feed, "id", ["lastactivitydate", "feedid"]
    )
    updates = loading.conform_table(latest, POSTS)
    merged = recency.upsert_versions(
        posts, updates, "id", "lastactivitydate", VERSIONED_COLUMNS
    )
    written = store.write("posts", merged)
    store.publish({"posts": written.select(*POSTS.names)})
    return store.read(written).select(
        "id", "creationdate", "lastactivitydate", *VERSIONED_COLUMNS, "outcome"
    )
