"""Jobs that choose, build and read two-level partition layouts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.eras import Eras
from forumlake.operators import profiles
from forumlake.operators.frames import create_literal_df, union_with_label
from forumlake.operators.layouts import (
    HISTORY_LAYOUT,
    POSTS_LAYOUT,
    ListLayout,
    read_layout,
    write_layout,
)
from forumlake.plans.defaults import ERA_YEARS
from forumlake.session import map_concurrently, run_concurrently
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table

READ_START = datetime(2010, 1, 1)
READ_END = datetime(2015, 1, 1)

CANDIDATE_KEYS = (
    "posthistory.posthistorytypeid",
    "posthistory.postid",
    "posts.owneruserid",
    "votes.postid",
)


def history_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post history rows per type to identify types that need their own leaf partition."""
    history = read_table(spark, data_dir, "posthistory")
    return profiles.compute_value_distribution(history, HISTORY_LAYOUT.key_column)


def history_major_minor_counts(
    spark: SparkSession, data_dir: str, *, majors: Sequence[int] = HISTORY_LAYOUT.majors
) -> DataFrame:
    """Count rows for each major history type and for all other types combined."""
    history = read_table(spark, data_dir, "posthistory")
    return profiles.compute_major_minor_distribution(
        history, HISTORY_LAYOUT.key_column, majors
    )


def posts_range_counts(
    spark: SparkSession, data_dir: str, *, era_years: Sequence[int] = ERA_YEARS
) -> DataFrame:
    """Count posts by creation era, including empty eras, to size each era's leaf partitions."""
    posts = read_table(spark, data_dir, "posts")
    return profiles.count_by_range(posts, "creationdate", Eras(tuple(era_years)))


def posts_leaf_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    era_years: Sequence[int] = ERA_YEARS,
    rows_per_leaf: int = 2_000_000,
    fewest: int = 2,
    most: int | None = None,
) -> DataFrame:
    """Recommend the number of hash partitions for each era based on its post count."""
    posts = read_table(spark, data_dir, "posts")
    return profiles.recommend_leaf_counts(
        posts, "creationdate", Eras(tuple(era_years)), rows_per_leaf, fewest, most
    )


def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = CANDIDATE_KEYS,
    percent: float = 1.0,
) -> DataFrame:
    """Estimate the heavy hitters of candidate partition keys without counting every value."""

    def find_column_heavy_hitters(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return profiles.find_heavy_hitters(
            read_table(spark, data_dir, table), column, percent
        )

    heavy_hitters = map_concurrently(spark, find_column_heavy_hitters, columns)
    return union_with_label(heavy_hitters, "key_column").withColumnRenamed(
        "cnt", "cnt_est"
    )


def history_layout_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era_years: Sequence[int] = ERA_YEARS,
    majors: Sequence[int] = HISTORY_LAYOUT.majors,
) -> DataFrame:
    """Write post history partitioned by era and major type, and return per-partition statistics."""
    store = Store.open(spark, out_dir, "layout")
    layout = replace(HISTORY_LAYOUT, eras=Eras(tuple(era_years)), majors=tuple(majors))
    _write_history(store, data_dir, layout)
    partition_values = product(layout.eras.names, layout.leaves)
    all_partitions = create_literal_df(
        spark, partition_values, "era string, leaf string"
    )
    partition_stats = (
        store.read("posthistory")
        .groupBy(all_partitions.columns)
        .agg(
            F.count("*").alias("row_count"),
            F.min("creationdate").alias("first_time"),
            F.max("creationdate").alias("last_time"),
        )
    )
    return all_partitions.join(partition_stats, all_partitions.columns, "left").fillna(
        0
    )


def history_layout_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = READ_START,
    end: datetime = READ_END,
    types: Sequence[int] = (2,),
) -> DataFrame:
    """Read history by type and time range with partition pruning, building the layout if needed."""
    store = Store.open(spark, out_dir, "layout")
    if "posthistory" not in store.tables:
        _write_history(store, data_dir, HISTORY_LAYOUT)
    return read_layout(store, "posthistory", start, end, types)


def posts_layout_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era_years: Sequence[int] = ERA_YEARS,
    leaf_counts: Sequence[int] = POSTS_LAYOUT.leaf_counts,
) -> DataFrame:
    """Write posts partitioned by era and owner hash, and return each post's partition.

    Larger eras get more leaf partitions, as set by ``leaf_counts``.
    """
    store = Store.open(spark, out_dir, "layout")
    layout = replace(
        POSTS_LAYOUT, eras=Eras(tuple(era_years)), leaf_counts=tuple(leaf_counts)
    )
    write_layout(store, "posts", read_table(spark, data_dir, "posts"), layout)
    leaf_count = layout.leaf_count_of(F.col("era")).alias("leaf_count")
    return store.read("posts").select("id", "owneruserid", "era", leaf_count, "leaf")


def posts_layout_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = READ_START,
    end: datetime = READ_END,
    owners: Sequence[int] | None = None,
) -> DataFrame:
    """Read posts by owner and time range with partition pruning, building the layout if needed.

    ``owners`` defaults to the user with the most posts.
    """
    store = Store.open(spark, out_dir, "layout")
    posts = read_table(spark, data_dir, "posts")
    if "posts" not in store.tables:
        write_layout(store, "posts", posts, POSTS_LAYOUT)
    if owners is None:
        counts = posts.where(F.col("owneruserid") > 0).groupBy("owneruserid").count()
        owners = [
            row.owneruserid
            for row in counts.orderBy(F.desc("count"), "owneruserid").take(1)
        ]
    return read_layout(store, "posts", start, end, owners)


@short_lived_scratch()
def layouts_from_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era_length: int = 5,
    major_share: float = 0.1,
    leaf_budget: int = 27,
) -> DataFrame:
    """Derive both layouts by profiling the data, write the tables, and return each row's partition.

    Eras span ``era_length`` years and cover every timestamp in the data. A history type gets its
    own leaf partition if it accounts for at least ``major_share`` of the rows. Each era of posts
    gets a proportional share of ``leaf_budget``, with a minimum of two leaf partitions.
    """
    if min(era_length, major_share, leaf_budget) <= 0:
        raise ValueError(
            "the era length, the major share and the leaf budget must be positive"
        )
    store = Store.open(spark, out_dir, "layout")
    time_column = "creationdate"

    def build_history_layout() -> DataFrame:
        key = HISTORY_LAYOUT.key_column
        deduped = (
            read_table(spark, data_dir, "posthistory")
            .select("id", time_column, key)
            .distinct()
        )
        layout = profiles.choose_list_layout(
            deduped, time_column, key, era_length, major_share
        )
        _write_history(store, data_dir, layout)
        leaf_count = F.lit(len(layout.leaves))
        leaf = F.col("leaf").alias("type_leaf")
        return store.read("posthistory").select(
            "id", "era", leaf_count.alias("leaf_count"), leaf
        )

    def build_posts_layout() -> DataFrame:
        posts = read_table(spark, data_dir, "posts")
        key = POSTS_LAYOUT.key_column
        layout = profiles.choose_hash_layout(
            posts, time_column, key, era_length, leaf_budget
        )
        write_layout(store, "posts", posts, layout)
        leaf_count = layout.leaf_count_of(F.col("era"))
        leaf = F.col("leaf").alias("owner_leaf")
        return store.read("posts").select(
            "id", "era", leaf_count.alias("leaf_count"), leaf
        )

    history, posts = run_concurrently(spark, build_history_layout, build_posts_layout)
    return union_with_label({"posthistory": history, "posts": posts})


def _write_history(store: Store, data_dir: str, layout: ListLayout) -> None:
    history = read_table(store.spark, data_dir, "posthistory")
    unique_key = ["creationdate", "posthistorytypeid", "id"]
    write_layout(
        store, "posthistory", history, layout, unique=unique_key, copies_by="id"
    )
