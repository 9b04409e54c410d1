"""Jobs that build and maintain the era-partitioned archive and enforce retention.

Jobs that modify the archive operate on the one in ``out_dir``, initializing it from the input
tables if it does not exist yet. Similarly, jobs that delete from the live tables read the stored
version of each table when there is one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.eras import FIVE_YEAR_ERAS, NO_ERA, Eras
from forumlake.operators import archive_growth, archive_updates, profiles, retention
from forumlake.operators.archive import POST_FOREIGN_KEYS, Archive, TableStats
from forumlake.operators.erasure import find_dormant_users
from forumlake.operators.frames import create_literal_df
from forumlake.operators.loading import conform_table
from forumlake.plans.defaults import (
    DORMANT_BEFORE,
    ERA_YEARS,
    EXPIRED_ERA,
    NEXT_ERA_YEARS,
)
from forumlake.sources import forum
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.store import Store
from forumlake.sources.tables import read_current_tables, read_table, read_tables

_EXPIRED = FIVE_YEAR_ERAS.named(EXPIRED_ERA)
_ROLLOVER_SCHEMA = "table_name string, era string, rows_before bigint, rows_after bigint, max_id bigint"


def era_counts(
    spark: SparkSession, data_dir: str, *, era_years: Sequence[int] = ERA_YEARS
) -> DataFrame:
    """Count posts by era of last activity to help plan the archive's partitions."""
    posts = read_table(spark, data_dir, "posts")
    return profiles.count_by_era(posts, "lastactivitydate", Eras(tuple(era_years)))


@short_lived_scratch()
def archive_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era_years: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild and audit the full archive, and return row counts per table and era.

    ``era_years`` sets the era boundaries. If omitted, an existing archive keeps its current eras.
    """
    archive = Archive(Store.open(spark, out_dir, "archive"))
    if era_years:
        archive.eras = Eras(tuple(era_years))
    return archive.rebuild(read_tables(spark, data_dir, forum.CORE_TABLES))


@short_lived_scratch()
def archive_append_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the input posts and their child tables, rejecting any table with duplicate ids."""
    archive = Archive(Store.open(spark, out_dir, "archive"))
    return archive_growth.append_tables(
        archive, read_tables(spark, data_dir, forum.POST_TABLES)
    )


@short_lived_scratch()
def archive_roll_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era_years: Sequence[int] = ERA_YEARS,
    new_era_years: Sequence[int] = NEXT_ERA_YEARS,
) -> DataFrame:
    """Roll the archive forward: move quarantined rows into the new eras and drop the old eras.

    The input and ``era_years`` are used only if the archive does not exist yet. Returns row counts
    before and after for each table and era, with quarantined rows reported under ``none``.
    """
    eras = Eras(tuple(era_years))
    new_eras = Eras(tuple(new_era_years))
    archive = _open_archive(spark, data_dir, out_dir, forum.POST_TABLES, eras)
    before = defaultdict(TableStats, archive.summary())
    era_names = sorted({*eras.names, *archive.eras.names, *new_eras.names, NO_ERA})
    archive_growth.roll_forward(archive, new_eras)
    after = defaultdict(TableStats, archive.summary())
    report_rows = [
        (*key, before[key].row_count, after[key].row_count, after[key].max_id)
        for key in product(forum.POST_TABLES, era_names)
    ]
    return create_literal_df(spark, report_rows, _ROLLOVER_SCHEMA)


def archive_append_unique(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append daily feed batches to the archived posts, rejecting any that would duplicate an id."""
    archive = _open_archive(spark, data_dir, out_dir, ["posts"])
    feed = conform_table(
        read_table(spark, data_dir, "post_feed"), forum.POSTS, keep=["loaddate"]
    )
    return archive_updates.append_loads(archive, "posts", feed, "loaddate")


@short_lived_scratch()
def archive_merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move posts with newer activity in the feed, and their child rows, to their new era."""
    archive = _open_archive(spark, data_dir, out_dir, forum.POST_TABLES)
    return archive_updates.apply_activity_updates(
        archive, read_table(spark, data_dir, "post_feed")
    )


@short_lived_scratch()
def archive_erase_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user_ids: DataFrame | None = None,
    dormant_before: datetime = DORMANT_BEFORE,
) -> DataFrame:
    """Erase the users in ``user_ids`` (dormant users by default) from every archived era."""
    archive = _open_archive(spark, data_dir, out_dir, forum.CORE_TABLES)
    if user_ids is None:
        user_ids = find_dormant_users(archive.store.read("users"), dormant_before)
    subjects = user_ids.select("id")
    return archive_updates.erase_from_archive(
        archive, forum.FOREIGN_KEYS, "users", subjects
    )


@short_lived_scratch()
def archive_offload_era(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live_dir: str | None = None,
    era: str = EXPIRED_ERA,
) -> DataFrame:
    """Archive an era, write the live tables without it, and reconcile the row counts."""
    archive = Archive(Store.open(spark, out_dir, "archive"))
    live_store = Store.open(spark, live_dir or archive.store.files.url("live"), "live")
    tables = read_current_tables(live_store, data_dir, forum.POST_TABLES)
    return retention.offload_era(archive, live_store, tables, archive.eras.named(era))


def archive_cross_era_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived rows that reference a post in another era; dropping it would orphan them."""
    secondary_keys = [
        key for key in forum.KEYS_TO_POSTS if key.via != POST_FOREIGN_KEYS[key.table]
    ]
    keys = [
        *secondary_keys,
        forum.PARENT_POST_FOREIGN_KEY,
        forum.ACCEPTED_ANSWER_FOREIGN_KEY,
    ]
    tables = read_tables(spark, data_dir, {key.table for key in keys})
    return retention.find_cross_era_references(tables, keys, FIVE_YEAR_ERAS)


@short_lived_scratch()
def retention_delete_era(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = _EXPIRED.start,
    end: datetime = _EXPIRED.end,
    dry_run: bool = False,
) -> DataFrame:
    """Cascade-delete the posts last active in a time range and report row counts per step.

    The remaining rows are written to the store. A dry run only returns the report.
    """
    store = Store.open(spark, out_dir, "live")
    tables = read_current_tables(store, data_dir, forum.POST_TABLES)
    cascade = retention.delete_range(tables, start, end, dry_run)
    report = cascade.report() if dry_run else cascade.apply(store)
    return report.drop("hops")


def retention_drop_era(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    era: str = EXPIRED_ERA,
) -> DataFrame:
    """Drop an entire era from the archive and list the remaining rows."""
    archive = _open_archive(spark, data_dir, out_dir, forum.POST_TABLES)
    retention.drop_era(archive, era)
    return archive.contents()


def retention_drop_vs_delete(
    spark: SparkSession, data_dir: str, *, era: str = EXPIRED_ERA
) -> DataFrame:
    """List rows that differ between dropping an archived era and deleting it from live tables."""
    tables = read_tables(spark, data_dir, forum.POST_TABLES)
    return retention.compare_retention_methods(
        tables, FIVE_YEAR_ERAS, FIVE_YEAR_ERAS.named(era)
    )


def _open_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    names: Iterable[str],
    eras: Eras = FIVE_YEAR_ERAS,
) -> Archive:
    archive = Archive(Store.open(spark, out_dir, "archive"), eras)
    if not archive.names:
        archive.load(read_tables(spark, data_dir, names))
    if missing := sorted(set(names) - set(archive.names)):
        raise ValueError(f"the archive in {out_dir} lacks {missing}; rebuild it first")
    return archive
