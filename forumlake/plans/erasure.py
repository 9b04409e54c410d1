"""Jobs that erase users or preview the impact of an erasure.

Erasure jobs read each table from ``out_dir`` if it exists there and fall back to the input
otherwise, so a later run never restores rows deleted by an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import erasure
from forumlake.operators.cascade import CascadeDelete, step_level
from forumlake.operators.frames import union_with_label
from forumlake.plans.defaults import DORMANT_BEFORE, ERASED_USER_ID
from forumlake.sources.forum import (
    CORE_TABLES,
    FOREIGN_KEYS,
    HISTORY_FOREIGN_KEYS,
    UNDECLARED_FOREIGN_KEYS,
)
from forumlake.sources.scratch import short_lived_scratch
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import Store
from forumlake.sources.tables import read_current_tables, read_table, read_tables

# TPC-H has longer foreign key chains than the forum schema, and they converge on lineitem.
TPCH_FOREIGN_KEYS = (
    ForeignKey("nation", ("n_regionkey",), "region", ("r_regionkey",)),
    ForeignKey("customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    ForeignKey("supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ForeignKey("orders", ("o_custkey",), "customer", ("c_custkey",)),
    ForeignKey("lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ForeignKey("lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
)

# Each table's owner column, and the tables whose rows are deleted with a post regardless of owner.
OWNER_COLUMNS = (
    "badges.userid",
    "postcomments.userid",
    "posthistory.userid",
    "posts.owneruserid",
    "votes.userid",
)
EXEMPT_FROM_OWNER_FILTER = ("postcomments", "votes")

REMOVED_COUNT_COLUMNS = {
    "posts": "posts_removed",
    "postcomments": "comments_removed",
    "votes": "votes_removed",
    "badges": "badges_removed",
    "postlinks": "links_removed",
    "tags": "tags_removed",
}
THREAD_COUNT_COLUMNS = {
    "postcomments": "comments_removed",
    "votes": "votes_removed",
    "posthistory": "history_removed",
}


@short_lived_scratch()
def erase_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user_id: int = ERASED_USER_ID,
    dry_run: bool = False,
) -> DataFrame:
    """Cascade-delete one user and report the number of rows removed at each step.

    The remaining rows are written to the store. A dry run only returns the report.
    """
    store = Store.open(spark, out_dir, "erased")
    tables = read_current_tables(store, data_dir, CORE_TABLES)
    cascade = CascadeDelete(
        tables, FOREIGN_KEYS, "users", F.col("id") == user_id, dry_run=dry_run
    )
    report = cascade.report() if dry_run else cascade.apply(store)
    level = step_level(F.col("hops")).alias("step_level")
    return report.select("step", level, "table_name", "via", "removed", "remaining")


@short_lived_scratch()
def erase_users_bulk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user_ids: DataFrame | None = None,
    dormant_before: datetime = DORMANT_BEFORE,
) -> DataFrame:
    """Erase the users in ``user_ids`` (dormant users by default) and list the remaining rows.

    Writes the updated tables to the store, along with per-step delete counts as ``removal_report``.
    """
    store = Store.open(spark, out_dir, "erased")
    tables = read_current_tables(store, data_dir, CORE_TABLES)
    if user_ids is None:
        user_ids = erasure.find_dormant_users(tables["users"], dormant_before)
    CascadeDelete(tables, FOREIGN_KEYS, "users", user_ids.select("id")).apply(store)
    return union_with_label({name: store.read(name).select("id") for name in tables})


@short_lived_scratch()
def erasure_owner_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    user_ids: DataFrame | None = None,
    dormant_before: datetime = DORMANT_BEFORE,
    keys: Sequence[ForeignKey] = FOREIGN_KEYS + HISTORY_FOREIGN_KEYS,
    owners: Sequence[str] = OWNER_COLUMNS,
    exempt: Sequence[str] = EXEMPT_FROM_OWNER_FILTER,
    dry_run: bool = False,
) -> DataFrame:
    """Erase users from the forum tables and post history, retaining rows owned by other users.

    The data subjects are the users in ``user_ids``, or dormant users by default. In tables that
    have an ``owners`` column and are not ``exempt``, only the subject's own rows are deleted.
    Returns every row the cascade reaches, labeled ``removed`` or ``spared``, and writes that result
    as ``erasure_outcomes`` alongside the updated tables. A dry run only returns the result.
    """
    store = Store.open(spark, out_dir, "erased")
    tables = read_current_tables(
        store, data_dir, {"users", *(key.table for key in keys)}
    )
    if user_ids is None:
        subjects = erasure.find_dormant_users(tables["users"], dormant_before)
    else:
        subjects = tables["users"].select("id").join(user_ids, "id", "left_semi")
    owner_columns = dict(owner.split(".") for owner in owners)
    owner_filters = {
        table: column for table, column in owner_columns.items() if table not in exempt
    }
    outcomes = erasure.classify_erasure_outcomes(
        tables, keys, "users", subjects, owner_filters, dry_run
    )
    if dry_run:
        return outcomes
    cascade = CascadeDelete(
        tables,
        keys,
        "users",
        subjects,
        owned_only=owner_filters,
        spared_may_dangle=True,
    )
    cascade.apply(store, beside=store.write_all({"erasure_outcomes": outcomes}))
    return store.read("erasure_outcomes")


def erasure_manifest(
    spark: SparkSession, data_dir: str, *, dormant_before: datetime = DORMANT_BEFORE
) -> DataFrame:
    """List the rows that erasing each dormant user would delete, and the key that matches each."""
    tables = read_tables(spark, data_dir, CORE_TABLES)
    subjects = erasure.find_dormant_users(tables["users"], dormant_before)
    return erasure.find_erasure_rows(tables, FOREIGN_KEYS, "users", subjects)


def erasure_dry_run_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that erasing each user alone would delete, including other users' rows."""
    tables = read_tables(spark, data_dir, CORE_TABLES)
    table = F.col("table_name")
    removed = F.col("removed")
    is_owned_by_others = table.isin("postcomments", "votes") & ~F.col("is_own")
    counts = (
        erasure.count_deletes_per_subject(tables, FOREIGN_KEYS, "users")
        .groupBy(F.col("subject_id").alias("user_id"))
        .agg(
            *(
                F.sum(F.when(table == t, removed)).alias(c)
                for t, c in REMOVED_COUNT_COLUMNS.items()
            ),
            F.sum(removed).alias("total_removed"),
            F.sum(F.when(is_owned_by_others, removed)).alias("others_removed"),
        )
    )
    users = tables["users"].select(F.col("id").alias("user_id"))
    dependent_counts = users.join(counts, "user_id", "left").fillna(0)
    return dependent_counts.withColumn("total_removed", F.col("total_removed") + 1)


def erasure_leftover_references(
    spark: SparkSession, data_dir: str, *, dormant_before: datetime = DORMANT_BEFORE
) -> DataFrame:
    """List rows that would still reference an erased user or post via an undeclared foreign key."""
    tables = read_tables(spark, data_dir, ["users", "posts", "posthistory"])
    subjects = erasure.find_dormant_users(tables["users"], dormant_before)
    return erasure.find_dangling_references(tables, UNDECLARED_FOREIGN_KEYS, subjects)


def erasure_thread_closure(
    spark: SparkSession, data_dir: str, *, dormant_before: datetime = DORMANT_BEFORE
) -> DataFrame:
    """List dormant users' posts and all their descendants, with child row counts for each post."""
    tables = read_tables(spark, data_dir, ["users", "posts", *THREAD_COUNT_COLUMNS])
    subjects = erasure.find_dormant_users(tables["users"], dormant_before)
    child_tables = {
        column: tables[name] for name, column in THREAD_COUNT_COLUMNS.items()
    }
    return erasure.find_erased_threads(tables["posts"], subjects, child_tables)


@short_lived_scratch()
def erasure_declared_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[ForeignKey] = TPCH_FOREIGN_KEYS,
    root: str = "region",
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Cascade-delete from any schema, given its foreign keys, and report row counts per step.

    ``subjects`` holds the key values to delete from the ``root`` table. It defaults to the minimum
    value of that table's first column in the input.
    """
    store = Store.open(spark, out_dir, "erased")
    tables = read_current_tables(store, data_dir, {root, *(key.table for key in keys)})
    if subjects is None:
        first_column = tables[root].columns[0]
        subjects = read_table(spark, data_dir, root).agg(
            F.min(first_column).alias(first_column)
        )
    cascade = CascadeDelete(
        tables, keys, root, subjects, via=",".join(subjects.columns)
    )
    return cascade.apply(store)
