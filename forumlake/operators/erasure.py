"""Analyze the impact of an erasure without deleting any data. Tables are keyed by ``id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import in_time_range
from forumlake.operators.ancestry import find_descendants
from forumlake.operators.cascade import step_level
from forumlake.operators.frames import Tables, union_all, union_with_label
from forumlake.operators.integrity import (
    join_keys,
    get_parent_key,
    get_references,
    find_references_to,
)
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.key_graph import compute_table_depths
from forumlake.sources.scratch import stage
from forumlake.sources.specs import ForeignKey


def find_dormant_users(users: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``id`` of each user whose last access time is non-null and before ``cutoff``."""
    return users.where(in_time_range("lastaccessdate", None, cutoff)).select("id")


def find_erasure_rows(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    subjects: DataFrame,
    cascade_condition: Column | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Return the rows affected by erasing ``subjects`` from ``root``, once per foreign key.

    Output columns: ``subject_id``, ``table_name``, ``id``, ``via``, ``step_level``. If
    ``cascade_condition`` is given, the erasure cascades only through affected rows that satisfy
    it. With ``dry_run``, no intermediate results are staged.
    """
    cascade_condition = F.lit(True) if cascade_condition is None else cascade_condition
    affected_df = subjects.select(
        F.col("id").alias("subject_id"),
        F.lit(root).alias("table_name"),
        "id",
        F.lit("id").alias("via"),
        F.lit(0).alias("hops"),
    )
    for parent, depth in compute_table_depths(root, foreign_keys).items():
        if incoming_keys := [fk for fk in foreign_keys if fk.parent == parent]:
            parent_ids = (
                affected_df.where((F.col("table_name") == parent) & cascade_condition)
                .select("subject_id", F.col("id").alias("parent_id"))
                .distinct()
            )
            references = get_references(tables, incoming_keys)
            parent_ids = parent_ids if dry_run else stage(parent_ids)
            children = join_hot_keys(references, parent_ids, ["parent_id"], "inner")
            affected_df = affected_df.unionByName(
                children.withColumn("hops", F.lit(depth + 1)).select(
                    affected_df.columns
                )
            )
    return affected_df.withColumn("step_level", step_level(F.col("hops"))).drop("hops")


def classify_erasure_outcomes(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: str,
    subjects: DataFrame,
    owner_columns: Mapping[str, str],
    dry_run: bool = False,
) -> DataFrame:
    """Return each affected row's ``outcome`` and the lowest ``subject_id`` that causes it.

    ``owner_columns`` maps a table to the foreign key to ``root`` that identifies a row's owner. In
    those tables, only a subject's own rows are ``removed``; other affected rows are ``spared``.
    """
    if invalid_columns := set(owner_columns.items()) - {
        (fk.table, fk.via) for fk in foreign_keys if fk.parent == root
    }:
        raise ValueError(
            f"the owner columns {sorted(invalid_columns)} are not foreign keys to {root}"
        )
    owner_cases = (
        F.when(F.col("table_name") == table, via)
        for table, via in owner_columns.items()
    )
    is_removed = F.coalesce(*owner_cases, F.col("via")) == F.col("via")
    outcome = F.when(is_removed, "removed").otherwise("spared").alias("outcome")
    return (
        find_erasure_rows(tables, foreign_keys, root, subjects, is_removed, dry_run)
        .groupBy("table_name", "id")
        .agg(F.min(F.struct(outcome, "subject_id")).alias("first"))
        .select("table_name", "id", "first.*")
    )


def count_deletes_per_subject(
    tables: Tables, foreign_keys: Sequence[ForeignKey], root: str
) -> DataFrame:
    """Count the rows that erasing each subject individually would delete from each table.

    Returns partial counts to be summed: ``subject_id``, ``table_name``, ``removed`` and
    ``is_own``, which is true if the rows reference the subject directly. A row reachable through
    several foreign keys is counted once. Subjects are not validated against the root table.
    """
    parent_lookups: dict[str, DataFrame] = {}
    partial_counts = []
    depths = compute_table_depths(root, foreign_keys)
    for table in list(depths)[1:]:
        outgoing_keys = [
            fk for fk in foreign_keys if fk.table == table and fk.parent in depths
        ]
        direct_subjects = [
            get_parent_key(fk) for fk in outgoing_keys if fk.parent == root
        ]
        fk_columns = [column for fk in outgoing_keys for column in fk.columns]
        fk_counts = (
            tables[table].groupBy(*fk_columns).agg(F.count("*").alias("removed"))
        )
        joined_df, inherited_subjects = _join_parents(
            fk_counts, tables[table], outgoing_keys, parent_lookups
        )
        subjects = [*direct_subjects, *inherited_subjects]
        subject_structs = [
            F.struct(
                reduce(F.nullif, subjects[:i], subject).alias("subject_id"),
                F.lit(i < len(direct_subjects)).alias("is_own"),
            )
            for i, subject in enumerate(subjects)
        ]
        partial_counts.append(
            joined_df.select(
                F.lit(table).alias("table_name"),
                "removed",
                F.inline(F.array(*subject_structs)),
            )
        )
        if any(fk.parent == table for fk in foreign_keys):
            joined_df, inherited_subjects = _join_parents(
                tables[table], tables[table], outgoing_keys, parent_lookups
            )
            parent_lookups[table] = joined_df.select(
                "id", *direct_subjects, *inherited_subjects
            )
    return union_all(partial_counts).dropna(subset="subject_id")


def find_dangling_references(
    tables: Tables, foreign_keys: Sequence[ForeignKey], subjects: DataFrame
) -> DataFrame:
    """Return the distinct references left dangling by erasing the subjects and their posts."""
    posts, subjects = tables["posts"], stage(subjects)
    owned_post_ids = stage(_join_on_owner(posts, subjects, "left_semi").select("id"))
    erased_ids = {"users": subjects, "posts": owned_post_ids}
    remaining_tables = {**tables, "posts": _join_on_owner(posts, subjects, "left_anti")}
    dangling_df = find_references_to(
        remaining_tables, foreign_keys, erased_ids
    ).distinct()
    return dangling_df.withColumnsRenamed(
        {"parent_table": "erased_table", "parent_id": "erased_id"}
    )


def find_erased_threads(
    posts: DataFrame, subjects: DataFrame, dependents: Tables
) -> DataFrame:
    """Return ``postid``, ``depth`` and ``subject_id`` for subjects' posts and their descendants.

    Each table in ``dependents`` adds a column of the same name, counting its distinct IDs per post.
    """
    nodes = _join_on_owner(posts, subjects.withColumn("seed", F.col("id")), "left")
    nodes = nodes.withColumn(
        "parent_id", F.when(F.col("parentid") > 0, F.col("parentid"))
    )
    erased_posts = stage(find_descendants(nodes).toDF("postid", "depth", "subject_id"))
    dependents_df = union_with_label(
        {name: df.select("id", "postid") for name, df in dependents.items()}
    )
    counts = (
        join_hot_keys(
            dependents_df, erased_posts.select("postid"), ["postid"], "left_semi"
        )
        .distinct()
        .groupBy("postid")
        .agg(
            *(
                F.count_if(F.col("table_name") == name).alias(name)
                for name in dependents
            )
        )
    )
    return erased_posts.join(counts, "postid", "left").fillna(0)


def _join_on_owner(posts: DataFrame, users: DataFrame, how: str) -> DataFrame:
    return join_hot_keys(posts, users, {"id": F.col("owneruserid")}, how)


def _join_parents(
    df: DataFrame,
    source_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parent_lookups: Tables,
) -> tuple[DataFrame, list[Column]]:
    """Left join ``df`` to ID-to-subject lookups; return the result and the new subject columns."""
    inherited_subjects = []
    unique_columns = (
        ["id"]
        if "id" in df.columns
        else [column for fk in foreign_keys for column in fk.columns]
    )
    for fk_index, fk in enumerate(foreign_keys):
        if fk.parent in parent_lookups:
            parent_df = parent_lookups[fk.parent]
            subject_columns = [
                f"_subject_{fk_index}_{i}" for i in range(1, len(parent_df.columns))
            ]
            lookup = parent_df.toDF("id", *subject_columns)
            on = join_keys(fk)
            df = join_hot_keys(
                df, lookup, on, "left", unique_by=unique_columns, source=source_df
            )
            inherited_subjects += map(F.col, subject_columns)
    return df, inherited_subjects
