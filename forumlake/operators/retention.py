"""Expire an era by deleting rows from the live tables or dropping its archive partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.eras import Era, Eras
from forumlake.functions.times import in_time_range
from forumlake.operators.archive import Archive, assign_eras
from forumlake.operators.cascade import REMOVED_BY, CascadeDelete
from forumlake.operators.frames import (
    Tables,
    materialize_report,
    union_all,
    union_with_label,
)
from forumlake.operators.integrity import get_references, require_no_violations
from forumlake.operators.joins import join_hot_keys
from forumlake.sources.forum import KEYS_TO_POSTS
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import Store, TableMetadata


def delete_range(
    tables: Tables, start: datetime, end: datetime, dry_run: bool = False
) -> CascadeDelete:
    """Build a cascading delete of the posts last active in ``[start, end)`` and their dependents."""
    via = "lastactivitydate"
    is_expired = in_time_range(via, start, end)
    return CascadeDelete(
        tables,
        KEYS_TO_POSTS,
        "posts",
        is_expired,
        via,
        declared_order=True,
        dry_run=dry_run,
    )


def drop_era(archive: Archive, era: str) -> None:
    """Atomically drop an era from all partitioned tables, without reading or rewriting any rows.

    Directories written by this run are deleted, child tables before posts. Those from earlier
    runs are published as ``pending_deletion``. The operation is idempotent.
    """
    target_era, store = Era.parse(era), archive.store
    if archive.eras.overlapping(target_era.start, target_era.end) not in (
        [],
        [target_era],
    ):
        raise ValueError(f"unknown era {era!r}; the eras are {archive.eras.names}")
    archive.publish(
        {t: store.tables[t].without("era", era) for t in archive.divided_names}
    )
    store.finish_removal()


def offload_era(
    archive: Archive, live_store: Store, tables: Tables, era: Era
) -> DataFrame:
    """Archive an era's rows, publish the live tables without them, and reconcile the row counts.

    Rows already in the archive are skipped, so an interrupted run is safe to retry.
    Returns per-table counts based on the stored data: ``live_before``, ``archived``, ``deleted``,
    ``deleted_unarchived`` and ``live_after``.
    """
    archive_store = archive.store
    candidates = {
        **tables,
        "posts": tables["posts"].where(era.holds("lastactivitydate")),
    }
    to_archive = {}
    for name, df in assign_eras(candidates, archive.eras).items():
        to_archive[name] = df.where(F.col("era") == era.name)
        if name in archive.names:
            existing_df = archive_store.read(
                archive_store.tables[name].only("era", era.name)
            )
            to_archive[name] = to_archive[name].join(existing_df, "id", "left_anti")
    written = archive_store.write_all(to_archive, ["era"])
    archive.publish(
        {name: archive_store.appended(name, table) for name, table in written.items()}
    )

    deletion = delete_range(tables, era.start, era.end)
    retained_tables = deletion.write_survivors(live_store)
    report = union_all(
        _reconcile_row_counts(
            name,
            before=tables[name],
            removed=deletion.removed(name),
            archived=archive_store.read(
                archive_store.tables[name].only("era", era.name)
            ),
            after=live_store.read(table),
        )
        for name, table in retained_tables.items()
    )
    report = materialize_report(report)
    expected_deleted = F.col("archived") + F.col("deleted_unarchived")
    require_no_violations(
        report.where(F.col("deleted") != expected_deleted),
        "tables that don't reconcile",
    )
    live_store.publish(
        {
            **retained_tables,
            "offload_report": live_store.write("offload_report", report),
        }
    )
    live_store.finish_removal()
    return report


def compare_retention_methods(tables: Tables, eras: Eras, era: Era) -> DataFrame:
    """Return the rows kept by only one of partition drop and cascading delete, and by which."""
    deletion = delete_range(assign_eras(tables, eras), era.start, era.end)
    kept_by_drop = F.col("era").isNotNull() & (F.col("era") != era.name)
    kept_by = F.when(kept_by_drop, "drop").otherwise("delete").alias("kept_by")
    flagged = {
        n: df.select("id", "era", REMOVED_BY) for n, df in deletion.marked.items()
    }
    mismatched_df = union_with_label(flagged).where(
        kept_by_drop != F.col(REMOVED_BY).isNull()
    )
    return mismatched_df.select("table_name", "id", kept_by, "era")


def find_cross_era_references(
    tables: Tables, keys: Sequence[ForeignKey], eras: Eras
) -> DataFrame:
    """Find positive foreign key values in archived rows that match no post in the same era."""
    archived = {
        n: df.where(F.col("era").isNotNull())
        for n, df in assign_eras(tables, eras).items()
    }
    targets = archived["posts"].select("id", "era").toDF("target_id", "target_era")
    positive_keys = [replace(key, positive_only=True) for key in keys]
    references = get_references(archived, positive_keys, ("id", "era"))
    references = references.withColumnRenamed("parent_id", "target_id")
    return (
        join_hot_keys(references, targets, ["target_id"], "left")
        .where(~F.col("era").eqNullSafe(F.col("target_era")))
        .select("table_name", "id", "via", "era", "target_id", "target_era")
    )


def _reconcile_row_counts(
    table_name: str,
    before: DataFrame,
    removed: DataFrame,
    archived: DataFrame,
    after: DataFrame,
) -> DataFrame:
    archived_ids = archived.select("id", F.lit("archived").alias("kind"))
    labeled_df = union_all(
        [
            before.select(F.lit("before").alias("kind")),
            after.select(F.lit("after").alias("kind")),
            removed.join(archived_ids, "id", "left")
            .select("kind")
            .fillna("unarchived"),
        ]
    )

    def count_rows(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    return labeled_df.agg(
        F.lit(table_name).alias("table_name"),
        count_rows("before").alias("live_before"),
        count_rows("archived").alias("archived"),
        (count_rows("before") - count_rows("after")).alias("deleted"),
        count_rows("unarchived").alias("deleted_unarchived"),
        count_rows("after").alias("live_after"),
    )
