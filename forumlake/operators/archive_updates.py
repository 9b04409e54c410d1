"""Archive updates: append loads, move posts with new activity between eras, and erase users.

Each update rewrites only the affected era partitions and is published atomically.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forumlake.functions.eras import NO_ERA
from forumlake.operators.archive import (
    PARTITIONED_TABLES,
    UNLOADABLE_SUFFIX,
    WHOLE_TABLE,
    Archive,
    get_post_id_column,
    get_partition_time_column,
    require_children_colocated,
)
from forumlake.operators.cascade import REMOVED_BY, CascadeDelete
from forumlake.operators.frames import (
    Tables,
    create_literal_df,
    union_all,
    union_with_label,
)
from forumlake.operators.integrity import require_no_violations
from forumlake.operators.joins import join_hot_keys
from forumlake.session import map_concurrently, run_concurrently
from forumlake.sources.scratch import stage
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import Store, TableMetadata

REJECTED_IDS_TABLE = "refused_ids"

_ERASURE_REPORT_SCHEMA = "table_name string, era string, rows_before bigint, removed bigint, rows_after bigint"


def append_loads(
    archive: Archive, name: str, df: DataFrame, load_column: str
) -> DataFrame:
    """Append rows to a partitioned table one load at a time, in ascending ``load_column`` order.

    Rows with no id or no era are excluded. An entire load is rejected if any of its remaining ids
    is duplicated within the load or already archived in any era, including by an earlier load.
    This call's excluded rows are published as ``<name>_unloadable`` and its invalid ids as
    ``refused_ids``. Returns one row per load with ``offered``, ``set_aside``, ``ids_repeated``,
    ``ids_present``, ``accepted`` and ``archive_rows``.

    The archived ids are scanned once, regardless of the number of loads.
    """
    store = archive.store
    existing_df = store.read(name)
    df = df.withColumn("era", archive.eras.name_of(get_partition_time_column(name)))
    is_loadable = F.col("id").isNotNull() & F.col("era").isNotNull()
    id_summary = stage(
        _summarize_load_ids(df.where(is_loadable), existing_df, load_column)
    )

    accepted_counts: dict[Any, int] = {}
    for load_id, row_count, conflicting_loads in _get_candidate_loads(
        id_summary, load_column
    ):
        if accepted_counts.keys().isdisjoint(conflicting_loads):
            load_df = df.where(is_loadable & (F.col(load_column) == load_id)).select(
                existing_df.columns
            )
            archive.publish(
                {name: store.tables[name] + store.write(name, load_df, ["era"])}
            )
            accepted_counts[load_id] = row_count
    accepted_loads = F.lit(list(accepted_counts)).cast(
        ArrayType(df.schema[load_column].dataType)
    )

    is_duplicate = F.col("copies") > 1
    is_present = F.col("was_archived") | F.arrays_overlap(
        "earlier_loads", accepted_loads
    )
    rejected = id_summary.where(is_duplicate | is_present).select(
        load_column,
        "id",
        is_duplicate.alias("is_repeated"),
        is_present.alias("is_present"),
    )
    unloadable = df.where(~is_loadable).withColumn("era", F.lit(NO_ERA))
    store.publish(
        store.write_all(
            {REJECTED_IDS_TABLE: rejected, name + UNLOADABLE_SUFFIX: unloadable}
        )
    )

    running_totals = F.lit(
        list(accumulate(accepted_counts.values(), initial=existing_df.count()))
    )
    num_accepted = F.size(
        F.filter(accepted_loads, lambda load: load <= F.col(load_column))
    )
    report = _build_load_report(
        df, is_loadable, store.read(REJECTED_IDS_TABLE), load_column
    )
    return report.withColumn(
        "archive_rows", running_totals[num_accepted].cast("bigint")
    )


def append_unique(archive: Archive, name: str, df: DataFrame) -> None:
    """Append a single load, or raise ``IntegrityError`` if it would create duplicate ids."""
    append_loads(archive, name, df.withColumn("load", F.lit(1)), "load")
    require_no_violations(
        archive.store.read(REJECTED_IDS_TABLE), "ids that would be stored twice"
    )


def apply_activity_updates(archive: Archive, updates: DataFrame) -> DataFrame:
    """Update archived posts and their child rows to the latest activity time in ``updates``.

    Rows move to the era of the new timestamp. Only timestamps that fall in an era and are later
    than the stored one are applied. Returns the updated rows, also published as ``moved_rows``,
    with ``table_name``, ``id``, ``old_era``, ``new_era`` and ``activity_time``.
    """
    store = archive.store
    latest_activity = (
        updates.where(archive.eras.name_of("lastactivitydate").isNotNull())
        .groupBy("id")
        .agg(F.max("lastactivitydate").alias("activity_time"))
    )
    post_updates = stage(
        latest_activity.join(store.read("posts"), "id")
        .where(F.col("activity_time") > F.col("lastactivitydate"))
        .select(
            "id",
            "activity_time",
            archive.eras.name_of("activity_time").alias("new_era"),
        )
    )

    changes, updated = [], {}
    for name in archive.divided_names:
        df = store.read(name)
        time_column = get_partition_time_column(name)
        joined = join_hot_keys(
            df, post_updates, {"id": F.col(get_post_id_column(name))}, "left"
        )
        changes.append(
            joined.where(F.col("new_era").isNotNull()).select(
                F.lit(name).alias("table_name"),
                "id",
                F.col("era").alias("old_era"),
                "new_era",
                "activity_time",
            )
        )
        updated[name] = joined.withColumn("old_era", F.col("era")).withColumns(
            {
                time_column: F.coalesce("activity_time", time_column),
                "era": F.coalesce("new_era", "era"),
            }
        )

    moved_rows = store.write("moved_rows", union_all(changes))
    affected_eras = _collect_eras_by_table(store.read(moved_rows), "old_era")
    rewritten = _rewrite_eras(store, updated, affected_eras, "old_era")
    require_children_colocated(archive.read_all(rewritten))
    archive.publish({**rewritten, "moved_rows": moved_rows})
    store.purge()
    return store.read(moved_rows)


def erase_from_archive(
    archive: Archive, foreign_keys: Sequence[ForeignKey], root: str, subjects: DataFrame
) -> DataFrame:
    """Delete the subjects and all archived rows that depend on them, across all eras.

    Dependent excluded and quarantined rows are also deleted but not counted. Returns one row per
    table and era with ``rows_before``, ``removed`` and ``rows_after`` (counted from storage).
    """
    stats_before = archive.summary()
    cascade = CascadeDelete(
        archive.read_all(), foreign_keys, root, subjects, carry=["era"]
    )
    removed_counts, side_tables = run_concurrently(
        archive.store.spark,
        lambda: _count_removed_by_era(cascade),
        lambda: _erase_from_side_tables(archive, cascade),
    )
    affected_eras = {
        name: [era for table, era in removed_counts if table == name]
        for name, _ in removed_counts
    }
    remaining = {name: cascade.survivors(name) for name in affected_eras}
    archive.publish(
        _rewrite_eras(archive.store, remaining, affected_eras, "era") | side_tables
    )
    archive.store.finish_removal()

    report_rows = [
        (
            *partition,
            stats_before[partition].row_count,
            removed_counts[partition],
            stats.row_count,
        )
        for partition, stats in archive.summary().items()
        if NO_ERA not in partition
    ]
    return create_literal_df(archive.store.spark, report_rows, _ERASURE_REPORT_SCHEMA)


def _summarize_load_ids(
    df: DataFrame, archived: DataFrame, load_column: str
) -> DataFrame:
    """Return one row per load and id with ``copies``, ``earlier_loads`` and ``was_archived``."""
    window = (
        Window.partitionBy("id")
        .orderBy(load_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy("id", load_column)
        .agg(F.count("*").alias("copies"))
        .withColumn("earlier_loads", F.collect_list(load_column).over(window))
        .join(archived.select("id", F.lit(True).alias("was_archived")), "id", "left")
        .fillna(False, "was_archived")
    )


def _get_candidate_loads(id_summary: DataFrame, load_column: str) -> list[Row]:
    """Return the loads with no duplicate or already archived ids, in ascending order.

    Each row holds the load, its row count and the earlier loads that share an id with it.
    """
    return sorted(
        id_summary.select(
            "*", F.posexplode_outer("earlier_loads").alias("place", "rival")
        )
        .groupBy(load_column)
        .agg(
            F.count_if(F.zeroifnull("place") == 0),
            F.collect_set("rival"),
            F.bool_or((F.col("copies") > 1) | F.col("was_archived")).alias(
                "is_refused"
            ),
        )
        .where(~F.col("is_refused"))
        .drop("is_refused")
        .collect()
    )


def _build_load_report(
    df: DataFrame, is_loadable: Column, rejected: DataFrame, load_column: str
) -> DataFrame:
    violation_counts = rejected.groupBy(load_column).agg(
        F.count_if("is_repeated").alias("ids_repeated"),
        F.count_if("is_present").alias("ids_present"),
    )
    return (
        df.groupBy(load_column)
        .agg(F.count("*").alias("offered"), F.count_if(~is_loadable).alias("set_aside"))
        .join(violation_counts, load_column, "left")
        .fillna(0, ["ids_repeated", "ids_present"])
        .withColumn("accepted", F.col("ids_repeated") + F.col("ids_present") == 0)
    )


def _erase_from_side_tables(
    archive: Archive, cascade: CascadeDelete
) -> dict[str, TableMetadata]:
    """Apply the cascading delete to the side tables and return those that were rewritten."""
    if post_side_tables := [
        side for side, name in archive.side_tables.items() if name == "posts"
    ]:
        cascade = cascade.including(
            "posts", union_all(map(archive.store.read, post_side_tables))
        )

    def erase_from_table(side_table: str) -> TableMetadata | None:
        marked = cascade.mark(
            archive.side_tables[side_table], archive.store.read(side_table)
        )
        if marked.where(F.col(REMOVED_BY).isNotNull()).isEmpty():
            return None
        remaining = marked.where(F.col(REMOVED_BY).isNull()).drop(REMOVED_BY)
        return archive.store.write(side_table, remaining, ["era"])

    written = map_concurrently(
        archive.store.spark, erase_from_table, archive.side_tables
    )
    return {side: table for side, table in written.items() if table is not None}


def _count_removed_by_era(cascade: CascadeDelete) -> Counter[tuple[str, str]]:
    def select_removed_eras(name: str) -> DataFrame:
        era = F.col("era") if name in PARTITIONED_TABLES else F.lit(WHOLE_TABLE)
        return cascade.removed(name).select(era.alias("era"))

    removed = union_with_label(
        {name: select_removed_eras(name) for name in cascade.marked}
    )
    count_rows = removed.groupBy("table_name", "era").count().collect()
    return Counter({(name, era): count for name, era, count in count_rows})


def _collect_eras_by_table(df: DataFrame, era_column: str) -> dict[str, list[str]]:
    return dict(df.groupBy("table_name").agg(F.collect_set(era_column)).collect())


def _rewrite_eras(
    store: Store,
    tables: Tables,
    affected_eras: Mapping[str, Sequence[str]],
    source_era_column: str,
) -> dict[str, TableMetadata]:
    """Rewrite the rows from each table's affected eras, or the whole table if unpartitioned."""

    def rewrite_table(name: str) -> TableMetadata:
        existing = store.tables[name]
        if name not in PARTITIONED_TABLES:
            return store.write(name, tables[name])
        df = tables[name].where(F.col(source_era_column).isin(affected_eras[name]))
        written = store.write(name, df.select(existing.schema.names), ["era"])
        return existing.without("era", *affected_eras[name]) + written

    return map_concurrently(store.spark, rewrite_table, affected_eras)
