"""Append multi-table loads to an archive and roll it forward to later eras."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.eras import NO_ERA, Eras
from forumlake.operators.archive import (
    POST_FOREIGN_KEYS,
    POST_ACTIVITY_COLUMN,
    Archive,
    assign_child_eras,
    require_children_colocated,
)
from forumlake.operators.frames import Tables, create_literal_df
from forumlake.operators.integrity import find_key_violations, require_unique_keys
from forumlake.operators.joins import join_hot_keys, filter_by_bloom
from forumlake.session import map_concurrently, run_concurrently
from forumlake.sources.scratch import stage
from forumlake.sources.store import EXCLUDED_SUFFIX, Store, TableMetadata

REJECTED_IDS_SUFFIX = "_refused_ids"

_APPEND_REPORT_SCHEMA = (
    "table_name string, offered bigint, set_aside bigint, ids_present bigint, accepted boolean, "
    "archive_rows bigint, next_id bigint"
)


def append_tables(archive: Archive, tables: Tables) -> DataFrame:
    """Append one load of partitioned tables, posts first. Each table is appended atomically.

    Posts with no era and child rows with no archived post are upserted by id into the excluded
    tables. A table's remaining rows are all rejected if any of their ids is null, duplicated or
    already archived in any era; those ids are published as ``<table>_refused_ids``.

    Returns one row per table with ``offered``, ``set_aside``, ``ids_present`` and ``accepted``,
    plus ``archive_rows`` and ``next_id`` (the first id above all archived ids) after the append.
    """
    names = [name for name in ("posts", *POST_FOREIGN_KEYS) if name in tables]
    report_rows = [
        (name, *_append_table(archive, name, tables[name])) for name in names
    ]
    return create_literal_df(archive.store.spark, report_rows, _APPEND_REPORT_SCHEMA)


def roll_forward(archive: Archive, eras: Eras) -> None:
    """Atomically change the archive's eras without rewriting the retained partitions.

    Eras that are no longer listed are dropped. Excluded posts that fall in a new era are moved
    into it with their excluded child rows, except rows whose id is null or duplicates that of
    another stored row.
    """
    for era in set(archive.eras) - set(eras):
        if eras.overlapping(era.start, era.end):
            raise ValueError(
                f"the new eras cut {era.name} differently; rebuild the archive"
            )
    store, updated = archive.store, {}
    if set(eras) - set(archive.eras):
        updated = _reprocess_unloadable_rows(archive, eras)
    for name in archive.divided_names:
        updated[name] = updated.get(name, store.tables[name]).only("era", *eras.names)

    updated_dfs = {name: store.read(updated[name]) for name in archive.divided_names}
    run_concurrently(
        store.spark,
        lambda: require_unique_keys(updated_dfs),
        lambda: require_children_colocated(updated_dfs),
    )
    archive.eras = eras
    archive.publish(updated)
    store.finish_removal()


def _append_table(archive: Archive, name: str, df: DataFrame) -> tuple:
    store = archive.store
    if name == "posts":
        with_era = df.withColumn("era", archive.eras.name_of("lastactivitydate"))
    else:
        posts = store.read("posts").select("id", "lastactivitydate")
        posts = stage(filter_by_bloom(posts, "id", df.select(POST_FOREIGN_KEYS[name])))
        with_era = assign_child_eras(df, POST_FOREIGN_KEYS[name], posts, archive.eras)
    written = store.write(name, with_era.fillna(NO_ERA, "era"), ["era"])
    existing = store.tables.get(name, written.only("era"))

    new_ids = store.read(written.without("era", NO_ERA)).select("id")
    rejected = store.write(
        name + REJECTED_IDS_SUFFIX, _find_invalid_ids(new_ids, store.read(existing))
    )
    num_invalid, num_present = (
        store.read(rejected).agg(F.count("*"), F.count_if("is_present")).first()
    )
    is_excluded = F.col("era") == NO_ERA
    num_input, num_excluded = (
        store.read(written).agg(F.count("*"), F.count_if(is_excluded)).first()
    )

    to_publish = written.only("era", NO_ERA) if num_invalid else written
    archive.publish(
        {
            name: existing + to_publish.without("era", NO_ERA),
            name
            + EXCLUDED_SUFFIX: _upsert_unloadable_rows(
                store, name + EXCLUDED_SUFFIX, to_publish
            ),
            name + REJECTED_IDS_SUFFIX: rejected,
        }
    )
    store.purge(written)
    era_stats = {
        key: stats for key, stats in archive.summary().items() if NO_ERA not in key
    }
    totals = archive.total(name, era_stats)
    return (
        num_input,
        num_excluded,
        num_present,
        not num_invalid,
        totals.row_count,
        totals.next_id,
    )


def _find_invalid_ids(new_ids: DataFrame, archived: DataFrame) -> DataFrame:
    """Return new ids that are null, duplicated (``is_repeated``) or archived (``is_present``)."""
    candidates = filter_by_bloom(archived.select("id"), "id", new_ids)
    all_ids = new_ids.withColumn("is_new", F.lit(True)).union(
        candidates.withColumn("is_new", F.lit(False))
    )
    return (
        all_ids.groupBy("id")
        .agg(
            F.count_if("is_new").alias("copies"),
            F.bool_or(~F.col("is_new")).alias("is_present"),
        )
        .where(F.col("copies") > 0)
        .select("id", (F.col("copies") > 1).alias("is_repeated"), "is_present")
        .where(F.col("id").isNull() | F.col("is_repeated") | F.col("is_present"))
    )


def _upsert_unloadable_rows(
    store: Store, side_table: str, incoming: TableMetadata
) -> TableMetadata:
    """Drop excluded rows whose id appears in ``incoming``, then append its rows with no era."""
    existing = store.tables.get(side_table, incoming.only("era"))
    if existing.folders:
        existing_df = store.read(existing)
        incoming_ids = store.read(incoming).select("id")
        if not existing_df.select("id").join(incoming_ids, "id", "left_semi").isEmpty():
            existing = store.write(
                side_table, existing_df.join(incoming_ids, "id", "left_anti"), ["era"]
            )
    return existing + incoming.only("era", NO_ERA)


def _reprocess_unloadable_rows(
    archive: Archive, eras: Eras
) -> dict[str, TableMetadata]:
    """Move excluded rows that fall in ``eras`` to the partitioned tables; return both sets."""
    store = archive.store
    names = [
        name for name in archive.divided_names if name + EXCLUDED_SUFFIX in store.tables
    ]
    if "posts" not in names:
        return {}

    def write_table(name: str, with_era: DataFrame) -> TableMetadata:
        stored_df = store.read(
            store.tables[name] + store.tables[name + EXCLUDED_SUFFIX]
        )
        violations = stage(find_key_violations(stored_df, ["id"]))
        joined = join_hot_keys(
            with_era, violations, ["id"], "left", unique_by=(), nulls_equal=True
        )
        era = F.coalesce(F.when(F.col("cnt").isNull(), F.col("era")), F.lit(NO_ERA))
        return store.write(name, joined.withColumn("era", era).drop("cnt"), ["era"])

    def reprocess_child_table(name: str) -> TableMetadata:
        df = store.read(name + EXCLUDED_SUFFIX).withColumnRenamed(
            POST_ACTIVITY_COLUMN, "known_time"
        )
        with_era = assign_child_eras(df, POST_FOREIGN_KEYS[name], accepted_posts, eras)
        with_time = with_era.withColumn(
            POST_ACTIVITY_COLUMN, F.coalesce(POST_ACTIVITY_COLUMN, "known_time")
        )
        return write_table(name, with_time.select(store.tables[name].schema.names))

    excluded_posts = store.read("posts" + EXCLUDED_SUFFIX)
    posts = write_table(
        "posts", excluded_posts.withColumn("era", eras.name_of("lastactivitydate"))
    )
    accepted_posts = store.read(posts.without("era", NO_ERA))
    written = map_concurrently(
        store.spark, reprocess_child_table, (n for n in names if n in POST_FOREIGN_KEYS)
    )
    updated = {}
    for name, table in (written | {"posts": posts}).items():
        updated[name] = store.tables[name] + table.without("era", NO_ERA)
        updated[name + EXCLUDED_SUFFIX] = table.only("era", NO_ERA)
    return updated
