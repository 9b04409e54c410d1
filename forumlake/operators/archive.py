"""The archive: posts and their child rows, partitioned together by era.

Child rows are partitioned by their post's era rather than by their own timestamp, so an entire
era can be expired by dropping one partition per table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.eras import FIVE_YEAR_ERAS, NO_ERA, Eras
from forumlake.operators.frames import Tables, union_all, union_with_label
from forumlake.operators.integrity import (
    find_orphan_rows,
    require_no_violations,
    require_unique_keys,
)
from forumlake.operators.joins import join_hot_keys
from forumlake.session import map_concurrently, run_concurrently
from forumlake.sources.forum import CORE_TABLES, USER_FOREIGN_KEYS
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import (
    QUARANTINE_SUFFIX,
    EXCLUDED_SUFFIX,
    Store,
    TableMetadata,
)

# For each child table, the foreign key to the post that determines a row's era.
POST_FOREIGN_KEYS = {
    "postcomments": "postid",
    "votes": "postid",
    "postlinks": "postid",
    "tags": "wikipostid",
}
PARTITIONED_TABLES = (*POST_FOREIGN_KEYS, "posts")

POST_ACTIVITY_COLUMN = "posts_lastactivitydate"
WHOLE_TABLE = "all"
UNLOADABLE_SUFFIX = "_unloadable"

_SUMMARY_SCHEMA = "table_name string, era string, row_count bigint, max_id bigint, last_activity timestamp_ntz"


class TableStats(NamedTuple):
    """Row count, maximum id and latest partition timestamp (as a string) for a set of rows."""

    row_count: int = 0
    max_id: int | None = None
    last_activity: str | None = None

    @property
    def next_id(self) -> int:
        return (self.max_id or 0) + 1

    def including(self, other: TableStats) -> TableStats:
        non_null = (
            [v for v in pair if v is not None] for pair in zip(self[1:], other[1:])
        )
        return TableStats(
            self.row_count + other.row_count, *(max(v, default=None) for v in non_null)
        )


def get_post_id_column(table_name: str) -> str:
    """Return the name of the post id column that determines a row's partition."""
    return POST_FOREIGN_KEYS.get(table_name, "id")


def get_partition_time_column(table_name: str) -> str:
    """Return the name of the timestamp column that determines a row's partition."""
    return (
        POST_ACTIVITY_COLUMN if table_name in POST_FOREIGN_KEYS else "lastactivitydate"
    )


def assign_child_eras(
    df: DataFrame, post_id_column: str, posts: DataFrame, eras: Eras
) -> DataFrame:
    """Add the parent post's last activity time and ``era`` to each row; either can be null."""
    post_activity = posts.select(
        "id", F.col("lastactivitydate").alias(POST_ACTIVITY_COLUMN)
    )
    joined = join_hot_keys(df, post_activity, {"id": F.col(post_id_column)}, "left")
    return joined.withColumn("era", eras.name_of(POST_ACTIVITY_COLUMN))


def assign_eras(tables: Tables, eras: Eras = FIVE_YEAR_ERAS) -> dict[str, DataFrame]:
    """Return the partitioned tables in ``tables`` with an ``era`` column, null if none matches."""
    posts = tables["posts"]
    children = map_concurrently(
        posts.sparkSession,
        lambda name: assign_child_eras(
            tables[name], POST_FOREIGN_KEYS[name], posts, eras
        ),
        [name for name in POST_FOREIGN_KEYS if name in tables],
    )
    return {
        **children,
        "posts": posts.withColumn("era", eras.name_of("lastactivitydate")),
    }


def require_children_colocated(tables: Tables) -> None:
    """Raise ``IntegrityError`` unless each child row's post is stored in the same era."""
    foreign_keys = [
        ForeignKey(name, (column, "era"), "posts", ("id", "era"))
        for name, column in POST_FOREIGN_KEYS.items()
        if name in tables
    ]
    if foreign_keys:
        require_no_violations(
            find_orphan_rows(tables, foreign_keys), "rows outside their post's era"
        )


class Archive:
    """An era-partitioned archive in a table store. Once persisted, its eras override ``eras``.

    Every change is published together with ``summary`` (row counts per table and era) and
    ``next_ids`` (each table's first id above all archived and excluded ids). Folders are
    immutable, so their statistics are computed once and a change scans only the rows it wrote.
    """

    def __init__(self, store: Store, eras: Eras = FIVE_YEAR_ERAS) -> None:
        self.store = store
        self.eras = Eras(tuple(store.properties.get("era_years", eras.years)))
        self._publishing = Lock()

    @property
    def names(self) -> list[str]:
        """Names of the archived tables, not including the reports stored alongside them."""
        return [name for name in CORE_TABLES if name in self.store.tables]

    @property
    def divided_names(self) -> list[str]:
        """Names of the archived tables that are partitioned by era, child tables before posts."""
        return [name for name in PARTITIONED_TABLES if name in self.names]

    @property
    def side_tables(self) -> dict[str, str]:
        """Mapping from each stored excluded, quarantine or unloadable table to its base table."""
        suffixes = EXCLUDED_SUFFIX, QUARANTINE_SUFFIX, UNLOADABLE_SUFFIX
        candidates = {
            name + suffix: name for name in PARTITIONED_TABLES for suffix in suffixes
        }
        return {
            side: name for side, name in candidates.items() if side in self.store.tables
        }

    def read_all(
        self, pending: Mapping[str, TableMetadata] | None = None
    ) -> dict[str, DataFrame]:
        """Read the archived tables as they would be after publishing ``pending``."""
        tables = {name: self.store.tables[name] for name in self.names} | dict(
            pending or {}
        )
        return {name: self.store.read(table) for name, table in tables.items()}

    def publish(
        self,
        tables: Mapping[str, TableMetadata],
        properties: Mapping[str, Any] | None = None,
        measured: Mapping[str, TableStats] | None = None,
    ) -> None:
        """Atomically replace the given tables, recording the eras and statistics with them.

        New folders are scanned for statistics unless ``measured`` already provides them.
        """
        with self._publishing:
            all_tables = {**self.store.tables, **tables}
            folder_stats = self._measure_folders(all_tables, measured)
            summary = self._add_up(all_tables, folder_stats)
            summary_rows = [
                (*partition, *stats) for partition, stats in summary.items()
            ]
            next_ids = {name: self.total(name, summary).next_id for name, _ in summary}
            reports = {
                "summary": TableMetadata.report(_SUMMARY_SCHEMA, summary_rows),
                "next_ids": TableMetadata.report(
                    "table_name string, next_id bigint", next_ids.items()
                ),
            }
            archive_properties = {
                "era_years": self.eras.years,
                "folder_measures": folder_stats,
            }
            self.store.publish(
                {**tables, **reports}, {**(properties or {}), **archive_properties}
            )

    def summary(self) -> dict[tuple[str, str], TableStats]:
        """Return published statistics by table and era, including empty partitions.

        Excluded rows are reported under the era ``none``.
        """
        return self._add_up(self.store.tables, self._measure_folders(self.store.tables))

    @staticmethod
    def total(
        table_name: str, summary: Mapping[tuple[str, str], TableStats]
    ) -> TableStats:
        """Aggregate one table's statistics across all eras in ``summary``."""
        era_stats = (
            stats for (name, _), stats in summary.items() if name == table_name
        )
        return reduce(TableStats.including, era_stats, TableStats())

    def load(self, tables: Tables) -> None:
        """Overwrite the given tables. Rows with no matching era go to ``<table>_set_aside``."""
        written = self._write(tables)
        archived, excluded = _split_unloadable_rows(written)
        self.publish(archived | excluded, measured=self._measure_folders(written))

    def rebuild(self, tables: Tables) -> DataFrame:
        """Like ``load``, but with integrity checks. Return the row counts per table and era.

        Duplicate ids or child rows outside their post's era raise ``IntegrityError`` and leave
        the existing archive unchanged. Rows that reference a nonexistent user are published as
        ``missing_users``.
        """
        written = self._write(tables)
        archived, excluded = _split_unloadable_rows(written)
        archived_dfs = {
            name: self.store.read(table) for name, table in archived.items()
        }
        user_keys = [key for key in USER_FOREIGN_KEYS if key.table in archived_dfs]
        folder_stats, orphans, *_ = run_concurrently(
            self.store.spark,
            lambda: self._measure_folders(written),
            lambda: self.store.write_all(
                {"missing_users": find_orphan_rows(archived_dfs, user_keys)}
            ),
            lambda: require_unique_keys(archived_dfs),
            lambda: require_children_colocated(archived_dfs),
        )
        self.publish(archived | excluded | orphans, measured=folder_stats)
        return self.store.read("summary")

    def contents(self) -> DataFrame:
        """List all partitioned rows as ``table_name``, ``id``, ``era`` and ``activity_time``."""
        dfs = {
            name: self.store.read(name).select(
                "id", "era", get_partition_time_column(name)
            )
            for name in self.divided_names
        }
        columns = ["id", "era", "activity_time"]
        return union_with_label({name: df.toDF(*columns) for name, df in dfs.items()})

    def _write(self, tables: Tables) -> dict[str, TableMetadata]:
        with_eras = assign_eras(tables, self.eras)

        def write_table(name: str) -> TableMetadata:
            if name not in with_eras:
                return self.store.write(name, tables[name])
            return self.store.write(
                name, with_eras[name].fillna(NO_ERA, "era"), ["era"]
            )

        return map_concurrently(self.store.spark, write_table, tables)

    def _measure_folders(
        self,
        tables: Mapping[str, TableMetadata],
        measured: Mapping[str, TableStats] | None = None,
    ) -> dict[str, TableStats]:
        """Return statistics for each folder in use, computing any uncached ones in a single job."""
        cached_stats = {
            **self.store.properties.get("folder_measures", {}),
            **(measured or {}),
        }
        folder_stats = {
            folder: TableStats(*values) for folder, values in cached_stats.items()
        }
        uncached_dfs = [
            self._rows_to_measure(name, replace(table, writes=(write,)))
            for name, table in _iter_summary_tables(tables)
            for write in table.writes
            if not folder_stats.keys() >= set(write)
        ]
        if uncached_dfs:
            aggregations = F.count("*"), F.max("id"), F.max("placed_at").cast("string")
            stats_rows = (
                union_all(uncached_dfs).groupBy("folder").agg(*aggregations).collect()
            )
            folder_stats |= {
                folder: TableStats(*values) for folder, *values in stats_rows
            }
        in_use = (
            folder
            for _, table in _iter_summary_tables(tables)
            for folder in table.folders
        )
        return {folder: folder_stats.get(folder, TableStats()) for folder in in_use}

    def _rows_to_measure(self, name: str, metadata: TableMetadata) -> DataFrame:
        df = self.store.read(metadata)
        folder = F.lit(metadata.folders[0])
        partition_time = F.lit(None).cast("timestamp_ntz")
        if name in PARTITIONED_TABLES:
            folder = F.concat(
                F.substring_index(folder, "/era=", 1), F.lit("/era="), "era"
            )
            partition_time = F.when(
                F.col("era") != NO_ERA, F.col(get_partition_time_column(name))
            )
        return df.select(
            folder.alias("folder"), "id", partition_time.alias("placed_at")
        )

    def _add_up(
        self,
        tables: Mapping[str, TableMetadata],
        folder_stats: Mapping[str, TableStats],
    ) -> dict[tuple[str, str], TableStats]:
        summary = {}
        for name, table in _iter_summary_tables(tables):
            is_partitioned = name in PARTITIONED_TABLES
            for era in [*self.eras.names, NO_ERA] if is_partitioned else [WHOLE_TABLE]:
                folders = (table.only("era", era) if is_partitioned else table).folders
                acc = summary.get((name, era), TableStats())
                summary[name, era] = reduce(
                    TableStats.including, map(folder_stats.get, folders), acc
                )
        return summary


def _split_unloadable_rows(
    written: dict[str, TableMetadata],
) -> tuple[dict[str, TableMetadata], dict[str, TableMetadata]]:
    """Split the written tables into archived tables and excluded tables of rows with no era."""
    partitioned = [name for name in PARTITIONED_TABLES if name in written]
    archived = written | {
        name: written[name].without("era", NO_ERA) for name in partitioned
    }
    excluded = {
        name + EXCLUDED_SUFFIX: written[name].only("era", NO_ERA)
        for name in partitioned
    }
    return archived, excluded


def _iter_summary_tables(
    tables: Mapping[str, TableMetadata],
) -> Iterator[tuple[str, TableMetadata]]:
    """Yield each archived table and its excluded table, both under the archived table's name."""
    for name in CORE_TABLES:
        yield from (
            (name, tables[n]) for n in (name, name + EXCLUDED_SUFFIX) if n in tables
        )
