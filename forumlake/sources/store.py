"""Atomic commits for Parquet tables: an interrupted job leaves either the old or the new state.

Spark writes data to a new directory under ``data/``. The data becomes visible when a small JSON
manifest listing every table's directories is added under ``manifests/``. Files are never
overwritten, so table replacements, appends and partition drops are all atomic, even across
tables. A store supports only one writing application at a time.
"""

from __future__ import annotations

import json
import logging
import warnings
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.operators.frames import create_literal_df
from forumlake.session import map_concurrently
from forumlake.sources.files import RootedFileSystem
from forumlake.sources.scratch import new_checkpoint_path

logger = logging.getLogger(__name__)

# Suffixes of the companion tables for rows that match no partition and rows that fail validation.
EXCLUDED_SUFFIX = "_set_aside"
QUARANTINE_SUFFIX = "_quarantine"

PENDING_DELETION = "pending_deletion"

# Directories written during this run by any Store instance. Only these may be deleted.
_written_in_this_run: set[str] = set()


class DeletionPending(UserWarning):
    """Warns that rows deleted from all tables may still exist in files from a previous run."""


@dataclass(frozen=True)
class Merge:
    """Defines how to merge rows with the same ``key``, using a SQL aggregate per non-key column."""

    key: Sequence[str]
    aggregates: Mapping[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        agg_cols = (
            F.expr(agg_expr).alias(name) for name, agg_expr in self.aggregates.items()
        )
        return rows.groupBy(*self.key).agg(*agg_cols)


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and the partition directories of each write, oldest first.

    If ``merge`` is set, each write has one row per key and is upserted into the earlier writes.
    Small report tables have no directories; their rows are inlined in the manifest as ``lines``.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    writes: tuple[tuple[str, ...], ...] = ()
    merge: Merge | None = None
    lines: Sequence[Sequence[Any]] = ()

    @classmethod
    def report(cls, schema_ddl: str, rows: Iterable[Sequence[Any]]) -> TableMetadata:
        return cls(StructType.fromDDL(schema_ddl), lines=[list(row) for row in rows])

    @property
    def folders(self) -> list[str]:
        return [path for write in self.writes for path in write]

    def values(self, column: str) -> list[str]:
        """Return the distinct values of a partition column as sorted strings."""
        return sorted({_parse_partition_value(path, column) for path in self.folders})

    def where(self, column: str, predicate: Callable[[str], bool]) -> TableMetadata:
        """Filter to the partitions whose string value for ``column`` satisfies ``predicate``."""
        writes = tuple(
            tuple(
                path
                for path in write
                if predicate(_parse_partition_value(path, column))
            )
            for write in self.writes
        )
        return replace(self, writes=writes)

    def only(self, column: str, *values: str) -> TableMetadata:
        return self.where(column, lambda value: value in values)

    def without(self, column: str, *values: str) -> TableMetadata:
        return self.where(column, lambda value: value not in values)

    def select(self, *columns: str) -> TableMetadata:
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def __add__(self, other: TableMetadata) -> TableMetadata:
        if self._shape() != other._shape():
            raise ValueError(f"cannot append {other._shape()} to {self._shape()}")
        return replace(
            self, writes=self.writes + other.writes, merge=self.merge or other.merge
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "writes": self.writes,
            "merge": self.merge and asdict(self.merge),
            "lines": self.lines,
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> TableMetadata:
        return cls(
            StructType.fromJson(data["schema"]),
            tuple(data["partition_by"]),
            tuple(tuple(write) for write in data["writes"]),
            data["merge"] and Merge(**data["merge"]),
            data.get("lines", ()),
        )

    def _shape(self) -> tuple[list[str], tuple[str, ...]]:
        return sorted(field.simpleString() for field in self.schema), self.partition_by


@dataclass(frozen=True)
class ChangeSet:
    """Changes that a run or micro-batch has written but not yet committed."""

    appended: Mapping[str, TableMetadata]
    replaced: Mapping[str, TableMetadata] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    def __or__(self, other: ChangeSet) -> ChangeSet:
        return ChangeSet(
            *({**value, **vars(other)[name]} for name, value in vars(self).items())
        )

    def tables(self, store: Store) -> dict[str, TableMetadata]:
        """Return the metadata to commit for each changed table."""
        return {n: store.appended(n, new) for n, new in self.appended.items()} | dict(
            self.replaced
        )


class Store:
    """A manifest-based store of the tables and properties committed under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = RootedFileSystem(spark, root)
        self.version = self._newest_version()
        self.tables: dict[str, TableMetadata] = {}
        self.properties: dict[str, Any] = {}
        self._retired: list[str] = []
        self._lock = Lock()
        if self.version:
            manifest = json.loads(
                self.files.read_text(_get_manifest_path(self.version))
            )
            self.tables = {
                name: TableMetadata.from_json(t)
                for name, t in manifest["tables"].items()
            }
            self.properties = manifest["properties"]

    @classmethod
    def open(cls, spark: SparkSession, root: str | None, label: str) -> Store:
        """Open the store at ``root``, or an empty one in the shared directory if it is None."""
        if root is None:
            root = new_checkpoint_path(spark, label)
            logger.info("no output folder was given; writing to %s", root)
        return cls(spark, root)

    def read(self, table: str | TableMetadata) -> DataFrame:
        """Read a committed table by name, or all or part of any written table by its metadata."""
        if isinstance(table, str):
            if table not in self.tables:
                raise KeyError(
                    f"{self.files.root} has no {table!r}, only {sorted(self.tables)}"
                )
            table = self.tables[table]
        if table.lines:
            return create_literal_df(self.spark, table.lines, table.schema)
        if not table.folders:
            null_struct = F.lit(None).cast(table.schema).alias("row")
            return (
                self.spark.range(1)
                .select(null_struct)
                .select("row.*")
                .where(F.lit(False))
            )
        df = (
            self.spark.read.schema(table.schema)
            .option("basePath", self.files.url("data"))
            .parquet(*map(self.files.url, table.folders))
        )
        if table.merge and len(table.writes) > 1:
            df = table.merge.apply(df)
        return df.select(table.schema.names)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableMetadata:
        """Write ``rows`` to a new directory. They are invisible to readers until committed."""
        write_dir = f"data/write={name}-{uuid4().hex}"
        _written_in_this_run.add(self.files.uri(write_dir))
        rows.write.partitionBy(*partition_by).parquet(self.files.url(write_dir))
        partition_dirs = self.files.matching(
            "/".join([write_dir, *(f"{c}=*" for c in partition_by)])
        )
        if not partition_dirs:
            self._delete_own([write_dir])
        return TableMetadata(rows.schema, tuple(partition_by), (tuple(partition_dirs),))

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, TableMetadata]:
        return map_concurrently(
            self.spark,
            lambda name: self.write(name, tables[name], partition_by),
            tables,
        )

    def appended(self, name: str, new_write: TableMetadata) -> TableMetadata:
        """Return the committed table's metadata, if any, with ``new_write`` appended."""
        return self.tables[name] + new_write if name in self.tables else new_write

    def publish(
        self,
        tables: Mapping[str, TableMetadata],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace the given tables and properties, leaving all others unchanged."""
        with self._lock:
            version = self.version + 1
            all_tables = {**self.tables, **tables}
            all_properties = {**self.properties, **(properties or {})}
            manifest = {
                "version": version,
                "properties": all_properties,
                "tables": {name: table.to_json() for name, table in all_tables.items()},
            }
            self.files.create_text(_get_manifest_path(version), json.dumps(manifest))
            self._retired += [
                p for n in tables if n in self.tables for p in self.tables[n].folders
            ]
            self.version, self.tables, self.properties = (
                version,
                all_tables,
                all_properties,
            )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace table ``name`` with ``rows``, commit it and read it back."""
        self.publish({name: self.write(name, rows)})
        return self.read(name)

    def purge(self, *uncommitted: TableMetadata) -> None:
        """Delete this run's directories that this instance replaced, dropped or never committed."""
        with self._lock:
            referenced = self._needed_folders()
            self._retired += [path for table in uncommitted for path in table.folders]
            orphaned = [path for path in self._retired if path not in referenced]
            self._delete_own(
                p if _get_write_dir(p) in referenced else _get_write_dir(p)
                for p in orphaned
            )
            self._retired = []

    def finish_removal(self) -> None:
        """Delete all of this run's unreferenced directories after a drop or an erasure.

        Unreferenced directories from previous runs are not deleted, but are listed in the
        ``pending_deletion`` table. While any remain, the removal is incomplete and a
        ``DeletionPending`` warning is issued.
        """
        self.purge()
        self._delete_own(self._unused())
        pending_dirs = self.unused_folders()
        if pending_dirs or PENDING_DELETION in self.tables:
            self.publish(
                {
                    PENDING_DELETION: TableMetadata.report(
                        "folder string", zip(pending_dirs)
                    )
                }
            )
        if pending_dirs:
            location = f"the table {PENDING_DELETION} of {self.files.root}"
            message = (
                f"the removal is incomplete until the folders in {location} are deleted"
            )
            warnings.warn(DeletionPending(message), stacklevel=2)

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories. The store never deletes those from previous runs."""
        return sorted(map(self.files.url, self._unused()))

    def _unused(self) -> list[str]:
        referenced = self._needed_folders()
        parents = {path.rpartition("/")[0] for path in referenced} - {""} | {"data"}
        existing = (
            p for parent in parents for p in self.files.matching(f"{parent}/*=*")
        )
        return [path for path in existing if path not in referenced]

    def _needed_folders(self) -> set[str]:
        """Return the directories referenced by any table, along with their ancestors."""
        table_dirs = (path for table in self.tables.values() for path in table.folders)
        return {
            p.rsplit("/", level)[0]
            for p in table_dirs
            for level in range(p.count("/") + 1)
        }

    def _delete_own(self, paths: Iterable[str]) -> None:
        for path in dict.fromkeys(paths):
            if self.files.uri(_get_write_dir(path)) in _written_in_this_run:
                self.files.remove(path)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(_get_manifest_path(version))

        upper_bound = next(filter(is_missing, (2**exponent for exponent in count())))
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _get_manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"


def _get_write_dir(path: str) -> str:
    return "/".join(path.split("/")[:2])


def _parse_partition_value(path: str, column: str) -> str:
    return dict(segment.split("=", 1) for segment in path.split("/")[1:])[column]
