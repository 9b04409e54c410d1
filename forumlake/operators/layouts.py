"""Two-level partition layouts: range-partitioned by era, then list- or hash-partitioned by key.

Spark prunes only on partition columns, not on the columns they are derived from. Each layout's
definition is therefore stored with its table, so the reader can translate time ranges and keys
into partition filters.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.eras import FIVE_YEAR_ERAS, NO_ERA, Eras
from forumlake.functions.times import in_time_range
from forumlake.operators.frames import estimated_size
from forumlake.operators.integrity import require_no_violations
from forumlake.session import get_shuffle_partitions
from forumlake.sources.store import EXCLUDED_SUFFIX, Store, TableMetadata

PARTITION_COLUMNS = ("era", "leaf")
DEFAULT_LEAF = "def"

# Target bucket size. The bucket count allows for one leaf partition holding the whole table.
BUCKET_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Layout(ABC):
    time_column: str
    key_column: str
    eras: Eras

    @abstractmethod
    def leaf_of(self, era: Column, key: Column) -> Column:
        """Return the leaf partition for ``key`` within the named era."""

    def arrange(self, df: DataFrame, copies_by: str | None = None) -> DataFrame:
        """Add ``era`` (``none`` for a null or out-of-range time) and ``leaf``, and sort by key.

        A single shuffle clusters rows by leaf partition and splits the large ones. If ``copies_by``
        is set, the same shuffle deduplicates rows that share that column, the key and the time.
        """
        era = F.coalesce(self.eras.name_of(self.time_column), F.lit(NO_ERA))
        leaf = self.leaf_of(F.col("era"), F.col(self.key_column))
        partitioned_df = df.withColumn("era", era).withColumn("leaf", leaf)
        sort_columns = [*PARTITION_COLUMNS, self.key_column, self.time_column]
        if copies_by is None:
            return partitioned_df.hint(
                "rebalance", *PARTITION_COLUMNS
            ).sortWithinPartitions(sort_columns)

        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = min(estimated_size(df) // BUCKET_BYTES + 1, num_partitions)
        row_number = F.row_number().over(
            Window.partitionBy(*sort_columns, copies_by, "_bucket").orderBy("era")
        )
        return (
            partitioned_df.withColumn(
                "_bucket", F.pmod(F.xxhash64(copies_by), num_buckets)
            )
            .repartition(*PARTITION_COLUMNS, "_bucket")
            .withColumn("_copy", row_number)
            .where(F.col("_copy") == 1)
            .drop("_bucket", "_copy")
            .sortWithinPartitions(sort_columns)
        )

    def as_property(self, table_name: str) -> dict[str, Any]:
        """Serialize this layout as a store property for ``table_name``."""
        return {f"layout.{table_name}": {**asdict(self), "eras": self.eras.years}}


@dataclass(frozen=True)
class ListLayout(Layout):
    """List partitioning: one leaf per value in ``majors``, and a default for others and null."""

    majors: tuple[int, ...]

    @property
    def leaves(self) -> list[str]:
        return [*map(str, self.majors), DEFAULT_LEAF]

    def leaf_of(self, era: Column, key: Column) -> Column:
        return F.when(key.isin(*self.majors), key.cast("string")).otherwise(
            DEFAULT_LEAF
        )


@dataclass(frozen=True)
class HashLayout(Layout):
    """Hash partitioning: ``leaf_counts`` gives the number of leaves in each era, oldest first."""

    leaf_counts: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.leaf_counts) != len(self.eras.names) or min(self.leaf_counts) < 1:
            raise ValueError("every era needs a positive number of leaves")

    def leaf_count_of(self, era: Column) -> Column:
        min_count = min(self.leaf_counts)
        era_counts = zip(self.eras.names, self.leaf_counts, strict=True)
        overrides = (
            F.when(era == name, count)
            for name, count in era_counts
            if count > min_count
        )
        return F.coalesce(*overrides, F.lit(min_count))

    def leaf_of(self, era: Column, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), self.leaf_count_of(era)).cast("int")


HISTORY_LAYOUT = ListLayout(
    "creationdate", "posthistorytypeid", FIVE_YEAR_ERAS, (1, 2, 3, 5)
)
POSTS_LAYOUT = HashLayout("creationdate", "owneruserid", FIVE_YEAR_ERAS, (2, 10, 10, 5))


def load_layout_definition(store: Store, table_name: str) -> Layout:
    """Load the layout that ``table_name`` was written with."""
    definition: Mapping[str, Any] = store.properties[f"layout.{table_name}"]
    base_args = (
        definition["time_column"],
        definition["key_column"],
        Eras(tuple(definition["eras"])),
    )
    if "majors" in definition:
        return ListLayout(*base_args, tuple(definition["majors"]))
    return HashLayout(*base_args, tuple(definition["leaf_counts"]))


def split_out_of_range_rows(
    table_name: str, metadata: TableMetadata
) -> dict[str, TableMetadata]:
    """Split a written table in two, moving rows without an era to ``<table_name>_set_aside``."""
    return {
        table_name: metadata.without("era", NO_ERA),
        table_name + EXCLUDED_SUFFIX: metadata.only("era", NO_ERA),
    }


def write_layout(
    store: Store,
    table_name: str,
    df: DataFrame,
    layout: Layout,
    *,
    unique: Sequence[str] = (),
    copies_by: str | None = None,
) -> None:
    """Publish ``df`` partitioned by ``layout``, replacing any existing table and its definition.

    Raises ``IntegrityError`` without publishing if the written rows have duplicate ``unique`` keys.
    """
    tables = split_out_of_range_rows(
        table_name,
        store.write(table_name, layout.arrange(df, copies_by), PARTITION_COLUMNS),
    )
    if unique:
        duplicates = (
            store.read(tables[table_name])
            .groupBy(*unique)
            .count()
            .where(F.col("count") > 1)
        )
        require_no_violations(duplicates, f"repeated keys in {table_name}")
    store.publish(tables, layout.as_property(table_name))


def read_layout(
    store: Store,
    table_name: str,
    start: datetime | None,
    end: datetime | None,
    keys: Sequence[Any],
) -> DataFrame:
    """Read rows with a time in ``[start, end)`` and a key in ``keys``, using partition pruning."""
    layout = load_layout_definition(store, table_name)
    table = store.tables[table_name]
    overlapping_eras = {era.name for era in layout.eras.overlapping(start, end)}
    eras = [era for era in table.values("era") if era in overlapping_eras]
    # Cast to the key column's type, since the hash depends on the type as well as the value.
    key_literals = [
        F.lit(key).cast(table.schema[layout.key_column].dataType) for key in keys
    ]
    partition_filters = (
        (F.col("era") == era)
        & F.col("leaf").isin([layout.leaf_of(F.lit(era), k) for k in key_literals])
        for era in eras
    )
    return (
        store.read(table.only("era", *eras))
        .where(reduce(or_, partition_filters, F.lit(False)))
        .where(
            in_time_range(layout.time_column, start, end)
            & F.col(layout.key_column).isin(key_literals)
        )
        .drop(*PARTITION_COLUMNS)
    )
