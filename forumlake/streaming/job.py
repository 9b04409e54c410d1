"""Base class for streaming jobs that commit each micro-batch to a table store exactly once.

State is kept in the store's tables rather than in Spark's state store. Rows may arrive years
late, so no watermark could expire that state. This also makes each micro-batch a regular batch
query, in which hot keys are pre-aggregated before the shuffle or salted.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.operators.frames import union_all
from forumlake.operators.joins import join_lookup, filter_by_bloom
from forumlake.sources.scratch import short_lived_scratch, stage
from forumlake.sources.store import ChangeSet, Store, TableMetadata

# Tiered compaction: every 8 batches are compacted into one write, every 8 of those into one, and
# so on. After n batches a table has O(log n) writes and each row was rewritten O(log n) times.
FOLD_FAN_IN = 8

# Maximum number of min/max ranges used to summarize a batch's keys for file skipping.
NUM_KEY_RANGES = 16


class StreamJob(ABC):
    """A streaming job that turns each micro-batch into a ``ChangeSet``.

    Changes are committed atomically with the batch ID, so a batch replayed after a restart is
    either skipped or has had no effect yet. Batches append rows instead of rewriting a table,
    and the table's ``Merge`` defines how rows with the same key are merged.
    """

    def __init__(self, store: Store, name: str) -> None:
        self.store = store
        self.name = name

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> ChangeSet:
        """Write the changes for ``batch_df`` without committing them."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else as ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.publish_batch)
            .option("checkpointLocation", self.store.files.url(f"streams/{self.name}"))
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Run the query until it terminates, creating the job's tables even if no data arrived."""
        self.start(stream_df, interval).awaitTermination()
        if self._progress_key not in self.store.properties:
            self.publish_batch(self.store.read(TableMetadata(stream_df.schema)), -1)

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping it if it is already committed."""
        last_batch_id = self.store.properties.get(self._progress_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        with short_lived_scratch():
            changes = self.apply(batch_df)
        # Purge before committing so readers of the previous snapshot have one batch to finish.
        self.store.purge()
        properties = {**changes.properties, self._progress_key: batch_id}
        self.publish(changes.tables(self.store), properties)
        if (num_writes := _count_writes_to_compact(batch_id + 1)) > 1:
            self.publish(
                {name: self._folded(name, num_writes) for name in changes.appended}, {}
            )

    def publish(
        self, tables: Mapping[str, TableMetadata], properties: Mapping[str, Any]
    ) -> None:
        """Commit the changed tables. Subclasses may add to the same commit."""
        self.store.publish(tables, properties)

    def rows_to_fold(self, name: str, writes: TableMetadata) -> DataFrame:
        """Return the rows to retain when compacting a table's latest writes."""
        return self.store.read(writes)

    def first_arrivals(
        self, batch_df: DataFrame, key: str, *dedup_tables: str
    ) -> DataFrame:
        """Return the distinct rows whose ``key`` is null or absent from all ``dedup_tables``."""
        df = batch_df.distinct()
        if existing_tables := [
            name for name in dedup_tables if name in self.store.tables
        ]:
            df = stage(df)
            seen_keys_df = union_all(
                self.store.read(name).select(key) for name in existing_tables
            )
            df = join_lookup(
                df,
                stage_rows_for_keys(df.select(key), seen_keys_df, key),
                [key],
                "left_anti",
            )
        return df

    @property
    def _progress_key(self) -> str:
        return f"last_batch.{self.name}"

    def _folded(self, name: str, num_writes: int) -> TableMetadata:
        """Compact a table's latest ``num_writes`` writes into one and return the new metadata."""
        table = self.store.tables[name]
        df = self.rows_to_fold(name, replace(table, writes=table.writes[-num_writes:]))
        df = df.hint("rebalance", *table.partition_by)
        older_writes = replace(table, writes=table.writes[:-num_writes])
        return older_writes + self.store.write(name, df, table.partition_by)


def stage_rows_for_keys(keys: DataFrame, table_df: DataFrame, column: str) -> DataFrame:
    """Stage the rows of a large table that may match a staged batch's ``keys``, without a shuffle.

    Keys are mostly increasing, so file statistics let the scan skip data between the batch's key
    ranges. An old outlier key adds only one narrow range.
    """
    key_col = F.col(keys.columns[0])
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    bucket = F.width_bucket(key_col, F.lit(min_key), F.lit(max_key), NUM_KEY_RANGES - 1)
    key_ranges = (
        keys.dropna().groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    )
    in_range = reduce(
        or_, (F.col(column).between(*bounds) for _, *bounds in key_ranges), F.lit(False)
    )
    return stage(filter_by_bloom(table_df.where(in_range), column, keys))


def _count_writes_to_compact(batch_count: int) -> int:
    """Return how many writes to compact: one tier per trailing zero in base ``FOLD_FAN_IN``."""
    num_writes = 1
    while batch_count > 0 and batch_count % FOLD_FAN_IN == 0:
        batch_count //= FOLD_FAN_IN
        num_writes += FOLD_FAN_IN - 1
    return num_writes
