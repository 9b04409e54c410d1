"""Streaming ingestion into a two-level partition layout or the era archive."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.eras import NO_ERA
from forumlake.operators.archive import POST_FOREIGN_KEYS, POST_ACTIVITY_COLUMN, Archive
from forumlake.operators.joins import join_hot_keys
from forumlake.operators.layouts import (
    PARTITION_COLUMNS,
    Layout,
    split_out_of_range_rows,
    load_layout_definition,
)
from forumlake.sources.scratch import stage
from forumlake.sources.store import (
    QUARANTINE_SUFFIX,
    EXCLUDED_SUFFIX,
    ChangeSet,
    Store,
    TableMetadata,
)
from forumlake.streaming.job import StreamJob, stage_rows_for_keys

ARCHIVED = "archived"


class DeduplicatingIngest(StreamJob):
    """Appends rows to table ``name``, deduplicated by ``id``. Existing tables keep their layout."""

    def __init__(self, store: Store, name: str, layout: Layout) -> None:
        super().__init__(store, name)
        self.layout = (
            load_layout_definition(store, name) if name in store.tables else layout
        )

    def apply(self, batch_df: DataFrame) -> ChangeSet:
        new_df = self.first_arrivals(
            batch_df, "id", self.name, self.name + EXCLUDED_SUFFIX
        )
        new_write = self.store.write(
            self.name, self.layout.arrange(new_df), PARTITION_COLUMNS
        )
        return ChangeSet(
            split_out_of_range_rows(self.name, new_write),
            properties=self.layout.as_property(self.name),
        )


class ArchiveIngest(StreamJob):
    """Appends comments or votes with valid foreign keys to their post's era partition.

    Invalid rows go to ``<name>_quarantine`` with the first matching ``status``: ``no_post``,
    ``no_era`` or ``no_user``. Rows whose id already exists anywhere in the archive are skipped.
    """

    def __init__(
        self, archive: Archive, name: str, posts: DataFrame, users: DataFrame
    ) -> None:
        super().__init__(archive.store, name)
        self.archive = archive
        post_activity_time = F.col("lastactivitydate").alias(POST_ACTIVITY_COLUMN)
        self.posts = posts.select(
            "id", post_activity_time, F.lit(True).alias("known_post")
        )
        self.users = users.select("id", F.lit(True).alias("known_user"))

    def apply(self, batch_df: DataFrame) -> ChangeSet:
        dedup_tables = (
            self.name + suffix for suffix in ("", QUARANTINE_SUFFIX, EXCLUDED_SUFFIX)
        )
        new_df = stage(
            self.first_arrivals(batch_df.dropDuplicates(["id"]), "id", *dedup_tables)
        )
        new_write = self.store.write(self.name, self._checked(new_df), ["era"])
        valid = new_write.without("era", NO_ERA).select(
            *batch_df.columns, POST_ACTIVITY_COLUMN, "era"
        )
        rejected = new_write.only("era", NO_ERA).select(
            *batch_df.columns, "status", "era"
        )
        return ChangeSet({self.name: valid, self.name + QUARANTINE_SUFFIX: rejected})

    def publish(
        self, tables: Mapping[str, TableMetadata], properties: Mapping[str, Any]
    ) -> None:
        self.archive.publish(tables, properties)

    def outcomes(self) -> DataFrame:
        """Return each stored row's ``status``, plus the era and post activity time if archived."""
        status = F.lit(ARCHIVED).alias("status")
        archived_df = self.store.read(self.name).select(
            "id", status, "era", POST_ACTIVITY_COLUMN
        )
        rejected_df = self.store.read(self.name + QUARANTINE_SUFFIX).select(
            "id", "status"
        )
        if self.name + EXCLUDED_SUFFIX in self.store.tables:
            excluded_df = self.store.read(self.name + EXCLUDED_SUFFIX).drop(
                POST_ACTIVITY_COLUMN, "era"
            )
            excluded_status_df = self._checked(excluded_df).select("id", "status")
            rejected_df = rejected_df.union(excluded_status_df.fillna("no_era"))
        return archived_df.unionByName(rejected_df, allowMissingColumns=True)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Add post activity time, ``status`` (null if valid) and ``era`` (``NO_ERA`` if not)."""
        era = self.archive.eras.name_of(POST_ACTIVITY_COLUMN)
        status = (
            F.when(F.col("known_post").isNull(), "no_post")
            .when(era.isNull(), "no_era")
            .when(F.col("userid").isNotNull() & F.col("known_user").isNull(), "no_user")
        )
        joined_df = df
        for foreign_key, parent_df in (
            (POST_FOREIGN_KEYS[self.name], self.posts),
            ("userid", self.users),
        ):
            lookup_df = stage_rows_for_keys(df.select(foreign_key), parent_df, "id")
            joined_df = join_hot_keys(
                joined_df, lookup_df, {"id": F.col(foreign_key)}, "left", source=df
            )
        era_if_valid = F.when(status.isNull(), era).otherwise(NO_ERA).alias("era")
        return joined_df.select(
            *df.columns, POST_ACTIVITY_COLUMN, status.alias("status"), era_if_valid
        )
