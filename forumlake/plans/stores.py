"""Jobs that inspect a table store written by other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators.frames import create_literal_df
from forumlake.sources.store import Store


def stored_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read a published table, such as a report or quarantine table."""
    return Store(spark, store_dir).read(table)


def unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List unreferenced folders that hold replaced, dropped or uncommitted data.

    Only delete these folders when no job is running.
    """
    folders = Store(spark, store_dir).unused_folders()
    return create_literal_df(spark, [(folder,) for folder in folders], "folder string")
