"""Readers for a data directory where each table is a ``<name>.parquet`` file or directory.

Batch jobs also accept a table store as their data directory, so jobs can be chained.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forumlake.sources.forum import TABLE_SPECS
from forumlake.sources.store import Store

# Cap the micro-batch size so that a large backlog is not processed as one all-or-nothing batch.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# With Spark's default, a file moved in with a timestamp over a week old would be skipped.
MAX_FILE_AGE = "36500d"


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read forum tables with their declared schema and other tables with their stored schema."""
    store = Store(spark, data_dir)

    def read(name: str) -> DataFrame:
        if name in store.tables:
            return store.read(name).select(
                TABLE_SPECS[name].names if name in TABLE_SPECS else "*"
            )
        reader = (
            spark.read.schema(TABLE_SPECS[name].schema)
            if name in TABLE_SPECS
            else spark.read
        )
        return reader.parquet(f"{data_dir}/{name}.parquet")

    return {name: read(name) for name in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, [name])[name]


def read_current_tables(
    store: Store, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the tables a job is about to replace from ``store``, falling back to ``data_dir``.

    Stored tables take precedence, as rereading the input would restore rows an earlier job deleted.
    """
    names = list(names)
    stored_names = [name for name in names if name in store.tables]
    if era_partitioned := [
        name for name in stored_names if "era" in store.tables[name].partition_by
    ]:
        raise ValueError(
            f"{store.files.root} keeps {era_partitioned} by era; this job writes flat tables"
        )
    tables = read_tables(store.spark, store.files.root, stored_names)
    tables |= read_tables(
        store.spark, data_dir, (name for name in names if name not in stored_names)
    )
    return {name: tables[name] for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole: bool = False
) -> DataFrame:
    """Stream a forum table's existing and new files using its declared schema.

    If ``whole`` is set, each micro-batch reads all available files, regardless of backlog size.
    """
    reader = spark.readStream.schema(TABLE_SPECS[name].schema).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if not whole:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str], whole: bool = False
) -> dict[str, DataFrame]:
    return {name: stream_table(spark, data_dir, name, whole) for name in names}
