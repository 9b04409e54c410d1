"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlake.sources.forum import TABLE_SPECS
from forumlake.sources.store import Store

Records = Iterable[Mapping[str, Any]]


def day(offset_days: float, year: int = 2022) -> datetime:
    """Return the timestamp ``offset_days`` days after the start of ``year``."""
    return datetime(year, 1, 1) + timedelta(days=offset_days)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(table_name: str, records: Records) -> pa.Table:
    """Build an Arrow table with a forum table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SPECS[table_name].schema)
    )


def append_table_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name and rename so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_forum(data_dir: Path, **tables: Records) -> str:
    """Write all forum tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in TABLE_SPECS:
        append_table_file(
            data_dir,
            table_name,
            make_arrow_table(table_name, tables.get(table_name, [])),
        )
    return str(data_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_sorted_ids(df: DataFrame, column: str = "id") -> list[Any]:
    return sorted(row[0] for row in df.select(column).collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        unexpected = (
            connection.sql("FROM actual EXCEPT ALL FROM expected").limit(5).fetchall()
        )
        missing = (
            connection.sql("FROM expected EXCEPT ALL FROM actual").limit(5).fetchall()
        )
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(after: int = 0):
    """Simulate a crash once ``after`` publish calls have succeeded, and expect the block to fail."""
    call_counter = count()
    original_publish = Store.publish

    def failing_publish(*args):
        if next(call_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_publish(*args)

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with patch.object(Store, "publish", failing_publish), expect_failure:
        yield


def simulate_new_run():
    """Return a context manager that treats earlier writes as belonging to a previous run."""
    return patch("forumlake.sources.store._written_in_this_run", set())


def read_ids_on_disk(root: str, table_name: str) -> list[int]:
    """Return the sorted ids from all of a table's data files in a store, published or not."""
    files = Path(root).glob(f"data/write={table_name}*/**/*.parquet")
    return sorted(
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read(["id"])[0].to_pylist()
    )


@contextmanager
def written_plans():
    """Capture the physical plans of all Parquet writes within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        df = writer._df
        sql_utils = df.sparkSession._jvm.PythonSQLUtils
        plans.append(sql_utils.explainString(df._jdf.queryExecution(), "formatted"))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def count_shuffles_with_column(column: str, plans: Iterable[str]) -> int:
    """Count the shuffle exchanges in ``plans`` whose input includes ``column``."""
    exchange_pattern = rf"\(\d+\) Exchange\nInput \[\d+\]: .*\b{column}#"
    return sum(len(re.findall(exchange_pattern, plan)) for plan in plans)
