"""General-purpose DataFrame utilities."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(tables: Tables, label_column: str = "table_name") -> DataFrame:
    """Union ``tables``, prepending ``label_column`` with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of constants, such as report rows required even at a count of 0."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def collect_as_literal(scalar_df: DataFrame) -> Column:
    """Collect a one-row, one-column DataFrame as a literal so later queries don't recompute it."""
    row_json = scalar_df.select(F.to_json(F.struct("*"))).first()[0]
    return F.from_json(F.lit(row_json), scalar_df.schema)[scalar_df.columns[0]]


def materialize_report(df: DataFrame) -> DataFrame:
    """Collect a report into a literal DataFrame. Its size must depend on parameters, not data."""
    return create_literal_df(df.sparkSession, df.collect(), df.schema)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of global aggregates, in a single scan, even if ``df`` is empty."""
    return df.agg(F.array(*agg_structs).alias("lines")).select(F.inline("lines"))


def unpivot_values(
    values: Mapping[str, Column], key_column: str, value_column: str
) -> Column:
    """Return a generator expression that emits one key-value row per entry of ``values``."""
    pairs = (
        F.struct(F.lit(k).alias(key_column), v.alias(value_column))
        for k, v in values.items()
    )
    return F.inline(F.array(*pairs))


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes: close for stored tables, high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
