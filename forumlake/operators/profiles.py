"""Profile data distributions by era, value and column to choose a partition layout."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from forumlake.functions.eras import FIVE_YEAR_ERAS, Eras
from forumlake.functions.times import timestamp_ntz_lit
from forumlake.operators.frames import (
    Tables,
    aggregate_to_rows,
    create_literal_df,
    unpivot_values,
    union_all,
)
from forumlake.operators.layouts import DEFAULT_LEAF, HashLayout, ListLayout
from forumlake.sources.scratch import stage

OTHER_ERA = "Other"


def count_by_era(df: DataFrame, time_col: str, eras: Eras) -> DataFrame:
    """Count rows per era label, or ``Other`` if out of range. Omits null times and empty eras."""
    label = F.coalesce(eras.value_of(time_col, lambda era: era.label), F.lit(OTHER_ERA))
    dated_df = df.where(F.col(time_col).isNotNull())
    return dated_df.groupBy(label.alias("era")).agg(F.count("*").alias("cnt"))


def count_by_range(df: DataFrame, time_col: str, eras: Eras) -> DataFrame:
    """Count rows per era start ``strt_rng``, including empty eras. Ignores out-of-range times."""
    era_counts = [
        F.struct(
            timestamp_ntz_lit(era.start).alias("strt_rng"),
            F.count_if(era.holds(time_col)).alias("cnt"),
        )
        for era in eras
    ]
    return aggregate_to_rows(df, era_counts)


def compute_value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``cnt`` and ``share`` of all rows for each value, including null."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("cnt"))
    return counts_df.withColumn(
        "share", F.col("cnt") / counts_df.agg(F.sum("cnt")).scalar()
    )


def compute_major_minor_distribution(
    df: DataFrame, column: str, major_values: Sequence[int]
) -> DataFrame:
    """Count rows per major value that occurs, with all other non-null values under ``def``.

    The ``def`` row is always returned, even when its count is zero.
    """
    counts = {str(value): F.count_if(F.col(column) == value) for value in major_values}
    counts[DEFAULT_LEAF] = F.count_if(~F.col(column).isin(*major_values))
    return (
        df.agg(*(count.alias(label) for label, count in counts.items()))
        .select(
            unpivot_values(
                {label: F.col(label) for label in counts}, "type_label", "cnt"
            )
        )
        .where((F.col("cnt") > 0) | (F.col("type_label") == DEFAULT_LEAF))
    )


def recommend_leaf_counts(
    df: DataFrame,
    time_col: str,
    eras: Eras,
    rows_per_leaf: int,
    min_leaves: int,
    max_leaves: int | None,
) -> DataFrame:
    """Extend ``count_by_range`` with a ``leaf_count`` targeting ``rows_per_leaf`` rows per leaf."""
    required_leaves = F.ceil(F.col("cnt") / rows_per_leaf)
    leaf_count = F.greatest(
        F.lit(min_leaves), F.least(F.lit(max_leaves), required_leaves)
    ).cast("int")
    return count_by_range(df, time_col, eras).withColumn("leaf_count", leaf_count)


def choose_list_layout(
    df: DataFrame, time_col: str, key_col: str, era_length: int, major_share: float
) -> ListLayout:
    """Choose a list partition layout whose eras cover every timestamp.

    A value gets its own leaf partition if it accounts for at least ``major_share`` of the rows
    with a non-null timestamp.
    """
    year = F.year(time_col)
    counts_df = stage(
        df.dropna(subset=time_col)
        .groupBy(key_col)
        .agg(
            F.count("*").alias("cnt"),
            F.min(year).alias("first"),
            F.max(year).alias("last"),
        )
    )
    total, first_year, last_year = counts_df.agg(
        F.sum("cnt"), F.min("first"), F.max("last")
    ).first()
    if total is None:
        return ListLayout(time_col, key_col, FIVE_YEAR_ERAS, ())
    is_major = F.col("cnt") >= ceil(Fraction(str(major_share)) * total)
    major_values = sorted(
        value
        for value, *_ in counts_df.dropna(subset=key_col).where(is_major).collect()
    )
    return ListLayout(
        time_col,
        key_col,
        Eras.covering(first_year, last_year, era_length),
        tuple(major_values),
    )


def choose_hash_layout(
    df: DataFrame,
    time_col: str,
    key_col: str,
    era_length: int,
    leaf_budget: int,
    min_leaves: int = 2,
) -> HashLayout:
    """Choose a hash partition layout whose eras cover every timestamp.

    Each era gets a share of ``leaf_budget`` proportional to its row count, rounded up, and at
    least ``min_leaves`` leaf partitions.
    """
    start_year = F.year(time_col) - F.pmod(F.year(time_col), era_length)
    era_counts = Counter(
        dict(df.dropna(subset=time_col).groupBy(start_year).count().collect())
    )
    eras = (
        Eras.covering(min(era_counts), max(era_counts), era_length)
        if era_counts
        else FIVE_YEAR_ERAS
    )
    shares = (
        Fraction(era_counts[era.start_year], era_counts.total() or 1) for era in eras
    )
    return HashLayout(
        time_col,
        key_col,
        eras,
        tuple(max(ceil(s * leaf_budget), min_leaves) for s in shares),
    )


def find_heavy_hitters(df: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return the values that make up at least ``min_percent`` of a column's ``n`` non-null rows.

    A fixed-size frequent-items sketch produces candidates with no false negatives. A second scan
    counts only those candidates, so the column's other values are never shuffled.
    """
    values_df = df.select(F.col(column).alias("value")).dropna()
    # Yields at most 200 / min_percent candidates.
    freq_items_df = values_df.freqItems(["value"], support=min_percent / 200)
    candidates_df = freq_items_df.select(
        F.explode(freq_items_df.columns[0]).alias("key_value")
    )
    counts_df = stage(
        values_df.join(
            F.broadcast(candidates_df), F.col("value") == F.col("key_value"), "left"
        )
        .groupBy("key_value")
        .agg(F.count("*").alias("cnt"))
    )
    return counts_df.select(
        "key_value", counts_df.agg(F.sum("cnt")).scalar().alias("n"), "cnt"
    ).where(
        F.col("key_value").isNotNull()
        & (F.col("cnt") * 100 >= F.col("n") * min_percent)
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Count rows, nulls, exact distinct values and (for text) code points per table and column."""
    column_metadata: list[tuple] = []
    unpivoted_dfs = []
    for name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, len(column_metadata)))
        column_metadata += [
            (i, name, field.name, field.dataType == StringType())
            for i, field in indexed_fields
        ]
        unpivoted_dfs.append(_unpivot_cells(df, indexed_fields))

    values_df = union_all(unpivoted_dfs)
    frequency = F.col("count")
    stats_df = (
        values_df.groupBy(values_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(F.col("is_null"), frequency)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.length("as_string") * frequency).alias("char_count"),
        )
    )
    metadata_df = create_literal_df(
        values_df.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .fillna(0)
        .withColumn("char_count", F.when(F.col("is_text"), F.col("char_count")))
        .drop("column_no", "is_text")
    )


def _unpivot_cells(
    df: DataFrame, indexed_fields: Sequence[tuple[int, StructField]]
) -> DataFrame:
    """Unpivot to one row per cell, with one value column per type to avoid casting to string."""

    def get_sql_type(field: StructField) -> str:
        is_integral = isinstance(field.dataType, IntegralType)
        return "bigint" if is_integral else field.dataType.simpleString()

    sql_types = sorted({"string", *map(get_sql_type, df.schema)})
    stack_args = []
    for index, field in indexed_fields:
        expr_by_type = {get_sql_type(field): f"`{field.name}`"}
        stack_args += [str(index), f"`{field.name}` IS NULL"]
        stack_args += [
            f"CAST({expr_by_type.get(sql_type, 'NULL')} AS {sql_type})"
            for sql_type in sql_types
        ]
    cells_df = df.selectExpr(f"stack({len(indexed_fields)}, {', '.join(stack_args)})")
    return cells_df.toDF(
        "column_no", "is_null", *(f"as_{sql_type}" for sql_type in sql_types)
    )
