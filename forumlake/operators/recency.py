"""Find the latest values and record versions, either exactly or via a cheaper proxy column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.times import subtract_years
from forumlake.operators.joins import join_hot_keys


def order_nulls_greatest(*columns: str) -> list[Column]:
    """Return sort expressions for ``columns`` that treat null as greater than any value."""
    return [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]


def get_exact_max(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the maximum non-null value of ``column``, or null if there is none."""
    return df.agg(F.max(column).alias(column))


def get_latest_by_proxy(df: DataFrame, column: str, proxy_col: str) -> DataFrame:
    """Return ``proxy_col`` and ``column`` from the latest row by ``proxy_col``.

    The value is a lower bound on ``get_exact_max``. Ties are broken by the greater ``column``,
    and nulls are treated as greatest. Empty input returns no rows.
    """
    newest_first = [F.desc_nulls_first(proxy_col), F.desc_nulls_first(column)]
    return df.select(proxy_col, column).orderBy(*newest_first).limit(1)


def get_bounded_max(
    df: DataFrame, column: str, proxy_col: str, lookback_years: int
) -> DataFrame:
    """Return the maximum ``column`` among rows with ``proxy_col`` strictly within the lookback.

    The result is lower than ``get_exact_max`` if the true maximum only occurs in older rows. The
    lower bound is pushed down to the scan as a filter.
    """
    lower_bound = df.agg(subtract_years(F.max(proxy_col), lookback_years)).scalar()
    return (
        df.where(F.col(proxy_col) > lower_bound)
        .agg(F.count("*").alias("candidate_count"), F.max(column).alias(column))
        .select(lower_bound.alias("lower_bound"), "candidate_count", column)
    )


def get_latest_per_key(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the last row by ``order_by`` for each non-null key, limited to ``keys_df`` if given.

    Nulls sort first unless ``order_nulls_greatest`` is used. Partial aggregation emits one row
    per key from each task, so keys with many versions do not cause skew.
    """
    df = df.where(F.col(key_col).isNotNull())
    if keys_df is not None:
        df = join_hot_keys(
            df, keys_df.select(key_col).distinct(), [key_col], "left_semi", unique_by=()
        )
    values = F.struct(*(column for column in df.columns if column != key_col))
    latest = F.max_by(values, F.struct(*order_by)).alias("latest")
    return df.groupBy(key_col).agg(latest).select(key_col, "latest.*")


def upsert_versions(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    version_col: str,
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``source_df`` (one row per key) into ``target_df`` and add an ``outcome`` column.

    Rows with new keys are ``inserted`` in full. An existing row is ``updated`` when the source
    version is non-null and the target version is null or strictly earlier; only ``version_col``
    and ``update_cols`` change. All other rows are ``kept``.
    """
    old_df = target_df.withColumn("is_stored", F.lit(True)).alias("old")
    is_newer = F.col(f"new.{version_col}") > F.col(f"old.{version_col}")
    is_first_version = (
        F.col(f"new.{version_col}").isNotNull() & F.col(f"old.{version_col}").isNull()
    )
    is_insert = F.col("is_stored").isNull()
    is_changed = is_insert | is_newer | is_first_version

    def merge_column(name: str) -> Column:
        use_source = is_changed if name in (version_col, *update_cols) else is_insert
        return F.when(use_source, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))

    return old_df.join(source_df.alias("new"), key_col, "full").select(
        *(
            F.col(key_col) if name == key_col else merge_column(name).alias(name)
            for name in target_df.columns
        ),
        F.when(is_insert, "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
        .alias("outcome"),
    )


def audit_lookback(
    df: DataFrame, key_col: str, column: str, proxy_col: str, lookback_years: int
) -> DataFrame:
    """Compare each key's exact maximum with the two proxy-based approximations.

    Returns ``key_col``, ``exact_max``, ``by_newest``, ``bounded_max`` and ``lookback_days``, the
    lookback needed to reach the exact maximum.
    """
    maxima_df = df.groupBy(key_col).agg(
        F.max(proxy_col).alias("newest"), F.max(column).alias("exact_max")
    )
    value = F.col(column)
    is_newest = F.col(proxy_col) == F.col("newest")
    in_lookback = F.col(proxy_col) > subtract_years(F.col("newest"), lookback_years)
    age_days = F.datediff(F.col("newest").cast("date"), F.col(proxy_col).cast("date"))
    newest_is_non_null = ~F.bool_or(is_newest & value.isNull())
    return (
        join_hot_keys(
            df.select(key_col, column, proxy_col),
            maxima_df,
            [key_col],
            "inner",
            unique_by=(),
        )
        .groupBy(key_col)
        .agg(
            F.max(value).alias("exact_max"),
            F.when(newest_is_non_null, F.max(F.when(is_newest, value))).alias(
                "by_newest"
            ),
            F.max(F.when(in_lookback, value)).alias("bounded_max"),
            F.min(F.when(value == F.col("exact_max"), age_days)).alias("lookback_days"),
        )
    )
