"""Discrete percentiles of integer metrics, and percentile-based tiers.

Percentiles use the nearest-rank method: the p-th percentile of n values is the value at ascending
rank max(1, ceil(p * n / 100)). It always occurs in the data and is computed with integer
arithmetic. Nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.frames import (
    aggregate_to_rows,
    collect_as_literal,
    create_literal_df,
    unpivot_values,
)
from forumlake.operators.joins import join_lookup
from forumlake.operators.ordering import running
from forumlake.sources.scratch import stage

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class TierSpec:
    """Three tiers of ``metric``, split at two percentiles and written to column ``name``."""

    metric: str
    name: str
    middle_from: int
    high_from: int
    labels: tuple[str, str, str] = ("low", "middle", "high")


def compute_percentiles(
    df: DataFrame, metrics: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return exact percentiles as ``metric``, ``pct``, ``n`` and ``cut``, at any cardinality."""
    histogram_df = stage(_build_histogram(df, metrics))
    counts_df = histogram_df.groupBy("metric").agg(F.sum("cnt").alias("n"))
    percentiles_df = (
        running(histogram_df, ["metric"], ["value"], {"rank": F.col("cnt")})
        .join(F.broadcast(counts_df), "metric")
        .groupBy("metric", "n")
        .agg(F.array(*map(_get_percentile_value, percents)).alias("cuts"))
    )
    all_metrics_df = create_literal_df(
        df.sparkSession, [(m,) for m in metrics], "metric string"
    )
    return _explode_percentiles(
        all_metrics_df.join(percentiles_df, "metric", "left").fillna(0, "n"), percents
    )


def estimate_percentiles(
    df: DataFrame, metrics: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate ``compute_percentiles`` in a single scan, with one quantile sketch per metric."""
    fractions = [percent / 100 for percent in percents]

    def summarize_metric(metric: str) -> Column:
        percentiles = F.percentile_approx(
            F.col(metric).cast("bigint"), fractions, SKETCH_ACCURACY
        )
        name, count = F.lit(metric), F.count(metric)
        return F.struct(
            name.alias("metric"), count.alias("n"), percentiles.alias("cuts")
        )

    percentiles_df = aggregate_to_rows(df, map(summarize_metric, metrics))
    return _explode_percentiles(percentiles_df, percents)


def assign_tiers(
    df: DataFrame, tiers: Sequence[TierSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Assign tier labels using the exact percentiles of each ``by`` group.

    Equal thresholds leave a tier empty. Intended for counts and scores: non-negative integers
    that sum to t have at most sqrt(2t) + 1 distinct values, so a group's histogram stays small
    regardless of its row count. ``df`` is scanned twice.
    """
    window = Window.partitionBy(*by, "metric")
    ranked_df = _build_histogram(df, [tier.metric for tier in tiers], by).withColumns(
        {
            "rank": F.sum("cnt").over(window.orderBy("value")),
            "n": F.sum("cnt").over(window),
        }
    )
    thresholds = [
        F.struct(
            _get_percentile_value(tier.middle_from, tier.metric).alias("middle"),
            _get_percentile_value(tier.high_from, tier.metric).alias("high"),
        ).alias(tier.name)
        for tier in tiers
    ]
    thresholds_df = ranked_df.groupBy(*by).agg(F.struct(*thresholds).alias("_cuts"))
    if by:
        df = join_lookup(df, stage(thresholds_df), by, "left", nulls_equal=True)
    else:
        df = df.withColumn("_cuts", collect_as_literal(thresholds_df))
    return df.withColumns({tier.name: _get_tier_label(tier) for tier in tiers}).drop(
        "_cuts"
    )


def _build_histogram(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    values = unpivot_values(
        {name: F.col(name).cast("bigint") for name in metrics}, "metric", "value"
    )
    non_null_df = df.select(*by, values).where(F.col("value").isNotNull())
    return non_null_df.groupBy(*by, "metric", "value").agg(F.count("*").alias("cnt"))


def _get_percentile_value(percent: int, metric: str | None = None) -> Column:
    """Return the smallest value whose cumulative count ``rank`` reaches ``percent`` of ``n``."""
    reaches_percentile = F.col("rank") * 100 >= F.col("n") * percent
    if metric is not None:
        reaches_percentile &= F.col("metric") == metric
    return F.min(F.when(reaches_percentile, F.col("value")))


def _get_tier_label(tier: TierSpec) -> Column:
    low, middle, high = tier.labels
    value = F.col(tier.metric)
    thresholds = F.col("_cuts")[tier.name]
    return (
        F.when(value < thresholds["middle"], low)
        .when(value < thresholds["high"], middle)
        .when(value >= thresholds["high"], high)
    )


def _explode_percentiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    return df.select(
        "*", F.posexplode(F.lit(list(percents))).alias("place", "pct")
    ).select("metric", "pct", "n", F.get("cuts", "place").alias("cut"))
