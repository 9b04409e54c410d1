"""Set overlap matrices for segments defined by column values, such as badge names or tags."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import join_hot_keys
from forumlake.operators.segments import PAIR_COLUMNS
from forumlake.session import get_shuffle_partitions
from forumlake.sources.scratch import stage

# A sketch retains 2**14 hashes: exact up to that many members, within about 1% above that.
SKETCH_PRECISION = 14


def count_segment_overlaps(members_df: DataFrame, segments: Column) -> DataFrame:
    """Return exact set counts for each ordered pair of different segments that share a member.

    ``members_df`` has one row per member. ``segments`` is a short, sorted array of that member's
    distinct segment names.
    """
    combinations_df = stage(_count_segment_combinations(members_df, segments))
    sizes_df = stage(_compute_segment_sizes(combinations_df))
    overlaps_df = stage(
        _count_shared_members(combinations_df).where(
            F.col("segment_a") != F.col("segment_b")
        )
    )
    pairs_df = overlaps_df
    for side in "ab":
        lookup_df = _suffix_columns(sizes_df, side)
        join_keys = [f"segment_{side}"]
        pairs_df = join_hot_keys(
            pairs_df,
            lookup_df,
            join_keys,
            "inner",
            unique_by=PAIR_COLUMNS,
            source=overlaps_df,
        )
    return _compute_set_counts(pairs_df)


def build_membership_matrix(
    df: DataFrame, member_col: str, segment_col: str
) -> DataFrame:
    """Return exact set counts for every ordered segment pair, ignoring nulls and duplicates."""
    memberships_df = df.dropna(subset=[member_col, segment_col])
    members_df = memberships_df.groupBy(member_col).agg(
        F.collect_set(segment_col).alias("held")
    )
    combinations_df = _count_segment_combinations(members_df, F.sort_array("held"))
    cells_df = _build_matrix_cells(_compute_segment_sizes(combinations_df)).join(
        _count_shared_members(combinations_df), PAIR_COLUMNS, "left"
    )
    return _compute_set_counts(cells_df.fillna(0, "intersect_cnt"))


def estimate_membership_matrix(
    df: DataFrame, member_col: str, segment_col: str
) -> DataFrame:
    """Approximate ``build_membership_matrix`` with one theta sketch per segment.

    Only the sketches are shuffled, never the member rows.
    """
    sketches_df = (
        df.dropna(subset=[member_col, segment_col])
        .groupBy(F.col(segment_col).alias("segment"))
        .agg(F.theta_sketch_agg(member_col, SKETCH_PRECISION).alias("sketch"))
    )
    sketch_a = F.col("sketch_a")
    sketch_b = F.col("sketch_b")
    return _build_matrix_cells(sketches_df).select(
        *PAIR_COLUMNS,
        F.theta_sketch_estimate(F.theta_intersection(sketch_a, sketch_b)).alias(
            "intersect_est"
        ),
        F.theta_sketch_estimate(
            F.theta_union(sketch_a, sketch_b, SKETCH_PRECISION)
        ).alias("union_est"),
        F.theta_sketch_estimate(F.theta_difference(sketch_a, sketch_b)).alias(
            "minus_est"
        ),
    )


def _count_segment_combinations(members_df: DataFrame, segments: Column) -> DataFrame:
    """Count the members of each distinct combination of segments."""
    return members_df.groupBy(segments.alias("segments")).agg(
        F.count("*").alias("members")
    )


def _compute_segment_sizes(combinations_df: DataFrame) -> DataFrame:
    exploded_df = combinations_df.withColumn("segment", F.explode("segments"))
    return exploded_df.groupBy("segment").agg(F.sum("members").alias("size"))


def _count_shared_members(combinations_df: DataFrame) -> DataFrame:
    """Sum member counts per segment pair, with partial aggregation before the shuffle."""
    return (
        combinations_df.withColumn("segment_a", F.explode("segments"))
        .withColumn("segment_b", F.explode("segments"))
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("members").alias("intersect_cnt"))
    )


def _build_matrix_cells(summaries_df: DataFrame) -> DataFrame:
    """Build the Cartesian product of the per-segment summaries, one row per matrix cell.

    The matrix is partitioned into tiles and joined on the tile coordinates, so the join runs in
    parallel and needs no broadcast, regardless of the number of segments.
    """
    num_partitions = get_shuffle_partitions(summaries_df.sparkSession)
    num_bands = isqrt(num_partitions) + 1
    tile_keys = ["band_a", "band_b"]

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        return (
            _suffix_columns(summaries_df, side)
            .withColumn(
                f"band_{side}", F.pmod(F.hash(f"segment_{side}"), F.lit(num_bands))
            )
            .withColumn(
                f"band_{other_side}",
                F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))),
            )
            .repartition(num_partitions, *tile_keys)
        )

    return replicate_to_tiles("a", "b").join(replicate_to_tiles("b", "a"), tile_keys)


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))


def _compute_set_counts(cells_df: DataFrame) -> DataFrame:
    intersect_count = F.col("intersect_cnt")
    return cells_df.select(
        *PAIR_COLUMNS,
        intersect_count,
        (F.col("size_a") + F.col("size_b") - intersect_count).alias("union_cnt"),
        (F.col("size_a") - intersect_count).alias("minus_cnt"),
    )
