"""Intersection, union and difference counts for segments defined by named conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import create_literal_df
from forumlake.operators.integrity import require_no_violations

Segments = Mapping[str, Column]

SET_OPERATIONS = ("intersect", "union", "minus")
PAIR_COLUMNS = ["segment_a", "segment_b"]

_WORD_BITS = 63


def compute_segment_sizes(
    df: DataFrame, member_col: str, segments: Segments
) -> DataFrame:
    """Return a single row with each segment's count of rows where ``member_col`` is not null."""
    counts = (
        F.count(F.when(condition, F.col(member_col))).alias(n)
        for n, condition in segments.items()
    )
    return df.agg(*counts)


def count_segment_pairs(
    df: DataFrame, member_col: str, segments: Segments
) -> DataFrame:
    """Return all three matrices in long format, one row per ordered segment pair, including zeros.

    Counts distinct non-null members having a row on which both conditions are true
    (``intersect_cnt``), either is true (``union_cnt``), or the first is true and the second
    false (``minus_cnt``). A null condition is neither true nor false.

    No self-join is needed. Each member is aggregated to bitmasks, members are counted per
    distinct set of masks, and the matrix cells are derived from those counts.
    """
    mask_counts = (
        _build_member_bitmasks(df, member_col, segments)
        .groupBy("anywhere", "with", "without")
        .count()
    )
    segment_index = F.explode(F.sequence(F.lit(0), F.lit(len(segments) - 1)))
    a, b = F.col("a"), F.col("b")
    predicates = {
        "intersect": _has_bit(F.col("with")[a], b),
        "union": _has_bit(F.col("anywhere"), a) | _has_bit(F.col("anywhere"), b),
        "minus": _has_bit(F.col("without")[a], b),
    }
    pair_counts = (
        mask_counts.withColumn("a", segment_index)
        .withColumn("b", segment_index)
        .groupBy("a", "b")
        .agg(
            *(
                F.sum(F.when(predicates[op], F.col("count"))).alias(f"{op}_cnt")
                for op in SET_OPERATIONS
            )
        )
    )
    all_pairs = create_literal_df(
        df.sparkSession,
        [(*first, *second) for first, second in product(enumerate(segments), repeat=2)],
        "a int, segment_a string, b int, segment_b string",
    )
    return all_pairs.join(pair_counts, ["a", "b"], "left").drop("a", "b").fillna(0)


def pivot_matrix(
    pairs: DataFrame, operation: str, segment_names: Sequence[str]
) -> DataFrame:
    """Pivot one operation of ``count_segment_pairs`` into a square matrix in ``segment_names`` order."""
    return (
        pairs.groupBy(F.col("segment_a").alias("segment"))
        .pivot("segment_b", list(segment_names))
        .sum(f"{operation}_cnt")
        .orderBy(F.array_position(F.lit(list(segment_names)), F.col("segment")))
    )


def require_set_identities(pairs: DataFrame, sizes: DataFrame) -> None:
    """Validate the matrices against each other and independent ``compute_segment_sizes`` counts.

    Checks the diagonals, symmetry and inclusion-exclusion, which hold when members are unique
    and no condition is null. Raises ``IntegrityError`` on any violation.
    """
    intersect_count, union_count, minus_count = (
        F.col(f"{operation}_cnt") for operation in SET_OPERATIONS
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    transposed_df = pairs.select(
        F.col("segment_b").alias("segment_a"),
        F.col("segment_a").alias("segment_b"),
        F.struct(intersect_count, union_count).alias("mirror"),
    )
    is_valid = (
        ((F.col("segment_a") != F.col("segment_b")) | (intersect_count == size_a))
        & F.struct(intersect_count, union_count).eqNullSafe(F.col("mirror"))
        & (union_count == size_a + size_b - intersect_count)
        & (minus_count == size_a - intersect_count)
    )
    cells = _add_segment_sizes(pairs, sizes).join(transposed_df, PAIR_COLUMNS, "left")
    require_no_violations(cells.where(~is_valid), "cells that break a set identity")


def classify_segment_relations(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each pair with both segment sizes and the first matching set ``relation``."""
    overlap = F.col("intersect_cnt")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    relation = (
        F.when((size_a == 0) | (size_b == 0), "empty")
        .when((overlap == size_a) & (overlap == size_b), "equal")
        .when(overlap == size_a, "contained")
        .when(overlap == size_b, "contains")
        .when(overlap == 0, "disjoint")
        .otherwise("overlapping")
    )
    return _add_segment_sizes(pairs, sizes).select(
        *PAIR_COLUMNS, size_a, size_b, overlap, relation.alias("relation")
    )


def _build_member_bitmasks(
    df: DataFrame, member_col: str, segments: Segments
) -> DataFrame:
    """Encode each member's segments as bitmasks, stored as arrays of ``bigint`` words.

    ``anywhere`` marks the segments that are true on any of the member's rows. ``with[a]`` and
    ``without[a]`` mark those that are true and false, respectively, on any row where segment
    ``a`` is true.
    """
    conditions = list(segments.values())
    chunks = [
        conditions[start : start + _WORD_BITS]
        for start in range(0, len(conditions), _WORD_BITS)
    ]

    def build_mask(value: bool) -> Column:
        word_bits = (
            [F.when(c == value, 1 << i).otherwise(0) for i, c in enumerate(chunk)]
            for chunk in chunks
        )
        return F.array(*(sum(bits, F.lit(0).cast("bigint")) for bits in word_bits))

    def aggregate_masks(column: str, predicate: str) -> Column:
        word_exprs = (
            f"bit_or(if({predicate}, {column}[{word}], 0))"
            for word in range(len(chunks))
        )
        return F.expr(f"array({', '.join(word_exprs)})")

    bit_positions = (divmod(i, _WORD_BITS) for i in range(len(conditions)))
    segment_predicates = [
        f"getbit(holds[{word}], {bit}) = 1" for word, bit in bit_positions
    ]
    return (
        df.where(F.col(member_col).isNotNull())
        .select(
            member_col,
            build_mask(True).alias("holds"),
            build_mask(False).alias("fails"),
        )
        .groupBy(member_col)
        .agg(
            aggregate_masks("holds", "true").alias("anywhere"),
            F.array(*(aggregate_masks("holds", p) for p in segment_predicates)).alias(
                "with"
            ),
            F.array(*(aggregate_masks("fails", p) for p in segment_predicates)).alias(
                "without"
            ),
        )
    )


def _has_bit(bitmask: Column, position: Column) -> Column:
    return (
        F.getbit(bitmask[(position / _WORD_BITS).cast("int")], position % _WORD_BITS)
        == 1
    )


def _add_segment_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    size_by_segment = sizes.select(
        F.map_from_arrays(F.lit(sizes.columns), F.array("*"))
    ).scalar()
    return pairs.withColumns(
        {f"size_{side}": size_by_segment[F.col(f"segment_{side}")] for side in "ab"}
    )
