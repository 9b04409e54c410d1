"""Tests that percentiles, tiers and segment matrices match brute-force results."""

from bisect import bisect_left, bisect_right
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from forumlake.operators import memberships, percentiles, segments
from forumlake.operators.integrity import IntegrityError
from forumlake.plans import segments as jobs
from forumlake.sources.store import Store
from tests.support import collect_multiset, connect_duckdb, make_df


def test_tied_values_at_cutoff_leave_a_tier_empty(spark):
    counts_df = make_df(spark, "n int", [(0,)] * 8 + [(1,), (5,), (None,)])
    tiered_df = percentiles.assign_tiers(
        counts_df, [percentiles.TierSpec("n", "tier", 60, 90)]
    )
    assert collect_multiset(tiered_df, "tier") == {
        ("middle",): 8,
        ("high",): 2,
        (None,): 1,
    }


@pytest.mark.usefixtures("as_if_large")
def test_percentile_ranks_round_up_without_precision_loss(spark):
    df = spark.range(1, 701).select("id", F.col("id") + 2**62).toDF("small", "big")
    percents = range(101)
    assert set(
        collect_multiset(
            percentiles.compute_percentiles(df, ["small", "big"], percents)
        )
    ) == {
        (metric, percent, 700, max(7 * percent, 1) + offset)
        for percent in percents
        for metric, offset in (("small", 0), ("big", 2**62))
    }


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, any_data_dir
):
    with connect_duckdb(any_data_dir) as connection:
        rows = connection.sql(
            """SELECT score, viewcount, epoch_us(lastactivitydate) - epoch_us(creationdate)
            FROM posts"""
        ).fetchall()
    values_by_metric = dict(
        zip(jobs.POST_METRICS, zip(*rows, strict=True), strict=True)
    )

    cutoffs = jobs.approx_percentile_cuts(spark, any_data_dir).collect()
    assert len(cutoffs) == 12
    for metric, percent, n, cutoff in cutoffs:
        values = sorted(
            value for value in values_by_metric[metric] if value is not None
        )
        first_rank = bisect_left(values, cutoff) + 1
        last_rank = bisect_right(values, cutoff)
        assert n == len(values) and first_rank <= last_rank
        assert (
            first_rank - n / 1000 - 1 <= percent * n / 100 <= last_rank + n / 1000 + 1
        )


def test_pair_counts_for_70_nullable_segments_with_duplicate_members(spark):
    rng = Random(5)
    names = [f"s{n}" for n in range(70)]
    rows = [
        (
            rng.choice([None, *range(12)]),
            *rng.choices([True, False, None], k=len(names)),
        )
        for _ in range(40)
    ]
    df = make_df(
        spark, "member int, " + ", ".join(f"{name} boolean" for name in names), rows
    )

    def count_members(predicate):
        return len({row[0] for row in rows if row[0] is not None and predicate(row)})

    def compute_expected_counts(a, b):
        return (
            names[a - 1],
            names[b - 1],
            count_members(lambda row: row[a] and row[b]),
            count_members(lambda row: row[a] or row[b]),
            count_members(lambda row: row[a] and row[b] is False),
        )

    pairs_df = segments.count_segment_pairs(
        df, "member", {name: F.col(name) for name in names}
    )
    assert set(collect_multiset(pairs_df)) == {
        compute_expected_counts(a, b)
        for a, b in product(range(1, len(names) + 1), repeat=2)
    }


def test_incorrect_counts_fail_set_identity_check(spark):
    df = spark.range(12)
    conditions = {"even": F.col("id") % 2 == 0, "low": F.col("id") < 4}
    pairs_df = segments.count_segment_pairs(df, "id", conditions)
    sizes_df = segments.compute_segment_sizes(df, "id", conditions)
    segments.require_set_identities(pairs_df, sizes_df)

    with pytest.raises(IntegrityError):
        segments.require_set_identities(
            pairs_df.withColumn("union_cnt", F.lit(6)), sizes_df
        )
    with pytest.raises(IntegrityError):
        segments.require_set_identities(
            pairs_df, sizes_df.withColumn("low", F.col("low") + 1)
        )


def test_custom_segments_overwrite_stored_matrices(spark, awkward_dir, tmp_path):
    for names in (["first"], ["voted", "all"]):
        conditions = dict(
            zip(names, [F.col("votes_cnt") > 0, F.lit(True)], strict=False)
        )
        jobs.segment_matrices(spark, awkward_dir, str(tmp_path), segments=conditions)

    store = Store(spark, str(tmp_path))
    voted_count, total_count = store.read("segment_totals").first()
    assert 0 < voted_count < total_count
    assert list(collect_multiset(store.read("segment_matrix_minus"))) == [
        ("voted", 0, 0),
        ("all", total_count - voted_count, 0),
    ]


def test_sketch_estimates_are_close_to_exact_matrix(spark):
    divisors = F.explode(F.lit([1, 2, 3, 10, 1000]))
    memberships_df = (
        spark.range(200_000).withColumn("divisor", divisors).where("id % divisor = 0")
    )
    df = memberships_df.union(memberships_df).select(
        "id", F.col("divisor").cast("string")
    )
    exact_df = memberships.build_membership_matrix(df, *df.columns)
    exact = {row[:2]: row[2:] for row in exact_df.collect()}
    estimates_df = memberships.estimate_membership_matrix(df, *df.columns)
    estimates = {row[:2]: row[2:] for row in estimates_df.collect()}

    assert estimates.keys() == exact.keys() and len(exact) == 25
    for (a, b), counts in exact.items():
        assert estimates[a, b] == pytest.approx(counts, abs=0.05 * counts[1] + 2)
        assert estimates[a, b][:2] == estimates[b, a][:2]
        assert estimates[a, a][2] == 0


def test_estimates_are_exact_for_small_badge_segments(spark, awkward_dir):
    exact_df = jobs.badge_segment_matrix(spark, awkward_dir)
    assert collect_multiset(
        jobs.approx_segment_matrix(spark, awkward_dir)
    ) == collect_multiset(exact_df)
