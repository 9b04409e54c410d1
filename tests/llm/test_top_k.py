"""Tests for top-k search against brute-force scoring, and for cover tree invariants."""

from collections import Counter
from itertools import combinations
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from forumlake.llm import top_k as module
from forumlake.llm.cover_tree import RADIUS_SHRINK_FACTOR, CoverTree, DualTreeSearch
from forumlake.llm.top_k import top_k
from tests.support import collect_multiset, make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
random = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "plane": random.normal(size=(3_000, 2)) * 1_000,
    "uniform": random.normal(size=(1_500, 64)) * 100,
    "clusters": random.normal(np.tile(random.normal(size=(30, 16)) * 900, (100, 1))),
    "ties": random.integers(-1, 2, size=(2_000, 3)),
    "copies": np.ones((500, 4)),
    "few": random.normal(size=(4, 3)) * 10,
}


def brute_force_top_k(queries, candidates, k):
    def quantize_valid_rows(rows):
        non_null_rows = [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]
        return [
            (i, [floor(1024 * x) for x in v])
            for i, v in non_null_rows
            if all(map(isfinite, v))
        ]

    expected, candidates = Counter(), quantize_valid_rows(candidates)
    for query_id, query_vector in quantize_valid_rows(queries):
        scores = [
            (-sum(a * b for a, b in zip(query_vector, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        top_ranked = enumerate(sorted(scores)[:k], 1)
        expected.update((query_id, rank, i, -score) for rank, (score, i) in top_ranked)
    return expected


def search(distribution):
    points = np.floor(VECTOR_DISTRIBUTIONS[distribution]).astype(float)
    ids = np.arange(len(points))
    return points, DualTreeSearch(points[::7], ids[::7], points, ids, 10)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(shape):
    tree = CoverTree(VECTOR_DISTRIBUTIONS[shape][:600].astype(float))
    for node, children in enumerate(tree.children):
        distances = np.linalg.norm(
            tree.points[tree.members[node]] - tree.centre[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        if children:
            max_child_radius, child_centres = (
                tree.radius[node] / RADIUS_SHRINK_FACTOR,
                tree.centre[children],
            )
            assert sorted(tree.points_of(children)) == sorted(tree.members[node])
            assert (child_centres == tree.centre[node]).all(axis=1).any()
            assert tree.radius[children].max() <= max_child_radius
            assert all(
                np.linalg.norm(a - b) > max_child_radius
                for a, b in combinations(child_centres, 2)
            )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_dual_tree_search_matches_brute_force(shape):
    points, result = search(shape)
    for query_id, neighbour_indices in zip(result.query_ids, result.rows, strict=True):
        expected_order = np.argsort(-points @ points[query_id], kind="stable")
        assert list(neighbour_indices[neighbour_indices >= 0]) == list(
            expected_order[expected_order != query_id][:10]
        )


@pytest.mark.parametrize("shape", ["plane", "clusters"])
def test_prunes_most_pairs_on_low_dimensional_or_clustered_data(shape):
    points, result = search(shape)
    assert result.scored < 0.15 * len(points) * len(result.rows)


@pytest.mark.parametrize("block_components", [200, 1 << 20])
def test_results_are_independent_of_block_size(spark, monkeypatch, block_components):
    monkeypatch.setattr(module, "BLOCK_COMPONENTS", block_components)
    vectors = (
        np.random.default_rng(1).normal(size=(250, 5)).round(1).tolist()
        + [[2.0] * 5] * 100
    )
    vectors += [
        None,
        [],
        [-1e-9],
        *([x] * 5 for x in (None, nan, -inf, 0.0, 1e6 + 0.001)),
    ] * 3
    rows = [*enumerate(vectors), (None, [9.0] * 5), (3, vectors[3]), (6, vectors[7])]
    queries = [row for row in rows if (row[0] or 0) % 3 == 0]
    result_df = top_k(
        make_df(spark, VECTOR_SCHEMA, queries), make_df(spark, VECTOR_SCHEMA, rows), k=4
    )
    assert collect_multiset(result_df) == brute_force_top_k(queries, rows, 4)


def test_scores_saturate_on_int64_overflow(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(1, [1e308]), (2, [1e30]), (3, [-1e30])])
    assert collect_multiset(top_k(df.limit(1), df)) == {
        (1, 1, 2, 2**63 - 1): 1,
        (1, 2, 3, 1 - 2**63): 1,
    }
