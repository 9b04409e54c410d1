"""Test the quantised self-join against brute-force pairwise cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np

from forumlake.llm.embedding_duplicates import CosineIndex, find_embedding_duplicates
from forumlake.llm.product_quantiser import ProductQuantiser
from forumlake.llm.vectors import normalize_rows
from tests.llm.corpus import reference_connected_components
from tests.support import collect_multiset, make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_approximate_distances_are_within_quantisation_error():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(1_000, 32)))
    quantiser = ProductQuantiser.fit(vectors, lists=10, seed=0)
    list_ids, codes, errors = quantiser.encode(vectors, probes=1)
    in_list = list_ids[:, 0] == 3
    approx_distances = np.sqrt(quantiser.distances(vectors, 3, codes[in_list]))
    exact_distances = np.linalg.norm(vectors[in_list, None] - vectors, axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[in_list, None] + 1e-5
    ).all()
    assert np.mean(approx_distances <= np.sqrt(0.1) + errors[in_list, None]) < 0.01


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(2_000, 64)))
    neighbours = make_vectors_at_cosine(
        rng, bases, np.repeat([[0.950001], [0.949999]], 1_000, axis=0)
    )
    vectors = np.vstack([bases, neighbours]) * rng.uniform(0.1, 9, size=(4_000, 1))
    result_df = find_embedding_duplicates(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    counts = np.array([row.n_links for row in sorted(result_df.collect())])
    expected = brute_force_adjacency_matrix(vectors)
    assert (counts <= expected.sum(axis=1)).all()
    assert counts.sum() / expected.sum() >= 0.98


def test_large_clusters_have_exact_counts_across_small_blocks(spark, as_if_large):
    rng = np.random.default_rng(2)
    bases = normalize_rows(rng.normal(size=(300, 30)))
    chain = [bases[2:3]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    near_dupes = make_vectors_at_cosine(rng, bases[[0] * 300], 0.995)
    exact_dupes = bases[[1] * 100 + [0] * 5]
    vectors = rng.permutation(np.vstack([bases, near_dupes, exact_dupes, *chain]))
    adjacency = brute_force_adjacency_matrix(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    index = CosineIndex(recall=1.0, block_components=32 * 40)
    result_df = find_embedding_duplicates(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), index
    )
    assert collect_multiset(result_df) == Counter(
        (i, adjacency[i].sum(), root, root == i) for i, root in roots.items()
    )


def test_cluster_split_across_inverted_lists_keeps_all_edges(spark):
    rng = np.random.default_rng(3)
    bases = normalize_rows(rng.normal(size=(4_500, 64)))
    cluster = make_vectors_at_cosine(rng, bases[[0] * 800], np.sqrt(0.97))
    vectors = rng.permutation(np.vstack([bases, cluster]))
    result_df = find_embedding_duplicates(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    counts = np.array([row.n_links for row in sorted(result_df.collect())])
    np.testing.assert_array_equal(
        counts, brute_force_adjacency_matrix(vectors).sum(axis=1)
    )


def test_probes_cover_pairs_crossing_list_boundary_perpendicularly():
    angles = np.linspace(-0.5, 0.5, 101) + np.arccos(0.95) * np.array([[-0.5], [0.5]])
    vectors = np.column_stack([np.cos(angles.ravel()), np.sin(angles.ravel())])
    assignments = (vectors[:, 1] > 0).astype(int)
    quantiser = ProductQuantiser(
        np.array([[0.5, -0.5], [0.5, 0.5], [-1.0, 0.0]]), np.empty(0)
    )
    counts, list_ids = quantiser.probes(vectors, assignments, np.sqrt(0.1))
    probes = np.split(list_ids, counts.cumsum()[:-1])
    for i, j in np.arange(len(vectors)).reshape(2, -1).T:
        assert assignments[j] in probes[i] or assignments[i] in probes[j]
    assert counts.min() == 1 and 2 not in list_ids


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    duplicates = [(1, [1.0, 0.0])] * 2 + [
        (2, [1e300, 1e298]),
        (3, [1e-300]),
        (4, [2.0, -0.0, 0.0]),
    ]
    singletons = [
        *enumerate(invalid_vectors * 2, 10),
        (5, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    expected = [(i, 4, 1, i == 1) for i, _ in duplicates] + [
        (i, 0, i, True) for i, _ in singletons
    ]
    assert collect_multiset(
        find_embedding_duplicates(
            make_df(spark, VECTOR_SCHEMA, duplicates + singletons)
        )
    ) == Counter(expected)
