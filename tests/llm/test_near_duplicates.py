"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from forumlake.llm import near_duplicates as module
from forumlake.llm.chosen_path import assign_leaf_nodes, trees_for_recall
from forumlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from forumlake.llm.shingles import minhash, shingle_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    reference_connected_components,
)
from tests.support import collect_multiset, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = []
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    pairs = combinations(shingle_sets, 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = reference_connected_components(dict(shingle_sets), edges)
    return Counter(
        (i, len(shingles), roots[i], roots[i] == i) for i, shingles in shingle_sets
    )


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}_{n}" for n in range(count))


def make_sketch_df(spark, texts):
    sketches = [
        (n, minhash(shingle_set(text.encode(), 1))) for n, text in enumerate(texts)
    ]
    return make_df(spark, "id bigint, sketch binary", sketches)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    dense_base, sparse_base, boilerplate, chain_text = (
        generate_text(rng, 150) for _ in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One TWO",
        "one\x0b two\n",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["la " * 9, "la " * 50]
    texts += [dense_base] * 40 + [
        replace_random_words(rng, dense_base, rng.choice([1, 1, 2, 5]))
        for _ in range(150)
    ]
    texts += [sparse_base] + [
        replace_random_words(rng, sparse_base, 3) for _ in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(15, 150))}" for _ in range(150)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 3) for _ in range(30)]
    texts += [
        make_numbered_words("at", 83),
        make_numbered_words("at", 103),
        make_numbered_words("low", 82),
        make_numbered_words("low", 103),
    ]
    texts += [
        long_text := generate_text(rng, 30_000),
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(60)]
    return list(zip(rng.sample(range(-100, 2**40), len(texts)), texts, strict=True))


@pytest.fixture
def seats(monkeypatch):
    """Record the document-to-tile assignments planned during a test."""
    assign_tiles, assignments = module._seats, []

    def record_assignments(*args):
        assignments_df = assign_tiles(*args)
        assignments.extend(assignments_df.collect())
        return assignments_df

    monkeypatch.setattr(module, "_seats", record_assignments)
    return assignments


def test_components_match_brute_force(spark, corpus):
    result_df = find_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, corpus))
    assert collect_multiset(result_df) == brute_force_near_duplicates(corpus, 5)


def test_matches_brute_force_with_deep_trees_small_tiles_and_salted_joins(
    spark, corpus, as_if_large
):
    config = SimilarityConfig(4, small_node=8, block_shingles=8_000)
    result_df = find_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, corpus), config)
    assert collect_multiset(result_df) == brute_force_near_duplicates(corpus, 4)


def test_trees_meet_recall_at_threshold_and_limit_boilerplate_candidates(spark):
    boilerplate = make_numbered_words("all", 40)
    texts = [
        f"{boilerplate} {make_numbered_words(n // 2, 40)} {make_numbered_words(f'own{n}', 10)}"
        for n in range(2_000)
    ]
    leaf_members_df = assign_leaf_nodes(
        make_sketch_df(spark, texts), 0.8, 0.9, 8, seed=0
    )
    collisions_df = (
        leaf_members_df.groupBy("node", F.expr("id div 2").alias("pair"))
        .count()
        .where("count > 1")
    )
    assert collisions_df.select("pair").distinct().count() >= 880
    assert leaf_members_df.agg(F.sum(F.col("size") - 1)).first()[0] < 20 * len(texts)


def test_leaf_size_is_bounded_when_half_of_each_text_is_boilerplate(spark):
    texts = [
        f"{make_numbered_words('all', 90)} {make_numbered_words(n, 100)}"
        for n in range(3_000)
    ]
    leaf_members_df = assign_leaf_nodes(
        make_sketch_df(spark, texts), 0.8, 0.9999, 32, seed=0
    )
    assert max(collect_multiset(leaf_members_df, "node").values()) <= 32


@pytest.mark.parametrize("threshold", [0.6, 0.7, 0.8, 0.9, 1.0])
def test_tree_count_is_bounded_for_supported_thresholds(threshold):
    assert 1 <= trees_for_recall(threshold, 0.9999) < 150


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(spark, seats):
    rng = Random(1)
    base_text = generate_text(rng, 300)
    rows = [
        (n, replace_random_words(rng, base_text, 2 if n % 500 else 12))
        for n in range(3_000)
    ]
    result_df = find_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, rows), SimilarityConfig(block_shingles=50_000)
    )
    assert result_df.where("kept").count() == 7
    assert sum(assignment.partners for assignment in seats) < 3 * len(rows)
    assert (
        max(
            Counter((assignment.hub, assignment.block) for assignment in seats).values()
        )
        < 150
    )


def test_pages_sharing_only_boilerplate_are_not_compared(spark, seats):
    def make_page(prefix, num_content_words):
        return f"{make_numbered_words('all', 60)} {make_numbered_words(prefix, num_content_words)}"

    rows = [(n, make_page(n, 25)) for n in range(2_000)]
    rows += [
        (-1, make_page("at", 20)),
        (-2, make_page("at", 40)),
        (-3, make_page("low", 19)),
    ]
    rows += [(-4, make_page("low", 40)), (-5, make_page(7, 24))]
    result_df = find_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        SimilarityConfig(1, block_shingles=20_000),
    )
    assert collect_multiset(
        result_df.where(~F.col("kept")), "doc_id", "component_id"
    ) == {(-1, -2): 1, (7, -5): 1}
    assert sum(assignment.partners for assignment in seats) < len(rows)


def test_duplicate_rows_share_one_tile_assignment(spark, seats):
    rows = [(1, make_numbered_words("a", 103))] * 500 + [
        (2, make_numbered_words("a", 82))
    ] * 500
    result_df = find_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_multiset(result_df, "doc_id", "component_id") == {
        (1, 1): 500,
        (2, 2): 500,
    }
    assert sorted(assignment.id for assignment in seats) == [1, 2]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        *[(None, "a"), (1, "a")] * 2,
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "d"),
        (4, "c"),
    ]
    documents_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, (5, None), (6, None)])
    expected_kept = {(None, None): 2, (1, 1): 2, (4, 4): 2, (5, 5): 1, (6, 6): 1}
    expected_dropped = {(2, 1): 2, (3, 1): 1}
    assert (
        collect_multiset(find_near_duplicates(documents_df), "doc_id", "component_id")
        == expected_kept | expected_dropped
    )
    expected_deduplicated = {
        (None, "a"): 2,
        (1, "a"): 1,
        (4, "c"): 1,
        (5, None): 1,
        (6, None): 1,
    }
    assert collect_multiset(drop_near_duplicates(documents_df)) == expected_deduplicated
