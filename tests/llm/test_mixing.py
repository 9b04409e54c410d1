"""Test source mixing: quotas against iterative water-filling, and sampling against a plain sort."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from forumlake.llm import jobs
from forumlake.llm.mixing import LEVELS, Mixture, allocate_budget, mix_sources
from tests.llm.corpus import plan_uses_python
from tests.support import collect_multiset, make_df

LEAF_SCHEMA = "domain string, lang string, source string, available bigint"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def compute_quotas(spark, available, mixture):
    leaves_df = make_df(
        spark, LEAF_SCHEMA, [(*leaf, tokens) for leaf, tokens in available.items()]
    )
    return {row[:3]: row.quota for row in allocate_budget(leaves_df, mixture).collect()}


def reference_allocate_budget(capacities, weights, budget, path=()):
    """Allocate the budget by weight, capping children at capacity and redistributing the rest."""
    if len(path) == len(LEVELS):
        return {path: budget}
    child_capacity = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[: len(path) + 1]] += capacity
    allocated = {}
    while pending := {
        child: weights.get(child, 1)
        for child in child_capacity
        if child not in allocated
    }:
        per_weight = (budget - sum(allocated.values())) / sum(pending.values())
        capped = {
            child: child_capacity[child]
            for child, w in pending.items()
            if child_capacity[child] <= per_weight * w
        }
        allocated |= capped or {
            child: per_weight * weight for child, weight in pending.items()
        }
    subtree_quotas = (
        reference_allocate_budget(capacities, weights, share, child)
        for child, share in allocated.items()
    )
    return {leaf: quota for quotas in subtree_quotas for leaf, quota in quotas.items()}


def test_shortfall_is_redistributed_to_siblings_before_higher_levels(spark):
    small = ("a", "en", "s")
    sibling = ("a", "en", "t")
    other_lang = ("a", "de", "s")
    other_domain = ("b", "en", "u")
    available = {small: 10, sibling: 9_000, other_lang: 9_000, other_domain: 9_000}
    mixture = Mixture(tokens=800)
    assert compute_quotas(spark, available, mixture) == {
        small: 10,
        sibling: 190,
        other_lang: 200,
        other_domain: 400,
    }
    available[sibling] = 40
    assert compute_quotas(spark, available, mixture) == {
        small: 10,
        sibling: 40,
        other_lang: 350,
        other_domain: 400,
    }
    available[other_lang] = 100
    assert compute_quotas(spark, available, mixture) == {
        small: 10,
        sibling: 40,
        other_lang: 100,
        other_domain: 650,
    }


@pytest.mark.parametrize("share", [0.3, 1.7, 9])
def test_quotas_match_reference_and_sum_exactly(spark, share):
    rng = Random(0)
    leaves = [
        (d, lang, s)
        for d in "abc"
        for lang in ("en", "de", None)
        for s in ("s", "t", None)
    ]
    available = {leaf: int(10 ** rng.uniform(1, 13)) for leaf in rng.sample(leaves, 20)}
    weights = {
        leaf[: rng.randint(1, 3)]: rng.uniform(0.1, 5) for leaf in leaves if all(leaf)
    }
    capacities = {leaf: int(2.5 * tokens) for leaf, tokens in available.items()}
    budget = int(share * sum(available.values()))
    actual = compute_quotas(
        spark, available, Mixture(weights, share=share, max_epochs=2.5)
    )
    assert actual == pytest.approx(
        reference_allocate_budget(capacities, weights, budget), abs=3, rel=0
    )
    assert sum(actual.values()) == min(budget, sum(capacities.values()))


def test_each_leaf_samples_token_prefix_of_seeded_epochs(spark, as_if_large):
    rng = Random(1)
    sources = ["hot"] * 30 + ["rare", "rare", "banned", None]
    rows = [
        (
            n,
            "w " * rng.randint(0, 30),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(3_000)
    ]
    rows += [(None, "a b", "en", "hot"), (-1, None, "en", "hot")]
    documents_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    mixture = Mixture({("no",): 0}, {"banned": "no"}, share=0.5, max_epochs=3.5, seed=7)

    epoch_hashes = [
        F.xxhash64(*map(F.expr, ("7L", f"{n}L", "xxhash64(doc_id, text)")))
        for n in range(4)
    ]
    docs_by_leaf = defaultdict(list)
    for doc_id, text, lang, source, *sort_keys in documents_df.select(
        "*", *epoch_hashes
    ).collect():
        if n_tokens := len((text or "").split()):
            docs_by_leaf[mixture.domains.get(source, "other"), lang, source].append(
                (sort_keys, doc_id, n_tokens)
            )
    available = {
        leaf: sum(n_tokens for *_, n_tokens in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    expected = Counter()
    for leaf, remaining in compute_quotas(spark, available, mixture).items():
        stream = sorted(
            (n, sort_keys[n], *rest)
            for sort_keys, *rest in docs_by_leaf[leaf]
            for n in range(4)
        )
        for epoch, _, doc_id, n_tokens in stream:
            if remaining > 0:
                expected[doc_id, epoch, min(n_tokens, remaining)] += 1
            remaining -= n_tokens

    columns = "doc_id", "epoch", "used_tokens"
    assert (
        collect_multiset(mix_sources(documents_df.repartition(5), mixture), *columns)
        == expected
    )
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2, 3}
    assert (
        sum(used_tokens for _, _, used_tokens in expected)
        == sum(available.values()) // 2
    )


def test_duplicates_are_sampled_together_and_long_text_is_partially_used(spark):
    rows = [(1, "a b c d", "en", "s")] * 3 + [(2, "w " * 300_000, "de", "s")]
    mixed_df = mix_sources(make_df(spark, DOCUMENT_SCHEMA, rows), Mixture(tokens=10))
    assert collect_multiset(mixed_df, "doc_id", "n_tokens", "used_tokens") == {
        (1, 4, 2): 3,
        (2, 300_000, 5): 1,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        replace(jobs.DEFAULT_MIXTURE, weights={("crawl",): -1})


def test_job_redistributes_domain_shortfall_without_python_udfs(spark, sample_dir):
    word_counts = Counter()
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        word_counts[row.source] += len(row.text.split())
    crawl_quota = 2 * word_counts["src0"]
    other_quota = (int(0.8 * word_counts.total()) - crawl_quota) / 2

    mixed_df = jobs.source_mixture(spark, sample_dir)
    tokens_by_domain = dict(mixed_df.groupBy("domain").sum("used_tokens").collect())
    expected = {"crawl": crawl_quota, "curated": other_quota, "other": other_quota}
    assert tokens_by_domain == pytest.approx(expected, abs=0.5)
    assert not plan_uses_python(mixed_df)
