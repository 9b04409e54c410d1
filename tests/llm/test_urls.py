"""Tests for URL rules, and for host reputation against a reference hierarchical model."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from forumlake.llm import jobs
from forumlake.llm.urls import UrlRule, filter_urls, estimate_host_reputation
from tests.llm.corpus import plan_uses_python
from tests.support import collect_multiset, make_df

URL_LABEL_SCHEMA = "url string, bad boolean"
HOST_LABEL_SCHEMA = "host string, bad boolean"


def make_labeled_urls(host, num_bad, num_good):
    return [(f"https://{host}/", True)] * num_bad + [
        (f"https://{host}/", False)
    ] * num_good


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q=/a#b",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "http://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("http://u@Éa.com:80/de/", "u@Éa.com:80", "/de/", None, "allow"),
        (
            "a/b://x.org/fr/http://y.net/",
            "x.org",
            "/fr/http://y.net/",
            "org/fr/",
            "allow",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"x://{'a.' * 100_000}net/", f"{'a.' * 100_000}net", "/", "net/", "block"),
    ]
    pages_df = make_df(spark, "url string", [row[:1] for row in expected])
    verdicts_df = filter_urls(
        pages_df, make_df(spark, URL_LABEL_SCHEMA, []), jobs.URL_RULES
    )
    assert collect_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == dict.fromkeys(expected, 1)


def test_reputation_is_inherited_requires_evidence_and_is_overridden_by_rules(
    spark, as_if_large
):
    labeled_urls = [
        row for n in range(30) for row in make_labeled_urls(f"www.site{n}.com", 1, 19)
    ]
    labeled_urls += [
        row for n in range(5) for row in make_labeled_urls(f"h{n}.farm.co.uk", 19, 1)
    ]
    labeled_urls += make_labeled_urls("blog.site1.com", 1, 0) + make_labeled_urls(
        "good.farm.co.uk", 2, 10
    )
    expected = {
        "https://h1.farm.co.uk/": "block",
        "https://h1.farm.co.uk/open/x": "allow",
        "https://unseen.farm.co.uk:8080/": "block",
        "https://blog.site1.com/": "allow",
        "https://www.site2.com/": "allow",
        "https://www.site2.com/tied/": "block",
        "https://unseen.example/": "allow",
    }
    rules = [UrlRule("allow", "farm.co.uk", "/open/")]
    rules += [UrlRule("allow", "com", "/tied/"), UrlRule("block", "com", "/tied/")]
    pages_df = make_df(spark, "url string", [(url,) for url in expected])
    verdicts_df = filter_urls(
        pages_df, make_df(spark, URL_LABEL_SCHEMA, labeled_urls), rules
    )
    assert dict(verdicts_df["url", "verdict"].collect()) == expected


def test_extracts_domain_and_public_suffix_from_host(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("me@shop.co.uk.:81", "shop.co.uk", "co.uk"),
        ("x.jo.pages.example", "jo.pages.example", "pages.example"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", ""),
        ("", "", ""),
    ]
    observations_df = make_df(
        spark, HOST_LABEL_SCHEMA, [(host, None) for host, _, _ in expected]
    )
    reputation_df = estimate_host_reputation(
        observations_df, suffixes=["pages.example"]
    )
    assert collect_multiset(reputation_df, "host", "domain", "suffix") == dict.fromkeys(
        expected, 1
    )


def test_posteriors_match_reference_and_intervals_cover_true_rates(spark):
    rng, true_rates, observations = Random(0), {}, []
    for domain in range(60):
        domain_mean = rng.betavariate(3, 6)
        for host in (f"h{n}.d{domain}.s{domain % 3}" for n in range(8)):
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            pages = range(rng.randint(1, 25))
            observations += [(host, rng.random() < true_rates[host]) for _ in pages]

    total_bad = sum(bad for _, bad in observations)
    posteriors = {"": (total_bad + 0.5, len(observations) + 1)}
    for depth in (1, 2, 3):
        labels_by_node = defaultdict(list)
        for host, bad in observations:
            labels_by_node[".".join(host.split(".")[-depth:])].append(bad)
        n, k = (
            np.array([agg_fn(labels) for labels in labels_by_node.values()])
            for agg_fn in (len, sum)
        )
        parent_bad, parent_total = np.array(
            [posteriors[name.partition(".")[2]] for name in labels_by_node]
        ).T
        m = parent_total - n
        p = (parent_bad - k) / (parent_total - n)
        excess_variance = ((k - n * p) ** 2 / n - p * (1 - p) * (m + n) / (m + 1))[
            n > 1
        ].sum()
        correlation = excess_variance / (p * (1 - p) * (n - 1) * m / (m + 1)).sum()
        concentration = np.clip(1 / max(correlation, 1e-9) - 1, 1, 200)
        prior_weight = concentration * m / (concentration + m + 1)
        posteriors |= zip(
            labels_by_node, zip(prior_weight * p + k, prior_weight + n), strict=True
        )
    posterior_means = {name: bad / total for name, (bad, total) in posteriors.items()}

    results = estimate_host_reputation(
        make_df(spark, HOST_LABEL_SCHEMA, observations)
    ).collect()
    assert {r.host: r.bad_share for r in results} == pytest.approx(
        {h: posterior_means[h] for h in true_rates}
    )
    assert (
        np.mean(
            [r.bad_share_low <= true_rates[r.host] <= r.bad_share_high for r in results]
        )
        > 0.75
    )
    posterior_squared_error = sum(
        (r.bad_share - true_rates[r.host]) ** 2 for r in results
    )
    assert posterior_squared_error < 0.6 * sum(
        (r.bad / r.labelled - true_rates[r.host]) ** 2 for r in results
    )


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert collect_multiset(verdicts_df, "page_id") == collect_multiset(
        pages_df, "page_id"
    )
    assert set(collect_multiset(verdicts_df, "verdict")) == {("allow",), ("block",)}
    assert not plan_uses_python(verdicts_df)
