"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

A host with only a few labelled pages gives a noisy estimate. Its share of bad pages is therefore
shrunk towards that of the rest of its registered domain, the domain's towards the rest of its
suffix, and the suffix's towards all other pages. Each level is a beta-binomial model whose prior
strength is estimated from the variance between that level's groups (empirical Bayes). Everything
runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import pack_rows, unpack_rows
from forumlake.operators.joins import join_hot_keys
from forumlake.sources.scratch import stage

# Second-level labels under which many countries register names, as in co.uk or com.br.
COUNTRY_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")

# Lower and upper bounds on the prior strength, as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 200.0

_LEVELS = ("suffix", "domain", "host")
_ESTIMATE_COLUMNS = ("bad_share", "bad_share_low", "bad_share_high")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the ``estimate_host_reputation`` estimates.

    ``labels`` holds labelled pages: a ``url`` column and a boolean ``bad``. The longest matching
    rule applies; ties go to the longer host, then to a block rule. If no rule matches, a page is
    blocked when the lower bound of its host's bad share exceeds ``max_bad_share``.

    A URL that is null or lacks ``://`` gets an empty host and path, and is evaluated like any other
    host. Duplicate rows are kept and get the same verdict, and empty input gives empty output.
    Input columns with the same name as an output column are overwritten; all others are kept.
    """
    parsed_df = pack_rows(pages, host=extract_url_host(url), path=extract_url_path(url))
    labelled_df = labels.select(
        extract_url_host("url").alias("host"), F.col("bad").cast("boolean")
    )
    observations = labelled_df.unionByName(
        parsed_df.select("host"), allowMissingColumns=True
    )
    reputation_df = stage(
        estimate_host_reputation(observations, confidence, suffixes).select(
            "host", *_ESTIMATE_COLUMNS
        )
    )
    row_key = ["path", F.spark_partition_id()]
    scored_df = join_hot_keys(
        parsed_df, reputation_df, ["host"], "left", unique_by=row_key
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    scored_df = scored_df.withColumn("fit", _match_longest_rule(rules)).withColumns(
        {
            "rule": F.col("fit.rule"),
            "verdict": F.coalesce("fit.verdict", reputation_verdict),
        }
    )
    return unpack_rows(scored_df, "host", "path", "rule", "verdict", *_ESTIMATE_COLUMNS)


def estimate_host_reputation(
    observations: DataFrame, confidence: float = 0.95, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``host`` in ``observations``, where ``bad`` is null for unlabelled pages.

    Each row has the host's ``domain`` and ``suffix``, its ``labelled`` and ``bad`` page counts, the
    posterior mean ``bad_share``, and one-sided bounds ``bad_share_low`` and ``bad_share_high``. A
    host without labels inherits its domain's estimate, and so on up the hierarchy; with no labels
    at all, the estimate is 1/2 with bounds near 0 and 1.
    ``suffixes`` lists additional multi-label public suffixes, such as ``blogspot.com``.
    """
    hosts_df = observations.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    hosts_df = stage(
        hosts_df.withColumns(_extract_domain_and_suffix(F.col("host"), suffixes))
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("labelled", "bad")]
    labelled_count, bad_count = hosts_df.agg(*sum_exprs).first()

    global_posterior = {
        "alpha": F.lit(bad_count + 0.5),
        "beta": F.lit(labelled_count - bad_count + 0.5),
    }
    level_df = _apply_shrinkage(
        hosts_df.groupBy("suffix").agg(*sum_exprs).withColumns(global_posterior)
    )
    for depth in range(1, len(_LEVELS)):
        parent_keys = _LEVELS[:depth]
        level_keys = _LEVELS[: depth + 1]
        priors_df = level_df.select(*parent_keys, "alpha", "beta")
        counts_df = (
            hosts_df
            if level_keys == _LEVELS
            else hosts_df.groupBy(*level_keys).agg(*sum_exprs)
        )
        level_df = _apply_shrinkage(
            join_hot_keys(
                counts_df,
                priors_df,
                parent_keys,
                "inner",
                unique_by=level_keys,
                source=hosts_df,
            )
        )

    # Use a normal approximation on the beta variable's log odds to keep the bounds inside (0, 1).
    alpha, beta = F.col("alpha"), F.col("beta")
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        1 / (alpha + 0.5) + 1 / (beta + 0.5)
    )
    return level_df.select(
        *reversed(_LEVELS),
        "labelled",
        "bad",
        (alpha / (alpha + beta)).alias("bad_share"),
        (alpha / (alpha + beta * F.exp(margin))).alias("bad_share_low"),
        (alpha / (alpha + beta * F.exp(-margin))).alias("bad_share_high"),
    )


def extract_url_host(url: Column | str) -> Column:
    """Extract the host: from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column | str) -> Column:
    """Extract the path: from the end of the host to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and suffix. An IP address or a single label has no suffix."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    second_level_pattern = rf"(?:{'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z]{{2}}"
    suffix_pattern = "|".join(
        [*map(re.escape, suffixes), second_level_pattern, r"[^.0-9][^.]*+"]
    )
    domain_pattern = rf"(?:^|\.)([^.]++\.({suffix_pattern}))\z"
    domain = F.nullif(F.regexp_extract(hostname, domain_pattern, 1), F.lit(""))
    return {
        "domain": F.coalesce(domain, hostname),
        "suffix": F.regexp_extract(hostname, domain_pattern, 2),
    }


def _apply_shrinkage(level_df: DataFrame) -> DataFrame:
    """Update ``alpha`` and ``beta`` from the parent's posterior to each group's own posterior.

    A group's prior mean is its parent's mean excluding the group's own labels (leave-one-out). The
    counts vary around these means more than sampling noise and the means' uncertainty explain. This
    overdispersion is the intraclass correlation, 1 / (strength + 1), and is estimated by the method
    of moments.
    """
    level_df = stage(level_df)
    labelled, bad = F.col("labelled"), F.col("bad")
    prior_alpha = F.greatest(F.col("alpha") - bad, F.lit(1e-6))
    prior_count = prior_alpha + F.greatest(
        F.col("beta") - (labelled - bad), F.lit(1e-6)
    )
    prior_mean = prior_alpha / prior_count

    variance = prior_mean * (1 - prior_mean)
    uncertainty = 1 / (prior_count + 1)
    excess_variance = (bad - labelled * prior_mean) ** 2 / labelled - variance * (
        1 + (labelled - 1) * uncertainty
    )
    moment_estimator = F.try_divide(
        F.sum(excess_variance), F.sum(variance * (labelled - 1) * (1 - uncertainty))
    )
    correlation = level_df.where(labelled > 1).agg(moment_estimator).first()[0] or 0.0
    strength = max(1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR)

    # Keep the prior's weight below the effective sample size its mean was estimated from.
    weight = strength * prior_count / (strength + prior_count + 1)
    posterior = {
        "alpha": weight * prior_mean + bad,
        "beta": weight * (1 - prior_mean) + (labelled - bad),
    }
    return level_df.withColumns(posterior)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    precedence = {
        r: (len(r.host + r.path), len(r.host), r.verdict == "block") for r in rules
    }
    for rule in sorted(precedence, key=precedence.get, reverse=True):
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        is_match = host.endswith(f".{rule.host}") & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return matched_rule
