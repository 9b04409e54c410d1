"""Weighted source mixing over a hierarchy of domains, languages and sources.

A token budget is allocated top-down in proportion to the weights. A node's tokens can be repeated
at most ``max_epochs`` times. A node's shortfall is redistributed to its siblings, and only their
combined shortfall goes to the siblings of their parent. Each leaf then samples its documents in a
new seeded order per epoch until its quota is met. Everything runs in the JVM, and the hierarchy
is only traversed on the aggregated leaf table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.columns import pack_rows, unpack_rows
from forumlake.operators.joins import join_hot_keys, join_lookup
from forumlake.sources.scratch import stage

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and token budget for a data mixture.

    ``weights`` are relative among siblings and keyed by node path: ``("web",)``, ``("web", "de")``
    or ``("web", "de", "news")``. Unlisted nodes default to weight 1, and weight 0 excludes a node.
    ``domains`` maps each source to its domain, falling back to ``other_domain``. The budget is
    ``tokens`` if set, and otherwise the fraction ``share`` of the total input tokens.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tokens or 0, self.share, self.max_epochs, *self.weights.values())
            < 0
        ):
            raise ValueError("weights, budgets and epochs can't be negative")


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled documents, with one row per document and zero-based ``epoch``.

    Also adds ``domain``, ``n_tokens`` and ``used_tokens``. The two counts are equal except for the
    document that exhausts a leaf's quota, so ``used_tokens`` sums exactly to the quotas.
    ``tokens`` is the token count expression and defaults to the word count. Sampling depends on
    the seed, ids and texts, but not on row order or partitioning.

    A null language or source is a separate node with weight 1. Documents without tokens, such as
    null or empty texts, are never sampled. Rows with the same id and text all count and are
    sampled together; at the cutoff they split the remaining quota, rounded up. Empty input gives
    empty output. If the budget exceeds the total capacity, every leaf contributes its full
    capacity. Input columns named like the four outputs are overwritten; all others are preserved.
    """
    word_count = F.regexp_count(F.col(text), F.lit(r"\S+"))
    source_col = F.col(source).cast("string")
    domain = _map_lookup(mixture.domains, source_col, mixture.other_domain)
    packed_df = pack_rows(
        documents,
        domain=domain,
        lang=F.col(lang).cast("string"),
        source=source_col,
        n_tokens=(word_count if tokens is None else tokens).cast("long"),
        identity=F.xxhash64(doc_id, text),
    )
    sizes_df = stage(packed_df.select(*LEVELS, "n_tokens", "identity")).where(
        F.col("n_tokens") > 0
    )
    leaves_df = sizes_df.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("available"), F.count("*").alias("documents")
    )
    quotas_df = stage(allocate_budget(leaves_df, mixture))
    cutoffs_df = stage(_compute_last_epoch_cutoffs(sizes_df, quotas_df, mixture.seed))

    sample_key = _sampling_key(mixture.seed)
    joined_df = _join_leaves(packed_df, cutoffs_df, sizes_df)
    n_epochs = F.col("last_epoch") + F.when(sample_key <= F.col("cut"), 1).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    is_at_cutoff = (F.col("epoch") == F.col("last_epoch")) & (
        sample_key == F.col("cut")
    )
    sampled_df = joined_df.withColumn("epoch", F.explode(epochs)).withColumn(
        "used_tokens",
        F.when(is_at_cutoff, F.col("tokens_at_cut")).otherwise(F.col("n_tokens")),
    )
    return unpack_rows(sampled_df, "domain", "epoch", "n_tokens", "used_tokens")


def allocate_budget(leaves_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an integer ``quota`` to each leaf, given its ``LEVELS`` and ``available`` tokens."""
    for depth, level in enumerate(LEVELS, start=1):
        level_weights = {
            path: float(w) for path, w in mixture.weights.items() if len(path) == depth
        }
        weight = _map_lookup(level_weights, F.array(*LEVELS[:depth]), 1.0)
        leaves_df = leaves_df.withColumn(f"{level}_weight", weight)
    is_included = F.least(*(f"{level}_weight" for level in LEVELS)) > 0
    capacity = F.when(
        is_included, F.floor(F.col("available") * mixture.max_epochs)
    ).otherwise(0)
    leaves_df = stage(leaves_df.withColumn("capacity", capacity))

    budget = mixture.tokens
    if budget is None:
        budget = int(
            mixture.share * (leaves_df.agg(F.sum("available")).first()[0] or 0)
        )
    quotas_df = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        node_keys = LEVELS[: depth + 1]
        nodes_df = (
            leaves_df.where(F.col("capacity") > 0)
            .groupBy(*node_keys)
            .agg(
                F.sum("capacity").alias("capacity"),
                F.max(f"{level}_weight").alias("weight"),
            )
        )
        if quotas_df is None:
            nodes_df = nodes_df.withColumn("quota", F.lit(budget))
        else:
            nodes_df = join_lookup(
                nodes_df, quotas_df, parent_keys, "inner", nulls_equal=True
            )
        quotas_df = _allocate_child_quotas(nodes_df, parent_keys, level).select(
            *node_keys, "quota"
        )
    allocated_df = join_lookup(
        leaves_df, quotas_df, LEVELS, "left", nulls_equal=True
    ).fillna({"quota": 0})
    return allocated_df.drop(*(f"{level}_weight" for level in LEVELS))


def _allocate_child_quotas(
    nodes_df: DataFrame, parent_keys: tuple[str, ...], level: str
) -> DataFrame:
    """Replace the parent's ``quota`` with each child's share, using water-filling.

    Children are ordered by capacity / weight. A child is exhausted if its weighted share of the
    quota left after all preceding children reaches its capacity. The others split the remainder
    by weight. Rounding the running total instead of each share keeps the sum exact.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    quota = F.col("quota")
    sibling_window = Window.partitionBy(*parent_keys or [F.col("quota")]).orderBy(
        capacity / weight, level
    )
    preceding_frame = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    running_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_over(value: Column, frame) -> Column:
        return F.zeroifnull(F.sum(value).over(frame))

    remaining_weight = sum_over(weight, full_frame) - sum_over(weight, preceding_frame)
    is_exhausted = (
        capacity * remaining_weight
        <= (quota - sum_over(capacity, preceding_frame)) * weight
    )
    nodes_df = nodes_df.withColumn(
        "exhausted", is_exhausted | (quota >= sum_over(capacity, full_frame))
    )

    remaining_quota = quota - sum_over(F.when(F.col("exhausted"), capacity), full_frame)
    active_weight = F.when(~F.col("exhausted"), weight)
    previous_total, running_total = (
        F.round(
            remaining_quota
            * F.try_divide(
                sum_over(active_weight, frame), sum_over(active_weight, full_frame)
            )
        )
        for frame in (preceding_frame, running_frame)
    )
    share = F.when(~F.col("exhausted"), (running_total - previous_total).cast("long"))
    return nodes_df.withColumn("quota", F.least(share, capacity))


def _compute_last_epoch_cutoffs(
    sizes_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's partial ``last_epoch`` and its cutoff key ``cut`` (null if it is empty).

    To avoid sorting a whole leaf, its n documents are split by sampling key into about sqrt(n)
    buckets. Cumulative bucket totals locate the bucket with the cutoff, and only that is sorted.
    """
    leaves_df = quotas_df.where(F.col("quota") > 0).select(
        *LEVELS,
        F.expr("quota div available").alias("last_epoch"),
        (F.col("quota") % F.col("available")).alias("left"),
        F.ceil(F.log2(F.col("documents") + 1) / 2).cast("int").alias("bits"),
    )
    keyed_df = _join_leaves(sizes_df, leaves_df, sizes_df).withColumn(
        "draw", _sampling_key(seed)
    )
    keyed_df = keyed_df.withColumn("bucket", F.expr("shiftright(draw, 64 - bits)"))
    bucket_cutoffs_df = stage(_find_quota_cutoff(keyed_df, "bucket"))

    joined_df = _join_leaves(
        keyed_df.drop("left"), bucket_cutoffs_df.drop("ties"), sizes_df
    )
    key_cutoffs_df = _find_quota_cutoff(
        joined_df.where(F.col("bucket") == F.col("cut")), "draw"
    )
    cutoffs_df = key_cutoffs_df.select(
        *LEVELS, "cut", F.ceil(F.expr("left / ties")).alias("tokens_at_cut")
    )
    return join_lookup(
        leaves_df.drop("left", "bits"), cutoffs_df, LEVELS, "left", nulls_equal=True
    )


def _find_quota_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value (``cut``) at which each leaf's running total reaches ``left``.

    In the result, ``left`` is the quota remaining just before that value.
    """
    totals_df = df.groupBy(*LEVELS, "left", order_col).agg(
        F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("ties")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    )
    remaining_df = totals_df.withColumn(
        "left", F.col("left") - running_total + F.col("n_tokens")
    )
    cutoff_df = remaining_df.where(F.col("left").between(1, F.col("n_tokens")))
    return cutoff_df.select(*LEVELS, F.col(order_col).alias("cut"), "left", "ties")


def _join_leaves(df: DataFrame, leaves_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    row_key = ["identity", F.spark_partition_id()]
    return join_hot_keys(
        df,
        leaves_df,
        LEVELS,
        "inner",
        unique_by=row_key,
        source=sizes_df,
        nulls_equal=True,
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's last epoch."""
    return F.xxhash64(F.lit(seed).cast("long"), "last_epoch", "identity")


def _map_lookup(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    keys = (F.lit(list(k) if isinstance(k, tuple) else k) for k in mapping)
    pairs = zip(keys, map(F.lit, mapping.values()), strict=True)
    return F.coalesce(F.create_map(*chain(*pairs))[key], F.lit(default))
