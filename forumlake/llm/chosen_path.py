"""Chosen Path trees: candidate generation for a similarity join over MinHash sketches.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
node's hash selects a sketch position, and its members are partitioned by their MinHash token at
that position. Two sets take the same branch with probability equal to their Jaccard similarity, so
similar sets tend to stay together while dissimilar ones separate. Enough independent trees are
built for a pair at the threshold to share a leaf with the target recall.

A node stays large if its members overlap heavily, e.g. near-duplicates or pages with shared
boilerplate. Its *centre* is the most frequent token at each position. Members close to the centre
have a high average similarity and form a leaf, the *core*. Further splits use only the positions
where a member differs from the centre, so shared boilerplate alone can't keep members together.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from forumlake.llm.vectors import to_list_array
from forumlake.operators.frames import union_all
from forumlake.operators.joins import counted_hot_keys, join_few_matches, join_hot_keys
from forumlake.sources.scratch import stage

# Nodes near the root are large in any corpus, so skip the size check for this many levels.
ROOT_STEPS = 4
# Members of a large node are replicated to this many branches to preserve recall at any depth.
BRANCHES = 6
# Approximate number of members sampled to compute a centre. Affects cost, but never recall.
CENTRE_SAMPLE_SIZE = 32


def assign_leaf_nodes(
    sketches_df: DataFrame,
    threshold: float,
    recall: float,
    max_leaf_size: int,
    seed: int,
) -> DataFrame:
    """Return ``id``, ``node`` and node ``size`` for small nodes and for the cores of large ones.

    ``sketches_df`` is a materialized table of ``id`` and ``sketch``. Nodes that yield no new
    candidate pairs are pruned: singletons, and nodes with only members of their parent's core.
    """
    children_df = _assign_root_nodes(
        sketches_df, trees_for_recall(threshold, recall), seed
    )
    is_small = F.col("size") <= max_leaf_size
    leaf_dfs = []
    while True:
        node_stats_df = children_df.groupBy("node").agg(
            F.count("*").alias("size"), F.every("in_core").alias("covered")
        )
        nodes_df = stage(
            node_stats_df.where((F.col("size") > 1) & ~F.col("covered")).drop("covered")
        )
        hot_keys_fn = partial(counted_hot_keys, nodes_df, ["node"], "size")
        assignments_df = children_df.select("id", "node")
        members_df = stage(
            join_few_matches(
                assignments_df, nodes_df, ["node"], "inner", find_hot=hot_keys_fn
            )
        )
        leaf_dfs.append(members_df.where(is_small))
        if not nodes_df.where(~is_small).count():
            return union_all(leaf_dfs)

        parents_df = members_df.where(~is_small).join(sketches_df, "id")
        with_centres_df = join_hot_keys(
            parents_df,
            stage(_compute_centres(parents_df)),
            ["node"],
            "left",
            find_hot=hot_keys_fn,
        )
        split_df = stage(_split_nodes(with_centres_df, core_radius(threshold, recall)))
        leaf_dfs.append(split_df.where("in_core").select("id", "node", "size"))
        children_df = split_df.select(
            "id", "in_core", F.explode("children").alias("node")
        )


def core_radius(threshold: float, recall: float) -> int:
    """Return the exclusive upper bound on a core member's Hamming distance from the centre.

    Outside the core, a set has enough non-centre tokens that a similar set shares more than
    1/BRANCHES of them, except with probability at most ``(1 - recall) / 10``.
    """
    if not (0.6 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.6 to 1, and the recall between 0 and 1"
        )
    distance_quantile = np.searchsorted(
        _hamming_distance_pmf(threshold).cumsum(), 1 - (1 - recall) / 10
    )
    return int(distance_quantile) * BRANCHES // (BRANCHES - 1) + 1


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees that achieves ``recall`` for pairs at ``threshold``."""
    distances = np.arange(SKETCH_TOKENS + 1)
    same_branch_prob = (1 - distances / core_radius(threshold, recall)).clip(min=0)
    # Worst case: the pair is just outside the core at every level. 2 ** 40 members need 40 levels.
    survival_prob = np.ones_like(same_branch_prob)
    for _ in range(40):
        survival_prob = 1 - (1 - same_branch_prob * survival_prob) ** BRANCHES
    miss_prob = 1 - (1 - distances / SKETCH_TOKENS) ** ROOT_STEPS * survival_prob
    pmf = _hamming_distance_pmf(threshold)
    return next(
        num_trees for num_trees in count(1) if pmf @ miss_prob**num_trees <= 1 - recall
    )


def _hamming_distance_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the sketch Hamming distance for a given Jaccard similarity."""
    distances = np.arange(SKETCH_TOKENS + 1)
    coefficients = np.array(
        [float(comb(SKETCH_TOKENS, distance)) for distance in distances]
    )
    return (
        coefficients
        * (1 - similarity) ** distances
        * similarity ** (SKETCH_TOKENS - distances)
    )


def _assign_root_nodes(sketches_df: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Assign each sketch its ``node`` per tree at depth ``ROOT_STEPS``, independently per row."""
    members_df = sketches_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
    )
    members_df = members_df.withColumn("node", F.xxhash64(F.lit(seed), "tree"))
    for _ in range(ROOT_STEPS):
        position = F.pmod("node", SKETCH_TOKENS).cast("int")
        members_df = members_df.withColumn(
            "node", F.xxhash64("node", _token_at("sketch", position))
        )
    return members_df.select("id", "node", F.lit(False).alias("in_core"))


def _compute_centres(parents_df: DataFrame) -> DataFrame:
    """Compute each node's ``centre``: the per-position mode of a sample of its sketches."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        tokens = _to_token_matrix(sample.sort_by("id")["sketch"])
        mode_indices = (tokens[:, None] == tokens).sum(axis=1).argmax(axis=0)
        centre = tokens[mode_indices, np.arange(SKETCH_TOKENS)].tobytes()
        return pa.table({"node": sample["node"][:1], "centre": [centre]})

    sample_df = parents_df.where(
        F.pmod(F.xxhash64("node", "id"), "size") < CENTRE_SAMPLE_SIZE
    )
    return sample_df.groupBy("node").applyInArrow(
        compute_centre, "node long, centre binary"
    )


def _split_nodes(with_centres_df: DataFrame, radius: int) -> DataFrame:
    """Compute each member's ``in_core`` flag and the ``children`` nodes it is assigned to.

    Each branch uses its own permutation of the positions and splits on the first one where the
    member differs from the centre. Any centre is valid, so a node with an empty sample uses zeros.
    """
    positions = np.tile(np.arange(SKETCH_TOKENS, dtype=np.uint8), (BRANCHES, 1))

    def choose_split_positions(
        nodes: pa.Array, sketches: pa.Array, centres: pa.Array
    ) -> pa.Array:
        diff_mask = _to_token_matrix(sketches) != _to_token_matrix(centres)
        seeds, seed_indices = np.unique(
            nodes.to_numpy().view(np.uint64), return_inverse=True
        )
        position_ranks = np.array(
            [np.random.default_rng(s).permuted(positions, axis=1) for s in seeds]
        )
        split_positions = np.where(
            diff_mask[:, None], position_ranks[seed_indices], SKETCH_TOKENS
        ).argmin(axis=2)
        fields = [
            diff_mask.sum(axis=1),
            to_list_array(split_positions.astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(fields, ["own", "firsts"])

    def hash_child_node(position: Column, branch: Column) -> Column:
        return F.xxhash64("node", branch, position, _token_at("sketch", position))

    centre = F.coalesce("centre", F.lit(bytes(SKETCH_TOKENS * TOKEN_BYTES)))
    split_struct = F.arrow_udf(choose_split_positions, "own long, firsts array<int>")(
        "node", "sketch", centre
    )
    return with_centres_df.select("*", F.inline(F.array(split_struct))).select(
        *("id", "node", "size"),
        (F.col("own") < radius).alias("in_core"),
        F.when(F.col("own") > 0, F.transform("firsts", hash_child_node)).alias(
            "children"
        ),
    )


def _to_token_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    tokens = np.frombuffer(b"".join(sketches.to_pylist()), f"<u{TOKEN_BYTES}")
    return tokens.reshape(-1, SKETCH_TOKENS)


def _token_at(sketch_col: str, position: Column) -> Column:
    return F.substring(sketch_col, position * TOKEN_BYTES + 1, F.lit(TOKEN_BYTES))
