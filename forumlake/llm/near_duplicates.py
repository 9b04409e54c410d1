"""Near-duplicate detection using a Chosen Path set similarity join on word shingles.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Chosen Path trees over MinHash sketches assign potentially similar sets to the same leaves.
3. A set that shares leaves with many others has a high average similarity. The most central set
   of a leaf is its *hub*, and leaves with the same hub are compared together, once across trees.
4. Each set is compared with its most central hub, its *anchor*. This resolves a cluster of
   near-duplicates with one comparison per member, regardless of cluster size.
5. For hubs with many unresolved sets, sets with too many unique shingles to match are pruned.
6. Within each hub, all pairs that are not yet connected are compared in tiles of bounded size.
   A tile emits only edges that connect two different groups.

Every edge is verified on the full shingle sets, and no leaf is capped or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.chosen_path import assign_leaf_nodes
from forumlake.llm.columns import INPUT_ROW, pack_rows, text_udf, unpack_rows
from forumlake.llm.components import connected_components
from forumlake.llm.shingles import (
    are_similar,
    fingerprint,
    find_cross_group_edges,
    minhash,
    meets_jaccard_threshold,
    shingle_set,
)
from forumlake.operators.frames import union_all
from forumlake.operators.joins import (
    counted_hot_keys,
    join_few_matches,
    join_hot_keys,
    filter_by_bloom,
)
from forumlake.sources.scratch import ROW_ID, stage, stage_with_ids, compute_and_stage

_SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("set", pa.binary()), ("sketch", pa.binary())]
)
# Fixed overhead added to each member's shingle count, to bound the number of members per block.
_MEMBER_WEIGHT = 1_024
# Above this many unresolved blocks, counting a hub's shingles shuffles less data than tiling it.
_HOT_HUB_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with much higher probability. ``small_node`` is the size at which a node stops splitting, and a
    tile compares two blocks of about ``block_shingles``; these two only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    small_node: int = 256
    block_shingles: int = 250_000
    seed: int = 0

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Neither do rows with a null id, which have no
    component and are kept. Rows with the same id are treated as one document: they share edges and
    all appear in the result. Texts are never truncated, and the threshold is inclusive. Other
    columns are ignored, and empty input gives empty output.
    """
    texts_df = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    texts_df = texts_df.toDF("id", "text")
    sketches_df = stage(
        texts_df.select(
            "id", F.inline(F.array(_compute_sketch(similarity.shingle_words)))
        )
    )
    components_df = compute_and_stage(
        lambda: connected_components(
            _find_similarity_edges(texts_df, sketches_df, similarity)
        )
    )
    sizes_df = sketches_df.select("id", "n_shingles")
    joined_df = join_hot_keys(sizes_df, components_df, ["id"], "left", unique_by=())
    return joined_df.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first.
    """
    labeled_df = find_near_duplicates(documents, similarity, doc_id, text).toDF(
        "id", "size", "root", "kept"
    )
    id_counts_df = labeled_df.dropna(subset="id").groupBy("id", "kept").count()
    duplicates_df = stage(
        id_counts_df.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )

    packed_df = pack_rows(documents, id=F.col(doc_id).cast("long"))
    skew_options = {"unique_by": (), "source": packed_df}
    deduped_df = join_few_matches(
        packed_df, duplicates_df.select("id"), ["id"], "anti", **skew_options
    )
    repeated_ids_df = duplicates_df.where("kept").select("id")
    if repeated_ids_df.count():
        repeated_rows_df = filter_by_bloom(packed_df, "id", repeated_ids_df)
        repeated_rows_df = join_hot_keys(
            repeated_rows_df, repeated_ids_df, ["id"], "semi", **skew_options
        )
        first_row = F.min_by(INPUT_ROW, F.struct(F.col(INPUT_ROW)[text])).alias(
            INPUT_ROW
        )
        deduped_df = deduped_df.unionByName(
            repeated_rows_df.groupBy("id").agg(first_row)
        )
    return unpack_rows(deduped_df)


def _compute_sketch(width: int) -> Column:
    def sketch_text(text: bytes | None) -> tuple[int, bytes, bytes]:
        shingles = shingle_set(text, width)
        return len(shingles), fingerprint(shingles), minhash(shingles)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array([sketch_text(text.as_py()) for text in texts], _SKETCH_TYPE)

    return text_udf(sketch_batch, _SKETCH_TYPE)("text")


def _find_similarity_edges(
    texts_df: DataFrame, sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return sparse edges (``id``, ``other``) that connect similar documents, not every pair."""
    eligible_df = sketches_df.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    distinct_sets_df = stage(
        eligible_df.groupBy("set", "sketch").agg(
            F.min("id").alias("id"), F.count("*").alias("rows")
        )
    )
    representatives_df = distinct_sets_df.where(F.col("rows") > 1).select(
        "set", F.col("id").alias("other")
    )
    find_hot_sets = partial(counted_hot_keys, distinct_sets_df, ["set"], "rows")
    exact_matches_df = join_hot_keys(
        eligible_df, representatives_df, ["set"], "inner", find_hot=find_hot_sets
    )

    distinct_sketches_df = distinct_sets_df.select("id", "sketch")
    members_df = assign_leaf_nodes(
        distinct_sketches_df,
        similarity.threshold,
        similarity.recall,
        similarity.small_node,
        similarity.seed,
    )
    hubs_df = stage(_assign_hubs(members_df))
    candidate_texts_df = join_few_matches(
        texts_df, hubs_df, ["id"], "inner", unique_by=(), source=sketches_df
    )
    candidates = stage_with_ids(candidate_texts_df.distinct())
    grouped = stage(_compare_with_anchors(candidates, similarity))
    anchor_edges_df = grouped.select("id", F.col("group").alias("other"))
    tile_edges_df = _compare_tiles(grouped, candidates, similarity)
    return union_all(
        [exact_matches_df.select("id", "other"), anchor_edges_df, tile_edges_df]
    )


def _assign_hubs(members_df: DataFrame) -> DataFrame:
    """Return the ``hubs`` of each ``id``'s leaves, and the most central one as its ``anchor``."""
    centrality = F.sum(F.col("size") - 1).over(Window.partitionBy("id"))
    ranked_df = members_df.select(
        "node", F.struct((-centrality).alias("rank"), "id").alias("member")
    )
    node_hubs_df = stage(
        ranked_df.groupBy("node").agg(
            F.min("member").alias("hub"), F.count("*").alias("size")
        )
    )
    find_hot_nodes = partial(counted_hot_keys, node_hubs_df, ["node"], "size")
    return (
        join_hot_keys(
            members_df.select("id", "node"),
            node_hubs_df,
            ["node"],
            "inner",
            find_hot=find_hot_nodes,
        )
        .groupBy("id")
        .agg(F.collect_set("hub.id").alias("hubs"), F.min("hub")["id"].alias("anchor"))
    )


def _compare_with_anchors(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace each text with its ``weight`` and ``group``: its anchor if similar, else its id."""
    width = similarity.shingle_words
    threshold = similarity.exact_threshold
    result_type = pa.struct([("weight", pa.int64()), ("similar", pa.bool_())])

    def compare_batch(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        cached_shingle_set = lru_cache(maxsize=64)(shingle_set)
        results = []
        for text, anchor in zip(texts, anchors, strict=True):
            shingles = shingle_set(text.as_py(), width)
            is_similar = are_similar(
                shingles, cached_shingle_set(anchor.as_py(), width), threshold
            )
            results.append(
                (len(shingles) + _MEMBER_WEIGHT, len(shingles) > 0 and is_similar)
            )
        return pa.array(results, result_type)

    anchors_df = candidates.where(F.array_contains("hubs", F.col("id"))).select(
        "id", "text"
    )
    pairs_df = join_hot_keys(
        candidates, anchors_df.toDF("anchor", "anchor_text"), ["anchor"], "left"
    )
    anchor_text = F.when(F.col("anchor") != F.col("id"), F.col("anchor_text"))
    comparison = text_udf(compare_batch, result_type)("text", anchor_text)
    group = F.when(F.col("similar"), F.col("anchor")).otherwise(F.col("id"))
    compared_df = pairs_df.select(
        ROW_ID, "id", "hubs", "anchor", F.inline(F.array(comparison))
    )
    return compared_df.select(ROW_ID, "id", "hubs", "weight", group.alias("group"))


def _compare_tiles(
    grouped: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    width = similarity.shingle_words
    threshold = similarity.exact_threshold

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
        sets = [shingle_set(text.as_py(), width) for text in tile["text"]]
        non_empty = [index for index, shingles in enumerate(sets) if len(shingles)]
        ids, groups, blocks = (
            tile[name].to_numpy()[non_empty] for name in ("id", "group", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        probes = range(np.sum(blocks == low))
        first_target = np.sum(blocks < high)
        edges = find_cross_group_edges(
            [sets[i] for i in non_empty], groups, probes, first_target, threshold
        )
        id_pairs = ids[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"id": id_pairs[:, 0], "other": id_pairs[:, 1]})

    assignments_df = _seats(grouped, candidates, similarity).join(
        candidates.select(ROW_ID, "text"), ROW_ID
    )
    partner_block = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    tiles_df = assignments_df.withColumn("partner", partner_block).select(
        *("hub", "block", "id", "group", "text"),
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    return tiles_df.groupBy("hub", "low", "high").applyInArrow(
        compare_tile, "id long, other long"
    )


def _seats(
    grouped: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member of each unresolved ``hub`` to a ``block``.

    ``partners`` is the number of blocks that this block is compared with. The group with the
    largest weight is the core, and its blocks are numbered last. Core blocks are compared only
    with non-core blocks, while non-core blocks are compared with every block.
    """
    members_df = grouped.withColumn("hub", F.explode("hubs")).drop("hubs")
    unresolved_df = _find_unresolved_hubs(members_df, similarity.block_shingles)
    hot_hubs_df = unresolved_df.where(F.col("rest_blocks") > _HOT_HUB_BLOCKS)
    if hot_hubs_df.count():
        members_df = stage(
            _prune_unmatchable_sets(members_df, hot_hubs_df, candidates, similarity)
        )
        unresolved_df = _find_unresolved_hubs(members_df, similarity.block_shingles)

    in_core = F.col("group") == F.col("core")
    id_hash = F.xxhash64("id")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    block = F.when(in_core, rest_blocks + F.pmod(id_hash, core_blocks))
    return join_hot_keys(members_df, unresolved_df, ["hub"], "inner").select(
        *(ROW_ID, "id", "group", "hub"),
        block.otherwise(F.pmod(id_hash, rest_blocks)).alias("block"),
        F.when(in_core, rest_blocks)
        .otherwise(rest_blocks + core_blocks)
        .alias("partners"),
    )


def _find_unresolved_hubs(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Return each multi-group ``hub`` with its ``core`` group and core/non-core block counts."""
    group_weights_df = members_df.groupBy("hub", "group").agg(
        F.sum("weight").alias("weight")
    )
    rest_weight = F.sum("weight") - F.max("weight")
    block_counts_df = group_weights_df.groupBy("hub").agg(
        F.max(F.struct("weight", "group"))["group"].alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("core_blocks"),
        F.ceil(rest_weight / block_weight).alias("rest_blocks"),
    )
    return stage(block_counts_df.where(F.col("rest_blocks") > 0))


def _prune_unmatchable_sets(
    members_df: DataFrame,
    hot_hubs_df: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Remove sets from the hot hubs that cannot be similar to any other set in those hubs.

    A set's similarity is bounded above by the fraction of its shingles that occur in other sets.
    Pages that only share boilerplate therefore cost one shingle count and no pairwise comparisons.
    """
    width = similarity.shingle_words
    hash_list_type = pa.list_(pa.int64())

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width).view(np.int64) for text in texts],
            hash_list_type,
        )

    hot_flags_df = hot_hubs_df.select("hub", F.lit(True).alias("crowded"))
    flagged_df = stage(join_hot_keys(members_df, hot_flags_df, ["hub"], "left"))
    hot_candidates_df = candidates.join(flagged_df.where("crowded"), ROW_ID, "semi")
    shingle = F.explode(text_udf(shingle_batch, hash_list_type)("text")).alias(
        "shingle"
    )
    shingles_df = hot_candidates_df.select(ROW_ID, shingle)
    frequencies_df = shingles_df.groupBy("shingle").agg(
        F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("sets")
    )
    unique_counts_df = (
        frequencies_df.where(F.col("sets") == 1)
        .groupBy(ROW_ID)
        .agg(F.count("*").alias("own"))
    )

    size = F.col("weight") - _MEMBER_WEIGHT
    max_overlap = size - F.zeroifnull("own")
    can_match = F.col("crowded").isNull() | meets_jaccard_threshold(
        similarity.exact_threshold, max_overlap, size, max_overlap
    )
    return (
        flagged_df.join(unique_counts_df, ROW_ID, "left")
        .where(can_match)
        .select(members_df.columns)
    )
