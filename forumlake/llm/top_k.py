"""Exact top-k search by integer inner product, for any number of queries and candidates.

Neither side is broadcast. Both are hash-partitioned into blocks of bounded size, each pair of query
and candidate blocks runs one dual cover-tree search, and the partial results are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.cover_tree import DualTreeSearch
from forumlake.llm.vectors import to_matrix, is_finite
from forumlake.sources.scratch import ROW_ID, stage_with_ids

# Vector components per block on either side: 16,384 vectors of 64 dimensions, 8 MB as doubles.
BLOCK_COMPONENTS = 1 << 20

_HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is quantised to floor(``scale`` * x), so scores are integers that don't depend
    on summation order. Components and scores saturate at 64 bits. Ranks start at 1, and ties go to
    the smaller id. A candidate with the query's own id is excluded; if fewer than ``k`` candidates
    remain, all are returned.

    Rows are dropped if the id or the vector is null, or a component is null or not finite. Shorter
    vectors are zero-padded. Neither queries nor candidates are deduplicated. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    staged_dfs = [
        _stage_valid_vectors(df, vec_id, vector) for df in (queries, candidates)
    ]
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in staged_dfs
    ]
    dimensions = max(width or 1 for _, width in shapes)
    num_query_blocks, num_candidate_blocks = (
        n * dimensions // BLOCK_COMPONENTS + 1 for n, _ in shapes
    )

    def quantise(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        limit = 2.0**63 / scale
        values = to_matrix(block["vector"], dimensions).clip(-limit, limit)
        return np.floor(values * scale), block["id"].to_numpy()

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        hits = [np.empty(0, np.int64)] * 4
        if len(query_block) and len(candidate_block):
            result = DualTreeSearch(
                *quantise(query_block), *quantise(candidate_block.sort_by("id")), k
            )
            query_idx, hit_idx = np.nonzero(result.rows >= 0)
            hits = [
                query_block[ROW_ID].to_numpy()[query_idx],
                result.query_ids[query_idx],
                result.candidate_ids[result.rows[query_idx, hit_idx]],
                result.scores[query_idx, hit_idx],
            ]
        return pa.table(hits, ["query_row", "query_id", "vec_id", "score"])

    query_df = staged_dfs[0].select(
        "*", _assign_block(num_query_blocks), _explode_all_blocks(num_candidate_blocks)
    )
    candidate_df = staged_dfs[1].select(
        "*", _assign_block(num_candidate_blocks), _explode_all_blocks(num_query_blocks)
    )
    block_pairs = query_df.groupBy("own", "other").cogroup(
        candidate_df.groupBy("other", "own")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = block_pairs.applyInArrow(search_block_pair, _HIT_SCHEMA).withColumn(
        "rank", rank
    )
    return ranked_df.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _stage_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors_df = rows.select(F.col(vec_id).cast("long"), vector).toDF("id", "vector")
    return stage_with_ids(
        vectors_df.where(F.col("id").isNotNull() & is_finite("vector"))
    )


def _assign_block(num_blocks: int) -> Column:
    """Assign a block by hashing the row id, so duplicate or clustered vectors don't cause skew."""
    return F.pmod(F.hash(ROW_ID), num_blocks).alias("own")


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("other")
