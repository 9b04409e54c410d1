"""Near-duplicate embedding detection by self-join on a product-quantised inverted index (IVF-PQ).

Each distinct vector is assigned to one inverted list and probes every list whose boundary is close
enough, so no matching pair is missed. Within a probed list, lookup tables give the distance to each
PQ code. This differs from the true distance by at most the member's stored quantisation error, so
the filter has no false negatives. Remaining candidates are verified by exact cosine similarity.
Large lists are split into blocks, each of which emits match counts and a spanning set of edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.components import connected_components, compute_star_edges
from forumlake.llm.product_quantiser import SUBSPACE_DIMENSIONS, ProductQuantiser
from forumlake.llm.vectors import to_list_array, to_matrix, is_finite, normalize_rows
from forumlake.operators.frames import create_literal_df
from forumlake.operators.joins import join_hot_keys
from forumlake.sources.scratch import ROW_ID, stage, stage_with_ids, compute_and_stage

_PAIR_BATCH_SIZE = 1 << 20
# Allows for rounding error in distances summed in single precision.
_TABLE_TOLERANCE = 1e-4
_SAMPLE_ROWS_PER_LIST = 8
_MATCH_SCHEMA = f"{ROW_ID} long, id long, partners long, other long"


@dataclass(frozen=True)
class CosineIndex:
    """Index settings. Two vectors match if their cosine similarity is at least ``threshold``.

    The search is exact, so any requested ``recall`` is met; the other settings only affect cost.
    The index is trained on about ``sample_components`` values (32,768 vectors of 64 dimensions),
    which also bounds its size. It has sqrt(n) inverted lists, capped by the sample size. Each task
    holds two blocks of about ``block_components`` values.
    """

    threshold: float = 0.95
    recall: float = 0.995
    sample_components: int = 1 << 21
    block_components: int = 1 << 17
    seed: int = 0


def find_embedding_duplicates(
    embeddings: DataFrame,
    index: CosineIndex = CosineIndex(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` and ``kept`` flag.

    ``n_links`` counts the other rows that match directly. ``component_id`` is the smallest id in
    the connected component, and the row with that id is kept. A vector matches nothing if it is
    null or zero or has a null or non-finite element; shorter vectors are zero-padded. A row with a
    null id matches nothing, has no component and is kept. Duplicate rows match each other and are
    all returned, and rows with the same id share a component. Other columns are ignored, and empty
    input gives an empty result.
    """
    vectors_df = embeddings.select(F.col(vec_id).cast("long"), vector).toDF(
        "id", "vector"
    )
    is_valid = (
        F.col("id").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(seed), "vector").alias(f"half_{seed}") for seed in range(2)
    )
    vectors_df = vectors_df.withColumn(
        "fingerprint", F.when(is_valid, F.struct(*hashes))
    )
    distinct_df = stage_with_ids(
        vectors_df.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("rows"),
            F.first("vector").alias("vector"),
        )
    )
    matches_df = compute_and_stage(
        lambda: _search_neighbours(distinct_df.drop("fingerprint"), index)
    )

    match_counts_df = matches_df.groupBy(ROW_ID).agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.col("rows") - 1 + F.zeroifnull("partners")
    duplicates_df = distinct_df.join(match_counts_df, ROW_ID, "left").where(n_links > 0)
    duplicates_df = stage(
        duplicates_df.select(
            "fingerprint", F.col("id").alias("other"), n_links.alias("n")
        )
    )
    link_counts_df = join_hot_keys(
        vectors_df.drop("vector"), duplicates_df, ["fingerprint"], "left", unique_by=()
    )
    link_counts_df = stage(link_counts_df.drop("fingerprint"))

    edges_df = link_counts_df.select("id", "other").union(
        matches_df.select("id", "other")
    )
    components_df = compute_and_stage(lambda: connected_components(edges_df))
    return join_hot_keys(
        link_counts_df, components_df, ["id"], "left", unique_by=()
    ).select(
        F.col("id").alias(vec_id),
        F.zeroifnull("n").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _search_neighbours(distinct_df: DataFrame, index: CosineIndex) -> DataFrame:
    """Return each matched vector's match count (``partners``) and at most one edge, per block."""
    count, max_dimensions = distinct_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if count < 2:
        return create_literal_df(distinct_df.sparkSession, [], _MATCH_SCHEMA)
    dimensions = max_dimensions + -max_dimensions % SUBSPACE_DIMENSIONS
    sample = _sample_unit_vectors(distinct_df, count, dimensions, index)
    n_lists = max(min(isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    quantiser = ProductQuantiser.fit(sample, n_lists, index.seed)
    quantiser_bc = distinct_df.sparkSession.sparkContext.broadcast(vars(quantiser))

    indexed_df = stage(
        _encode_vectors(
            distinct_df, quantiser_bc, dimensions, _cosine_to_distance(index.threshold)
        )
    )
    queries_df, members_df = _assign_cells(
        indexed_df, max(index.block_components // dimensions, 1)
    )

    def scan_cell(key: tuple, queries: pa.Table, members: pa.Table) -> pa.Table:
        local_quantiser = ProductQuantiser(**quantiser_bc.value)
        return _scan_inverted_list(
            local_quantiser, key[0].as_py(), queries, members, index.threshold
        )

    cell_keys = ("list", "query_block", "member_block")
    return (
        queries_df.groupBy(*cell_keys)
        .cogroup(members_df.groupBy(*cell_keys))
        .applyInArrow(scan_cell, _MATCH_SCHEMA)
    )


def _cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors with cosine similarity ``threshold``."""
    return np.sqrt(2 - 2 * threshold)


def _sample_unit_vectors(
    distinct_df: DataFrame, count: int, dimensions: int, index: CosineIndex
) -> np.ndarray:
    """Sample and sort unit vectors by hash, so the result doesn't depend on partitioning."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(index.seed), "vector"), 11) / 2**53
    )
    fraction = max(index.sample_components // dimensions, 256) / count
    sample = (
        distinct_df.select(uniform_hash.alias("draw"), "vector")
        .where(F.col("draw") < fraction)
        .toArrow()
    )
    return normalize_rows(to_matrix(sample.sort_by("draw")["vector"], dimensions))


def _encode_vectors(
    distinct_df: DataFrame, quantiser_bc: Broadcast, dimensions: int, radius: float
) -> DataFrame:
    def encode_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors, dimensions))
        quantiser = ProductQuantiser(**quantiser_bc.value)
        nearest, codes, errors = quantiser.encode(unit_vectors, probes=1)
        assigned_lists = nearest[:, 0]
        probe_counts, probed_lists = quantiser.probes(
            unit_vectors, assigned_lists, radius
        )
        probes = pa.ListArray.from_arrays(
            np.append(0, probe_counts.cumsum()), probed_lists
        )
        fields = [assigned_lists, probes, to_list_array(codes), errors]
        return pa.StructArray.from_arrays(fields, ["home", "probes", "code", "error"])

    encode_udf = F.arrow_udf(
        encode_batch, "home int, probes array<int>, code array<tinyint>, error double"
    )
    return distinct_df.select("*", F.inline(F.array(encode_udf("vector"))))


def _assign_cells(
    indexed_df: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate queries and members so each pair in a list lands in exactly one cell."""
    probes_df = indexed_df.select(
        ROW_ID, "id", "rows", "vector", "home", F.explode("probes").alias("list")
    )
    # Safe to broadcast: one row per list, and the training sample bounds the number of lists.
    block_counts_df = stage(
        probes_df.groupBy("list").agg(
            F.ceil(F.count("*") / block_rows).alias("query_block"),
            F.ceil(F.count_if(F.expr("home = list")) / block_rows).alias(
                "member_block"
            ),
        )
    ).where(F.col("member_block") > 0)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined_df = df.join(F.broadcast(block_counts_df), "list")
        salted_df = joined_df.withColumn(
            salt_col, F.pmod(F.xxhash64(ROW_ID), F.col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        # Re-alias the columns to avoid ambiguity, as both sides of the cogroup share a source.
        return replicated_df.toDF(*replicated_df.columns)

    members_df = indexed_df.withColumnRenamed("home", "list")
    queries_df = salt_and_replicate(probes_df, "query_block", "member_block")
    return queries_df, salt_and_replicate(members_df, "member_block", "query_block")


def _scan_inverted_list(
    quantiser: ProductQuantiser,
    list_id: int,
    queries: pa.Table,
    members: pa.Table,
    threshold: float,
) -> pa.Table:
    combined = pa.concat_tables(
        side.select([ROW_ID, "id", "rows"]) for side in (queries, members)
    )
    row_ids, ids, weights = (column.to_numpy() for column in combined.columns)
    match_counts = np.zeros(len(combined), np.int64)
    nodes = roots = np.empty(0, np.int64)
    for query_idx, member_idx in _iter_matching_pairs(
        quantiser, list_id, queries, members, threshold
    ):
        member_idx = member_idx + len(queries)
        np.add.at(match_counts, query_idx, weights[member_idx])
        np.add.at(match_counts, member_idx, weights[query_idx])
        nodes, roots = compute_star_edges(
            np.append(nodes, query_idx), np.append(roots, member_idx)
        )
    root_ids = ids.copy()
    root_ids[nodes] = ids[roots]
    matches = pa.table(
        {ROW_ID: row_ids, "id": ids, "partners": match_counts, "other": root_ids}
    )
    return matches.filter(match_counts > 0)


def _iter_matching_pairs(
    quantiser: ProductQuantiser,
    list_id: int,
    queries: pa.Table,
    members: pa.Table,
    threshold: float,
):
    """Yield batches of matching (query, member) indices, deduplicating pairs found in two lists."""
    if not (len(queries) and len(members)):
        return
    n_lists, dimensions = quantiser.centroids.shape
    query_vectors, member_vectors = (
        normalize_rows(to_matrix(s["vector"], dimensions)) for s in (queries, members)
    )
    codes, probes = (members[name].combine_chunks() for name in ("code", "probes"))
    codes = codes.flatten().to_numpy().reshape(len(members), -1)
    # Encode each (member, probed list) pair as a single integer key.
    probe_keys = (
        probes.value_parent_indices().to_numpy() * n_lists + probes.flatten().to_numpy()
    )
    query_row_ids = queries[ROW_ID].to_numpy()
    member_row_ids = members[ROW_ID].to_numpy()
    assigned_lists = queries["home"].to_numpy()
    max_sq_distances = (
        np.square(_cosine_to_distance(threshold) + members["error"].to_numpy())
        + _TABLE_TOLERANCE
    )

    batch_size = _PAIR_BATCH_SIZE // len(members) + 1
    for start in range(0, len(queries), batch_size):
        in_range = (
            quantiser.distances(
                query_vectors[start : start + batch_size], list_id, codes
            )
            <= max_sq_distances[:, None]
        )
        candidate_members = np.flatnonzero(in_range.any(1))
        candidate_queries = np.flatnonzero(in_range.any(0))
        cosines = (
            member_vectors[candidate_members]
            @ query_vectors[start + candidate_queries].T
        )
        member_idx, query_idx = np.nonzero(
            in_range[candidate_members][:, candidate_queries] & (cosines >= threshold)
        )
        member_idx = candidate_members[member_idx]
        query_idx = start + candidate_queries[query_idx]
        has_reverse_pair = np.isin(
            member_idx * n_lists + assigned_lists[query_idx], probe_keys
        )
        is_canonical = ~has_reverse_pair | (
            query_row_ids[query_idx] < member_row_ids[member_idx]
        )
        yield query_idx[is_canonical], member_idx[is_canonical]
