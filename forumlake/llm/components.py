"""Connected components of an edge list with integer vertex ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.joins import join_hot_keys
from forumlake.sources.scratch import stage

# Target number of edges contracted per task (about 100 MB of memory).
LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``id`` to ``root``, the smallest id in its component. Roots themselves are omitted.

    ``edges_df`` is a two-column edge list. Each partition is contracted into stars. Until these
    converge, every root is replaced by its own smallest root (pointer jumping), and the edges are
    repartitioned by id and contracted again. This is the alternating algorithm of Kiveris et al.
    (2014), which needs a logarithmic number of iterations. Each task emits at most one edge per
    id, so large components and high-degree vertices are never shuffled to a single partition.
    """
    edges_df = stage(edges_df.toDF("id", "root").where(F.col("id") != F.col("root")))
    num_partitions = edges_df.count() // LINKS_PER_TASK + 1
    partitioned_df = edges_df.repartition(num_partitions)
    while not _has_converged(
        stars_df := stage(
            partitioned_df.mapInArrow(_contract_partition, "id long, root long")
        )
    ):
        min_roots_df = stars_df.groupBy("id").agg(F.min("root")).toDF("root", "above")
        joined_df = join_hot_keys(stars_df, min_roots_df, ["root"], "left")
        partitioned_df = joined_df.select(
            "id", F.coalesce("above", "root").alias("root")
        )
        partitioned_df = partitioned_df.repartition(num_partitions, "id")
    return stars_df


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to stars: one edge from each non-root id to its component's smallest id."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = ids[parent] != ids
    return ids[is_non_root], ids[parent[is_non_root]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        ids, roots = compute_star_edges(*np.hstack(edge_arrays).astype(np.int64))
        yield pa.record_batch({"id": ids, "root": roots})


def _has_converged(stars_df: DataFrame) -> bool:
    """Check that every id has exactly one root and that no root points to another root."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("id", "root")).alias("is_root", "end")
    )
    is_root = F.col("is_root") == 1
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.count_if(~is_root) + F.max("is_root")).alias("roles")
    )
    return not role_counts_df.agg(F.max("roles") > 1).first()[0]
