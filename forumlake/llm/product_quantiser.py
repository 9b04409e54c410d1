"""An inverted-file index with product-quantised residuals (Jegou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid. Its residual is
split into subspaces, and each subvector is encoded as one byte: the index of its nearest codeword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 32

_KMEANS_PASSES = 8
_DISTANCE_BATCH_SIZE = 1 << 21
# Allows for floating-point error in distances, including between nearly identical centroids.
_BORDER_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ quantiser.

    ``centroids`` has shape (lists, dimensions), and ``codebooks`` has shape
    (subspaces, codewords, subspace dimensions).
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int) -> ProductQuantiser:
        """Train on unit vectors whose dimension is a multiple of ``SUBSPACE_DIMENSIONS``."""
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        centroids = _kmeans(sample, lists, rng)
        residuals = sample - centroids[_find_nearest_centres(sample, centroids)[:, 0]]
        codebooks = [
            _kmeans(subvectors, CODEWORDS, rng)
            for subvectors in _split_subspaces(residuals)
        ]
        return cls(centroids, np.array(codebooks))

    def probes(
        self, vectors: np.ndarray, assigned_lists: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of lists to probe per vector, and their ids flattened in vector order.

        If two vectors are within ``radius``, one is within ``radius / 2`` of the hyperplane
        bisecting their lists' centroids. Each vector probes its assigned list and every list whose
        hyperplane is that close, so at least one probes the other's list for any set of centroids.
        """
        centroids = self.centroids.astype(np.float64)
        probe_mask = np.empty((len(vectors), len(centroids)), bool)
        for batch in _chunk_slices(len(vectors), len(centroids)):
            distances = _squared_distances(vectors[batch], centroids)
            excess = distances - np.take_along_axis(
                distances, assigned_lists[batch, None], axis=1
            )
            centroid_distances = np.sqrt(
                _squared_distances(centroids[assigned_lists[batch]], centroids).clip(
                    min=0
                )
            )
            # The distance to the hyperplane is excess / (2 * centroid distance).
            probe_mask[batch] = (
                excess <= radius * centroid_distances + _BORDER_TOLERANCE
            )
        list_ids = np.broadcast_to(
            np.arange(len(centroids), dtype=np.int32), probe_mask.shape
        )
        return probe_mask.sum(axis=1), list_ids[probe_mask]

    def encode(
        self, vectors: np.ndarray, probes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest lists (closest first), PQ code and reconstruction error."""
        list_ids = _find_nearest_centres(vectors, self.centroids, probes)
        subvectors = _split_subspaces(vectors - self.centroids[list_ids[:, 0]])
        codes = np.hstack([*map(_find_nearest_centres, subvectors, self.codebooks)])
        decoded = np.take_along_axis(self.codebooks, codes.T[:, :, None], axis=1)
        return (
            list_ids,
            codes.astype(np.int8),
            np.sqrt(np.square(subvectors - decoded).sum(axis=(0, 2))),
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances between a list's codes (rows) and unquantised queries (columns).

        Uses asymmetric distance computation: query-to-codeword distances are computed once, so
        each code costs one table lookup and one addition per subspace.
        """
        subspaces = _split_subspaces(
            (queries - self.centroids[list_id]).astype(np.float32)
        )
        total = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subcodes in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            total += _squared_distances(codebook, subvectors).take(subcodes, axis=0)
        return total


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def _chunk_slices(n_rows: int, n_columns: int) -> list[slice]:
    step = _DISTANCE_BATCH_SIZE // n_columns + 1
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centres, nearest first."""
    nearest = np.empty((len(points), count), np.int32)
    for batch in _chunk_slices(len(points), len(centres)):
        distances = _squared_distances(points[batch], centres)
        for rank in range(count):
            nearest[batch, rank] = best = distances.argmin(axis=1)
            distances[np.arange(len(best)), best] = np.inf
    return nearest


def _kmeans(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with random initialisation. Empty clusters keep their last centre."""
    centres = points[rng.permutation(len(points))[:count]]
    for _ in range(_KMEANS_PASSES):
        labels = _find_nearest_centres(points, centres)[:, 0]
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.array(
            [np.bincount(labels, column, len(centres)) for column in points.T]
        ).T
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
            np.float32
        )
    return centres
