"""Word shingling, MinHash sketches and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

_SHINGLE_BATCH_SIZE = 2_048
# One multiplier per MinHash function. Each is odd, so it permutes the 32-bit values.
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SKETCH_TOKENS)],
    np.uint32,
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words produces a single shingle, and one with no words produces an empty set.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def minhash(shingles: np.ndarray) -> bytes:
    """Return the MinHash sketch of a shingle set.

    Two sketches agree at each position with probability equal to the sets' Jaccard similarity.
    """
    values = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(SKETCH_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = _PERMUTATIONS * values[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(f"<u{TOKEN_BYTES}").tobytes()


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest for exact matching of shingle sets."""
    return xxhash.xxh3_128_digest(shingles)


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return meets_jaccard_threshold(threshold, overlap, len(left), len(right))


def find_cross_group_edges(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    probes: range,
    first_target: int,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Compare ``probes`` with the sets from ``first_target`` on and return edges that merge groups.

    Sets in the same group are already connected, so the result has fewer edges than there are sets.
    """
    groups = groups.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    probe_mask = np.zeros(len(vocabulary), bool)
    edges = []
    for probe in probes:
        start = max(first_target, probe + 1)
        if (groups[start:] == groups[probe]).all():
            continue
        probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe] + sizes[probe]]
        probe_mask[probe_shingle_ids] = True
        hits = probe_mask.take(shingle_ids[offsets[start] :])
        probe_mask[probe_shingle_ids] = False
        overlaps = np.add.reduceat(
            hits, offsets[start:] - offsets[start], dtype=np.int64
        )
        matches = start + np.flatnonzero(
            meets_jaccard_threshold(threshold, overlaps, sizes[probe], sizes[start:])
        )
        matches = matches[groups[matches] != groups[probe]]
        merged_groups, first_per_group = np.unique(groups[matches], return_index=True)
        edges += [(probe, other) for other in matches[first_per_group]]
        groups[np.isin(groups, merged_groups)] = groups[probe]
    return edges
