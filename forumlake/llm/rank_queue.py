"""Byte-pair encoding (BPE) merges for a single pre-token, in near-linear time in its length."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush


class RankQueue:
    """A priority queue of positions; ``pop`` returns the leftmost one with the lowest merge rank.

    Each rank has a bucket of positions, indexed by a three-level bitmap. A bit in ``leaves`` marks
    a non-empty bucket, a bit in ``branches`` a non-zero 64-bit leaf word, and a bit in ``root`` a
    non-zero branch word. Finding the lowest rank therefore takes three find-first-set operations.
    """

    __slots__ = ("root", "branches", "leaves", "buckets")

    def __init__(self, n_ranks: int) -> None:
        self.root = 0
        self.branches = [0] * ((n_ranks >> 12) + 1)
        self.leaves = [0] * ((n_ranks >> 6) + 1)
        self.buckets: list[list[int]] = [[] for _ in range(n_ranks)]

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if not bucket:
            self.leaves[rank >> 6] |= 1 << (rank & 63)
            self.branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.root |= 1 << (rank >> 12)
        heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        # x & -x isolates the lowest set bit of x, and x & (x - 1) clears it.
        root = self.root
        branch_index = (root & -root).bit_length() - 1
        branch = self.branches[branch_index]
        leaf_index = (branch_index << 6) + (branch & -branch).bit_length() - 1
        leaf = self.leaves[leaf_index]
        rank = (leaf_index << 6) + (leaf & -leaf).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.leaves[leaf_index] = leaf = leaf & (leaf - 1)
            if not leaf:
                self.branches[branch_index] = branch = branch & (branch - 1)
                if not branch:
                    self.root = root & (root - 1)
        return rank, position


def merge_bytes(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Repeatedly merge the lowest-ranked, leftmost pair and return the resulting token ranks.

    Tokens are stored as a doubly linked list of start offsets. Stale queue entries are deleted
    lazily: ``pair_rank`` holds the current rank of each token paired with its successor, and
    entries that don't match it are skipped. ``queue`` must be empty, and is empty on return.
    """
    size = len(piece)
    get_rank = ranks.get
    push = queue.push
    pop = queue.pop
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_rank = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_rank):
        if rank is not None:
            push(rank, start)

    while queue.root:
        rank, start = pop()
        if pair_rank[start] != rank:
            continue
        right = next_start[start]
        previous = prev_start[start]
        next_start[start] = end = next_start[right]
        prev_start[end] = start
        pair_rank[right] = None
        pair_rank[start] = rank = (
            get_rank(piece[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if previous >= 0:
            pair_rank[previous] = rank = get_rank(piece[previous:end])
            if rank is not None:
                push(rank, previous)

    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tokens
