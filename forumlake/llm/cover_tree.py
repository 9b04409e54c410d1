"""Exact top-k maximum inner product search between two blocks of vectors, using dual cover trees.

Based on Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). If a query lies within rq
of the centre q, and a candidate within rc of the centre c, their inner product is at most
<q, c> + rq |c| + rc |q| + rq rc. A pair of nodes is pruned when that bound is below the lowest k-th
score among the node's queries. A query's norm doesn't affect its ranking, so queries are normalised
before indexing, and their scores are divided by the norm when compared with a bound.
"""

from __future__ import annotations

import numpy as np

# The covering radius shrinks by this factor at each level of the tree.
RADIUS_SHRINK_FACTOR = 1.3
LEAF_SIZE = 32
# Sibling leaves below this size are batched, as the overhead of a visit exceeds their scoring cost.
FEW_POINTS = 8

_SCORE_BATCH_SIZE = 1 << 19
# Bounds are widened by this fraction of the vector norms, well above any rounding error.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


class CoverTree:
    """A cover tree stored in flat arrays. Node 0 is the root, and a node's children are contiguous.

    A node's ``members`` lie within ``radius`` of its ``centre``, which is itself a member and also
    the centre of the first child. The children's centres are further apart than their radii.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.members = [np.arange(len(points))]
        self.children = []
        centres = [0]
        radii = [_distances(points, 0).max()]
        for node, members in enumerate(self.members):
            first_child = len(self.members)
            if len(members) > LEAF_SIZE and radii[node] > 0:
                centre = np.searchsorted(members, centres[node])
                for child, covered, radius in _greedy_cover(
                    points[members], centre, radii[node] / RADIUS_SHRINK_FACTOR
                ):
                    centres.append(members[child])
                    radii.append(radius)
                    self.members.append(members[covered])
            self.children.append(range(first_child, len(self.members)))
        self.centre = points[centres]
        self.radius = np.array(radii)
        self.length = np.linalg.norm(self.centre, axis=1)
        self.size = np.array([len(members) for members in self.members])
        self.is_leaf = np.array([not children for children in self.children])

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.members[node] for node in nodes])

    def open(self, nodes: np.ndarray) -> np.ndarray:
        """Expand a single internal node into its children, or return leaves unchanged."""
        return nodes if self.is_leaf[nodes[0]] else np.array(self.children[nodes[0]])

    def parts(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Return batches of indices into ``nodes``: one per node, with all small leaves in one."""
        is_small = self.size[nodes] < FEW_POINTS
        return [
            batch
            for batch in (*np.flatnonzero(~is_small)[:, None], np.flatnonzero(is_small))
            if len(batch)
        ]


class DualTreeSearch:
    """Find the top ``k`` candidates per query, stored in ``scores`` and ``rows`` (padded with -1).

    Vectors must be integer-valued. Ties go to the lower row index, and a candidate with the same
    id as the query is excluded. ``scored`` counts the inner products computed in leaves.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        candidates: np.ndarray,
        candidate_ids: np.ndarray,
        k: int,
    ) -> None:
        self.vectors = queries
        self.lengths = np.linalg.norm(queries, axis=1).clip(min=1)
        self.queries = CoverTree(queries / self.lengths[:, None])
        self.candidates = CoverTree(candidates)
        self.query_ids = query_ids
        self.candidate_ids = candidate_ids
        self.k = k
        self.scores = np.full((len(queries), k), _INT64_INFO.min)
        self.rows = np.full((len(queries), k), -1)
        self.to_beat = np.full(len(queries), -np.inf)
        self.scored = 0
        self._visit(np.array([0]), np.array([0]))

    def _visit(self, query_nodes: np.ndarray, candidate_nodes: np.ndarray) -> None:
        """Search sibling query nodes against sibling candidate nodes, highest upper bound first."""
        bounds = self._bounds(query_nodes, candidate_nodes)
        for rows in self.queries.parts(query_nodes):
            batch_bounds = bounds[rows]
            sizes = self.queries.size[query_nodes[rows]]
            query_rows = self.queries.points_of(query_nodes[rows])
            starts = np.cumsum(sizes) - sizes
            max_bounds = batch_bounds.max(axis=0)
            for columns in sorted(
                self.candidates.parts(candidate_nodes),
                key=lambda c: -max_bounds[c].max(),
            ):
                min_kth_scores = np.minimum.reduceat(self.to_beat[query_rows], starts)
                unpruned = batch_bounds[:, columns] >= min_kth_scores[:, None]
                if unpruned.any():
                    self._descend(
                        query_nodes[rows[unpruned.any(1)]],
                        candidate_nodes[columns[unpruned.any(0)]],
                    )

    def _descend(self, query_nodes: np.ndarray, candidate_nodes: np.ndarray) -> None:
        if not (
            self.queries.is_leaf[query_nodes[0]]
            and self.candidates.is_leaf[candidate_nodes[0]]
        ):
            return self._visit(
                self.queries.open(query_nodes), self.candidates.open(candidate_nodes)
            )
        query_rows = self.queries.points_of(query_nodes)
        candidate_rows = self.candidates.points_of(candidate_nodes)
        batch_size = _SCORE_BATCH_SIZE // len(query_rows) + 1
        for start in range(0, len(candidate_rows), batch_size):
            self._score(query_rows, candidate_rows[start : start + batch_size])

    def _bounds(
        self, query_nodes: np.ndarray, candidate_nodes: np.ndarray
    ) -> np.ndarray:
        norm_products = np.outer(
            self.queries.length[query_nodes], self.candidates.length[candidate_nodes]
        )
        max_norm_products = np.outer(
            self.queries.length[query_nodes] + self.queries.radius[query_nodes],
            self.candidates.length[candidate_nodes]
            + self.candidates.radius[candidate_nodes],
        )
        centre_scores = (
            self.queries.centre[query_nodes] @ self.candidates.centre[candidate_nodes].T
        )
        return centre_scores + max_norm_products * (1 + _TOLERANCE) - norm_products

    def _score(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Compute a block of scores and merge them into each query's running top-k."""
        scores = _inner_products(
            self.vectors[query_rows], self.candidates.points[candidate_rows]
        )
        self.scored += scores.size
        scores[
            self.query_ids[query_rows, None] == self.candidate_ids[candidate_rows]
        ] = _INT64_INFO.min
        kth_score = self.scores[query_rows, -1:]
        kth_row = self.rows[query_rows, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (
            candidate_rows < kth_row
        )
        if np.count_nonzero(is_better) > 2 * self.k * len(query_rows):
            is_better &= (
                scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
            )

        query_idx, candidate_idx = np.nonzero(is_better)
        updated = query_rows[is_better.any(axis=1)]
        all_queries = np.concatenate(
            [np.repeat(updated, self.k), query_rows[query_idx]]
        )
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query_idx, candidate_idx]]
        )
        all_rows = np.concatenate(
            [self.rows[updated].ravel(), candidate_rows[candidate_idx]]
        )
        order = np.lexsort((all_rows, ~all_scores, all_queries))
        top_k_idx = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(self.k)
        ]
        self.scores[updated], self.rows[updated] = (
            all_scores[top_k_idx],
            all_rows[top_k_idx],
        )
        filled = updated[self.scores[updated, -1] > -_INT64_INFO.max]
        self.to_beat[filled] = self.scores[filled, -1] / self.lengths[filled]


def _greedy_cover(
    points: np.ndarray, centre: int, radius: float
) -> list[tuple[int, np.ndarray, float]]:
    """Cover all points with balls of at most ``radius``, using farthest-first traversal."""
    nearest = np.full(len(points), centre)
    distance = _distances(points, centre)
    while distance[furthest := distance.argmax()] > radius:
        new_distance = _distances(points, furthest)
        nearest[new_distance < distance] = furthest
        np.minimum(distance, new_distance, out=distance)
    order = np.argsort(nearest, kind="stable")
    centres, starts = np.unique(nearest[order], return_index=True)
    radii = np.maximum.reduceat(distance[order], starts)
    return list(zip(centres, np.split(order, starts[1:]), radii, strict=True))


def _distances(points: np.ndarray, centre: int) -> np.ndarray:
    offsets = points - points[centre]
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python integers if float64 could lose precision."""
    if np.abs(queries).sum(axis=1).max() * np.abs(candidates).max(initial=0) < 2**52:
        return (queries @ candidates.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(candidates).T)
        .clip(-_INT64_INFO.max, _INT64_INFO.max)
        .astype(np.int64)
    )
