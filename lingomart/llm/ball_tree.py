"""Branch-and-bound maximum inner product search within one shard of integer vectors.

For a query q, the score of any point in a ball with centre c and radius r is at most q.c + r|q|
(Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
"""

import numpy as np

LEAF_SIZE = 128

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# Pads each radius by a margin well above the floating-point error in its upper bound.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A bounding ball for ``points[rows]``, split recursively along a direction of high spread."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        node_points = points[rows].astype(np.float64)
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        dists = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = dists.max() + _BOUND_TOLERANCE * (
            dists.max() + np.linalg.norm(self.centre)
        )
        self.halves = []
        if len(rows) > leaf_size:
            pivot_a = node_points[dists.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            sorted_rows = rows[np.argsort(node_points @ (pivot_b - pivot_a))]
            self.halves = [
                BallTreeNode(points, half, leaf_size)
                for half in np.array_split(sorted_rows, 2)
            ]


class ShardSearch:
    """Top-k search for a block of queries, using a vectorized ball tree traversal.

    ``min_scores`` holds each query's kth best score from other shards. This threshold increases as
    better points are found, and nodes whose upper bound is below it are pruned. Nodes that equal
    the threshold must still be visited because ties are broken by id.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._floors = min_scores.copy()
        self._real_queries = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._real_queries, axis=1)
        self._found = np.zeros((len(queries), k), bool)
        self._scores = np.full((len(queries), k), _LOWEST)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0

    def run(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> list[np.ndarray]:
        """Return the top-k query ids, point ids and scores, excluding self-matches by id."""

        def visit(
            node: BallTreeNode, query_idx: np.ndarray, bounds: np.ndarray
        ) -> None:
            query_idx = query_idx[bounds >= self._floors[query_idx]]
            if not len(query_idx):
                return
            if not node.halves:
                self._score(query_idx, ids[node.rows], points[node.rows])
                return
            left, right = node.halves
            left_bounds = self._bounds(left, query_idx)
            right_bounds = self._bounds(right, query_idx)
            # For each query, visit the child with the higher upper bound first.
            left_first = left_bounds >= right_bounds
            visit(left, query_idx[left_first], left_bounds[left_first])
            visit(right, query_idx, right_bounds)
            visit(left, query_idx[~left_first], left_bounds[~left_first])

        root = BallTreeNode(points, np.arange(len(ids)), leaf_size)
        all_query_idx = np.arange(len(self._queries))
        visit(root, all_query_idx, self._bounds(root, all_query_idx))
        query_ids = np.repeat(self._query_ids, self._found.sum(axis=1))
        return [query_ids, self._ids[self._found], self._scores[self._found]]

    def _bounds(self, node: BallTreeNode, query_idx: np.ndarray) -> np.ndarray:
        bounds = (
            self._real_queries[query_idx] @ node.centre
            + node.radius * self._norms[query_idx]
        )
        return np.maximum(bounds, _LOWEST)

    def _score(
        self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        scores = self._products(query_idx, points)
        self.n_scored += scores.size
        is_candidate = (scores >= self._floors[query_idx, None]) & (
            ids != self._query_ids[query_idx, None]
        )
        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        found = np.hstack([self._found[query_idx], is_candidate[has_candidates]])
        scores = np.hstack([self._scores[query_idx], scores[has_candidates]])
        scores[~found] = _LOWEST
        ids = np.hstack([self._ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k_idx = np.lexsort((ids, ~scores, ~found))[:, : self._k]
        for target, merged in (
            (self._found, found),
            (self._scores, scores),
            (self._ids, ids),
        ):
            target[query_idx] = np.take_along_axis(merged, top_k_idx, axis=1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self._scores[query_idx, -1]
        )

    def _products(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute exact inner products in float64 if all partial sums fit, else in Python ints."""
        float_points = points.astype(np.float64)
        if self._norms[query_idx].max() * np.linalg.norm(float_points) < 2**52:
            return (self._real_queries[query_idx] @ float_points.T).astype(np.int64)
        products = self._queries[query_idx].astype(object) @ points.T.astype(object)
        return products.clip(_LOWEST, _HIGHEST).astype(np.int64)
