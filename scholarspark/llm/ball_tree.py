"""Executor-side top-k search: branch and bound over the ball tree of a single shard.

For any vector within radius r of a centre c, the inner product with q is at most dot(q, c) + r|q| (Ram and Gray,
"Maximum Inner-Product Search using Cone Trees", KDD 2012).
"""

import heapq
from functools import cached_property
from itertools import count
from typing import Self

import numpy as np

LEAF_ROWS = 128
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are widened by this fraction of the inner products' magnitude, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-9
_FLOAT64_EXACT_LIMIT = 2.0**52


class BallTreeNode:
    """A node covering a subset of a shard's ``rows``. Its children are built lazily during search."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self._points, self.rows = points, rows
        node_points = points[rows]
        self._centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self._centre, axis=1)
        self._rim = rows[distances.argmax()]
        self._radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(self._centre)
        )

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.floor(queries @ self._centre + self._radius * norms)

    @cached_property
    def halves(self) -> list[Self]:
        """Split at the median along the axis between two distant points, so duplicates cannot unbalance the tree."""
        displacements = self._points[self.rows] - self._points[self._rim]
        axis = displacements[np.linalg.norm(displacements, axis=1).argmax()]
        sorted_rows = self.rows[np.argsort(displacements @ axis, kind="stable")]
        return [
            type(self)(self._points, rows) for rows in np.array_split(sorted_rows, 2)
        ]


class ShardSearch:
    """Finds the top ``k`` rows of a shard for each integer query vector in a batch.

    The shard's ``vectors`` are sorted by ``ids``, so ties are broken by row order. For each query, ``thresholds``
    holds the score and id of its kth result from other shards, or ``LOWEST`` and ``HIGHEST`` if there is none.
    Rows below the threshold are excluded, and the threshold rises as results are found. ``self_match_rows`` holds
    each query's own row index, or -1. ``products`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        queries: np.ndarray,
        self_match_rows: np.ndarray,
        thresholds: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._queries = queries
        self._own_rows = self_match_rows
        self._k = k
        self._points = vectors.astype(np.float64)
        self._directions = queries.astype(np.float64)
        self._lengths, self._norms = np.linalg.norm(
            self._points, axis=1
        ), np.linalg.norm(self._directions, axis=1)
        self._bar_score, self._bar_id = (np.array(values) for values in thresholds)
        self._best_rows = np.full((len(queries), k), -1)
        self._best_scores = np.full((len(queries), k), LOWEST)
        self.products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Visit nodes in descending order of upper bound, pruning per query. Return (query, row, score) arrays."""
        heap, counter = [], count()

        def push_node(node: BallTreeNode, query_indices: np.ndarray) -> None:
            bounds = node.upper_bounds(
                self._directions[query_indices], self._norms[query_indices]
            )
            heapq.heappush(
                heap,
                (
                    -bounds.max(),
                    next(counter),
                    node,
                    query_indices,
                    np.maximum(bounds, LOWEST),
                ),
            )

        push_node(
            BallTreeNode(self._points, np.arange(len(self._ids))),
            np.arange(len(self._queries)),
        )
        while heap:
            *_, node, query_indices, bounds = heapq.heappop(heap)
            wins_tie = self._ids[node.rows.min()] <= self._bar_id[query_indices]
            query_indices = query_indices[
                (bounds > self._bar_score[query_indices])
                | ((bounds == self._bar_score[query_indices]) & wins_tie)
            ]
            if len(query_indices) and len(node.rows) <= LEAF_ROWS:
                self._scan(np.sort(node.rows), query_indices)
            elif len(query_indices):
                for child in node.halves:
                    push_node(child, query_indices)
        has_result = self._best_rows >= 0
        return (
            np.nonzero(has_result)[0],
            self._best_rows[has_result],
            self._best_scores[has_result],
        )

    def _scan(self, rows: np.ndarray, query_indices: np.ndarray) -> None:
        scores = self._scores(rows, query_indices)
        query_pos, row_pos = np.nonzero(scores >= self._bar_score[query_indices, None])
        query = query_indices[query_pos]
        row = rows[row_pos]
        score = scores[query_pos, row_pos]
        is_candidate = (score > self._bar_score[query]) | (
            self._ids[row] <= self._bar_id[query]
        )
        is_candidate &= row != self._own_rows[query]
        if is_candidate.any():
            self._admit(query[is_candidate], row[is_candidate], score[is_candidate])

    def _admit(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Merge candidates into the current top-k and raise the threshold for queries that have ``k`` results."""
        updated_queries = np.unique(query)
        query_pos, slot = np.nonzero(self._best_rows[updated_queries] >= 0)
        query = np.append(query, updated_queries[query_pos])
        row = np.append(row, self._best_rows[updated_queries[query_pos], slot])
        score = np.append(score, self._best_scores[updated_queries[query_pos], slot])
        order = np.lexsort([row, ~score, query])
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_k = order[rank < self._k]
        rank = rank[rank < self._k]
        self._best_rows[query[top_k], rank], self._best_scores[query[top_k], rank] = (
            row[top_k],
            score[top_k],
        )
        kth = top_k[rank == self._k - 1]
        self._bar_score[query[kth]], self._bar_id[query[kth]] = (
            score[kth],
            self._ids[row[kth]],
        )

    def _scores(self, rows: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using float64 if it can represent every partial sum, else Python integers."""
        self.products += len(rows) * len(query_indices)
        if (
            self._norms[query_indices].max() * self._lengths[rows].max()
            < _FLOAT64_EXACT_LIMIT
        ):
            return (self._directions[query_indices] @ self._points[rows].T).astype(
                np.int64
            )
        exact_scores = (
            self._queries[query_indices].astype(object)
            @ self._vectors[rows].astype(object).T
        )
        return exact_scores.clip(LOWEST, HIGHEST).astype(np.int64)
