"""Exact maximum inner-product search in a ball tree (Ram and Gray, 2012) of sparse vectors.

The inner product of a query with any vector in a ball is at most its inner product with the
centroid plus the query norm times the radius. Sparsity tightens both factors: the norm is taken
only over the terms the query shares with the ball, and the radius is capped by the ball's extent
along those terms.

Centroids are integers, radii are rounded up from exact integers, and each bound is padded by more
than its rounding error. Pruning therefore never discards a result, including ties.
"""

import heapq
from math import isqrt
from typing import NamedTuple

import numpy as np

_POWER_ITERATIONS = 2


class SparseRows(NamedTuple):
    """Non-negative integer vectors in a CSR-like format. Row `r` has `sizes[r]` >= 1 entries."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.sizes) - self.sizes

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.add.reduceat(entry_values, self.starts)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.terms[entry_mask], self.values[entry_mask]
        )


class Ball(NamedTuple):
    """A bounding ball over sorted `terms`. `reach` is each term's max offset above `centroid`."""

    terms: np.ndarray
    centroid: np.ndarray
    reach: np.ndarray
    radius: int

    def bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in the ball."""
        term_idx = np.minimum(
            np.searchsorted(self.terms, queries.terms), len(self.terms) - 1
        )
        shared_mask = (self.terms[term_idx] == queries.terms).astype(float)
        weights = queries.values * shared_mask
        norm = np.sqrt(queries.row_sums(weights**2))
        radius = np.minimum(
            np.sqrt(queries.row_sums((self.reach[term_idx] * shared_mask) ** 2)),
            self.radius,
        )
        bounds = queries.row_sums(weights * self.centroid[term_idx]) + norm * radius
        # All operands are non-negative, so each operation adds at most one rounding error.
        return np.ceil(bounds * (1 + (queries.sizes + 8) * 4 * np.finfo(float).eps))


def _split_along_principal_axis(rows: SparseRows, farthest_idx: int) -> np.ndarray:
    """Return a mask selecting the upper half of the rows along their principal axis.

    The axis is estimated by power iteration, starting from the row farthest from the centroid.
    """
    projections = (np.arange(len(rows.sizes)) == farthest_idx).astype(float)
    for _ in range(_POWER_ITERATIONS):
        weighted_values = (
            np.repeat(projections - projections.mean(), rows.sizes) * rows.values
        )
        projections = rows.row_sums(
            np.bincount(rows.terms, weighted_values)[rows.terms] * rows.values
        )
    return np.argsort(np.argsort(projections, kind="stable")) >= len(projections) // 2


class BallTree:
    """A balanced ball tree over sparse rows, whose values must be below roughly one million."""

    def __init__(self, rows: SparseRows, leaf_rows: int):
        self.balls: list[Ball] = []
        self._children: dict[int, list[int]] = {}
        self._leaves: dict[int, tuple[np.ndarray, ...]] = {}
        self._leaf_rows = leaf_rows
        self._grow(rows, np.arange(len(rows.sizes)), np.arange(rows.terms.max() + 1))

    def _grow(self, rows: SparseRows, row_ids: np.ndarray, terms: np.ndarray) -> int:
        """Build a subtree and return its root node index. `rows.terms` indexes into `terms`."""
        term_mask = np.bincount(rows.terms, minlength=len(terms)) > 0
        terms, rows = terms[term_mask], rows._replace(
            terms=(np.cumsum(term_mask) - 1)[rows.terms]
        )
        centroid = (np.bincount(rows.terms, rows.values) // len(row_ids)).astype(
            np.int64
        )
        centroid_values = centroid[rows.terms]
        sq_distances = centroid @ centroid + rows.row_sums(
            rows.values * (rows.values - 2 * centroid_values)
        )
        # Query weights are non-negative, so only values above the centroid can increase a score.
        max_offsets = np.zeros_like(centroid)
        np.maximum.at(max_offsets, rows.terms, rows.values - centroid_values)

        node = len(self.balls)
        self.balls.append(
            Ball(terms, centroid, max_offsets, isqrt(int(sq_distances.max())) + 1)
        )
        if len(row_ids) <= self._leaf_rows:
            self._leaves[node] = row_ids, rows.starts, terms[rows.terms], rows.values
        else:
            upper_mask = _split_along_principal_axis(rows, sq_distances.argmax())
            splits = (
                (rows.where(mask), row_ids[mask]) for mask in (~upper_mask, upper_mask)
            )
            self._children[node] = [self._grow(*split, terms) for split in splits]
        return node

    def bounds(self, queries: SparseRows) -> np.ndarray:
        """Return a matrix of score upper bounds, with one row per query and one column per ball."""
        return np.column_stack([ball.bounds(queries) for ball in self.balls])

    def search(
        self,
        query: np.ndarray,
        bounds: list[float],
        keys: list[tuple],
        top_k: list[tuple],
        k: int,
    ) -> int:
        """Update the `top_k` min-heap of (score, *key) in place; return the number of rows scored.

        `query` is a dense vector, `bounds` holds its upper bound for each ball, and `keys` holds a
        tie-breaker for each row. The best-first search visits the ball with the highest bound next
        and stops when no ball can match the `k`-th best score. Zero scores are excluded.
        """
        frontier, num_scored = [(-bounds[0], 0)], 0
        threshold = top_k[0][0] if len(top_k) == k else 1
        while frontier and -frontier[0][0] >= threshold:
            _, node = heapq.heappop(frontier)
            if node in self._children:
                for child in self._children[node]:
                    heapq.heappush(frontier, (-bounds[child], child))
                continue
            row_ids, starts, terms, values = self._leaves[node]
            scores = np.add.reduceat(query[terms] * values, starts)
            num_scored += len(scores)
            for i in np.flatnonzero(scores >= threshold):
                push = heapq.heappush if len(top_k) < k else heapq.heappushpop
                push(top_k, (int(scores[i]), *keys[row_ids[i]]))
            threshold = top_k[0][0] if len(top_k) == k else 1
        return num_scored
