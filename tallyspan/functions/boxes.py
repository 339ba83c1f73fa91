"""A NumPy k-d tree with vectorised traversal for batches of query points.

The tree is used at two levels: over a table's cells to route points, and over the points of one
cell within a task. Distance bounds are summed in the same coordinate order as the distances
themselves, so rounding never causes a point to be pruned incorrectly, even on a tie.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyspan.functions.arrays import sq_distances

# Maximum number of pending branches before a batch of queries is split.
MOST_BRANCHES = 2**13


class KDTreeSplits(NamedTuple):
    """The split at each internal node. The root is 1, and node i has children 2i and 2i + 1."""

    axes: np.ndarray
    sets: np.ndarray
    thresholds: np.ndarray

    def leaf_of(self, points: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that each point is routed to."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            is_right = points[rows, self.axes[node]] >= self.thresholds[node]
            node = 2 * node + np.where(
                sets == self.sets[node], is_right, sets > self.sets[node]
            )
        return node - len(self.axes)


def median_splits(
    points: np.ndarray, depth: int, sets: np.ndarray | None = None
) -> tuple[np.ndarray, KDTreeSplits]:
    """Build ``depth`` levels of median splits, each along the axis with the largest spread.

    Requires at least ``2 ** depth`` points. Returns the point indices in leaf order, and the
    splits. If ``sets`` is given, points are sorted by set id first, so each split divides at most
    one set and few leaves contain multiple sets.
    """
    order = np.arange(len(points))
    splits = KDTreeSplits(
        np.zeros(2**depth, np.intp), np.zeros(2**depth, np.int64), np.zeros(2**depth)
    )
    for level in range(depth):
        bounds = leaf_bounds(len(points), level)
        starts, sizes = bounds[:-1], np.diff(bounds)
        node = np.repeat(np.arange(len(sizes)), sizes)
        sorted_points = points[order]
        means = np.add.reduceat(sorted_points, starts) / sizes[:, None]
        axis = np.add.reduceat(np.abs(sorted_points - means[node]), starts).argmax(
            axis=1
        )
        set_keys = [] if sets is None else [sets[order]]
        order = order[np.lexsort((points[order, axis[node]], *set_keys, node))]
        medians = order[leaf_bounds(len(points), level + 1)[1::2]]
        nodes = slice(2**level, 2 ** (level + 1))
        splits.axes[nodes], splits.thresholds[nodes] = axis, points[medians, axis]
        splits.sets[nodes] = 0 if sets is None else sets[medians]
    return order, splits


def leaf_bounds(n_points: int, depth: int) -> np.ndarray:
    """Return each leaf's start offset in ``median_splits`` order, plus the final end offset."""
    return np.arange(2**depth + 1) * n_points >> depth


def leaf_members(
    points: np.ndarray, min_leaf_size: int, sets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of point indices with one row per leaf, and a mask of non-padding entries.

    A leaf that is one point short is padded by repeating its last point.
    """
    depth = max((len(points) // min_leaf_size).bit_length() - 1, 0)
    bounds = leaf_bounds(len(points), depth)
    offsets = bounds[:-1, None] + np.arange(np.diff(bounds).max())
    order, _ = median_splits(points, depth, sets)
    return order[np.minimum(offsets, bounds[1:, None] - 1)], offsets < bounds[1:, None]


class Branches(NamedTuple):
    """Unvisited (query, node) pairs and their scores."""

    query: np.ndarray
    node: np.ndarray
    score: np.ndarray

    def only(self, mask: np.ndarray) -> "Branches":
        indices = np.flatnonzero(mask)
        return Branches(self.query[indices], self.node[indices], self.score[indices])

    def within(self, max_score: Callable[[np.ndarray], np.ndarray]) -> "Branches":
        return self.only(self.score <= max_score(self.query))


class BoundingBoxTree:
    """Bounding boxes and tag ranges for every node, aggregated bottom-up from the leaves."""

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        min_tag: np.ndarray,
        max_tag: np.ndarray,
    ):
        self.n_leaves = len(low)
        self.low, self.least = (self._up_to_root(x, np.minimum) for x in (low, min_tag))
        self.high, self.greatest = (
            self._up_to_root(x, np.maximum) for x in (high, max_tag)
        )

    @staticmethod
    def _up_to_root(leaf_values: np.ndarray, merge: np.ufunc) -> np.ndarray:
        levels = [leaf_values]
        while len(levels[0]) > 1:
            levels.insert(0, merge(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])

    def totals(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the sum of the leaf values under each node."""
        return self._up_to_root(leaf_values, np.add)

    def sq_to_near_side(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from each point to the corresponding node's box."""
        clamped = np.minimum(
            np.maximum(points, self.low.take(nodes, 0)), self.high.take(nodes, 0)
        )
        return sq_distances(points, clamped)

    def sq_to_far_side(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance from each point to the corresponding node's box."""
        low, high = self.low[nodes], self.high[nodes]
        return sq_distances(points, np.where(points - low > high - points, low, high))

    def sq_to_sides(
        self, coords: np.ndarray, node: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return min and max squared distances to a node's box. ``coords`` has one row per axis."""
        if len(coords) != self.low.shape[1]:
            raise ValueError(
                f"points differ in dimension: {len(coords)} and {self.low.shape[1]}"
            )
        below = self.low[node, :, None] - coords
        above = coords - self.high[node, :, None]
        near = np.maximum(below, above)
        far = np.minimum(below, above, out=below)
        np.maximum(near, 0.0, out=near)
        return reduce(np.add, np.square(near, out=near)), reduce(
            np.add, np.square(far, out=far)
        )

    def walk(
        self,
        n_queries: int,
        score: Callable[[np.ndarray, np.ndarray], np.ndarray],
        max_score: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) pairs with ``score`` at most the query's ``max_score``.

        A node's score must be a lower bound on its children's scores, or NaN to prune it. Each
        round follows the lower-scoring child down to a leaf and defers its sibling, so a query's
        first result is a single promising leaf. ``max_score`` may decrease between yields. Queries
        with many deferred branches are split into smaller batches, which bounds memory use even
        when nothing can be pruned.
        """
        queries = np.arange(n_queries)
        roots = np.ones(n_queries, np.int64)
        empty = Branches(queries[:0], roots[:0], np.empty(0))
        lower_levels = [empty] * (self.n_leaves.bit_length() - 1)
        stack = [[Branches(queries, roots, score(queries, roots)), *lower_levels]]
        while stack:
            by_level = [deferred.within(max_score) for deferred in stack.pop()]
            pending = np.concatenate([deferred.query for deferred in by_level])
            if len(pending) > MOST_BRANCHES and pending.min() < pending.max():
                midpoint = (pending.min() + pending.max()) // 2
                stack.append(
                    [deferred.only(deferred.query > midpoint) for deferred in by_level]
                )
                stack.append(
                    [deferred.only(deferred.query <= midpoint) for deferred in by_level]
                )
            elif len(pending):
                frontier, next_round = by_level[0], [empty]
                for deferred in by_level[1:]:
                    query, node = frontier.query, 2 * frontier.node
                    left = score(query, node)
                    right = score(query, node + 1)
                    is_right = (right < left) | np.isnan(left)
                    best = Branches(
                        query, node + is_right, np.where(is_right, right, left)
                    )
                    frontier = Branches(
                        *map(np.concatenate, zip(best.within(max_score), deferred))
                    )
                    sibling = Branches(
                        query, best.node ^ 1, np.where(is_right, left, right)
                    )
                    next_round.append(sibling)
                stack.append(next_round)
                yield frontier.query, frontier.node - self.n_leaves
