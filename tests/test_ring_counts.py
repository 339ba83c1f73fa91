"""Tests for range counting within a single task. All points are synthetic."""

import numpy as np
import pytest

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators import ranges
from tallyspan.operators.neighbors import sq_radius
from tallyspan.operators.ranges import RingCounts, count_within_locally


def test_leaf_counts_are_exact_without_per_pair_updates(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 6, (900, 4)).astype(float)
    weights = rng.integers(1, 9, 900)
    sq_radii = np.array([0.0, 1.0, 4.0, 9.0])
    update_sizes = []
    original_add = RingCounts.add

    def spy_add(ring_counts, query, sq_dist, increments):
        update_sizes.append(sq_dist.size)
        original_add(ring_counts, query, sq_dist, increments)

    monkeypatch.setattr(RingCounts, "add", spy_add)
    sq_dist = sq_distances(points[:, None], points)
    expected = np.column_stack([(sq_dist <= bound) @ weights for bound in sq_radii])
    assert np.array_equal(
        count_within_locally(points, points, weights, sq_radii), expected
    )
    assert sum(update_sizes) < np.count_nonzero(sq_dist <= sq_radii[-1])


def test_dense_cluster_needs_few_exact_distance_computations(monkeypatch):
    points = np.random.default_rng(1).normal(100, 1, (3000, 4))
    pair_counts = []

    def spy_sq_distances(a, b):
        pair_counts.append(np.broadcast(a, b).size // a.shape[-1])
        return sq_distances(a, b)

    monkeypatch.setattr(ranges, "sq_distances", spy_sq_distances)
    counts = count_within_locally(
        points, points, np.ones(3000, np.int64), np.array([4.0])
    )
    assert np.array_equal(
        counts[:, 0], (sq_distances(points[:, None], points) <= 4).sum(axis=1)
    )
    assert sum(pair_counts) < 0.05 * counts.sum()


def test_distances_are_estimated_only_near_radius_boundary(monkeypatch):
    points = np.random.default_rng(1).uniform(size=(2**16, 2))
    pair_counts = []
    rough_sq_distances = ranges.rough_sq_distances

    def spy_rough_sq_distances(targets, coords_by_axis):
        pair_counts.append(len(targets) * coords_by_axis.shape[1])
        return rough_sq_distances(targets, coords_by_axis)

    monkeypatch.setattr(ranges, "rough_sq_distances", spy_rough_sq_distances)
    counts = count_within_locally(
        points[:500], points, np.ones(2**16, np.int64), np.array([0.25])
    )
    assert sum(pair_counts) < 0.15 * counts.sum()


@pytest.mark.parametrize(
    ("step", "shift", "stray"),
    [
        (0.1, 0, 1e200),
        (0.1, 1e9, 0),
        (1e-160, 0, 0),
        (1e-30, 0, 1),
        (1e150, 0, 0),
        (3e153, 0, 0),
    ],
)
def test_pairs_on_radius_boundary_are_counted_exactly_at_any_scale(step, shift, stray):
    rng = np.random.default_rng(2)
    points = rng.integers(0, 7, (1200, 4)) * step + shift
    weights = rng.integers(1, 4, 1200)
    points[0], sq_radii = stray, np.array([sq_radius(n * step) for n in (0, 1, 2, 3)])
    with np.errstate(over="ignore", invalid="ignore"):
        sq_dist = sq_distances(points[:, None], points)
        counts = count_within_locally(points, points, weights, sq_radii)
    assert np.array_equal(
        counts.T, [(sq_dist <= bound) @ weights for bound in sq_radii]
    )
