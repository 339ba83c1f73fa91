"""Brute-force checks of range counts, outlier factors and dense clusters on synthetic points."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators import ranges
from tallyspan.operators.cells import map_in_cells
from tallyspan.operators.neighbors import sq_radius
from tallyspan.operators.outliers import local_outlier_factors
from tests.test_neighbors import to_points_table, make_clustered_points


def compute_expected_counts(points, targets, radii, weights=1) -> list[list[int]]:
    dist = np.sqrt(sq_distances(points[:, None], targets))
    return np.column_stack(
        [((dist <= radius) * weights).sum(axis=1) for radius in radii]
    ).tolist()


def compute_actual_counts(spark, points, targets, radii) -> list[list[int]]:
    queries_df = spark.createDataFrame(to_points_table(points)).repartition(3)
    targets_df = spark.createDataFrame(to_points_table(targets)).withColumn(
        "id", F.lit(7)
    )
    actual = (
        ranges.count_within(queries_df, targets_df, radii)
        .orderBy("id", "radius")
        .toArrow()
    )
    assert actual["radius"].to_pylist() == radii * len(points)
    return actual["n_within"].to_numpy().reshape(len(points), -1).tolist()


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 200),
    st.sampled_from([1, 2, 5, 12]),
    st.sets(
        st.sampled_from([0.0, 0.1, 0.2, 0.3, 0.5, math.sqrt(0.02), 9.0]), min_size=1
    ),
)
def test_local_range_counts_match_brute_force(seed, n_targets, dimension, radii):
    rng = np.random.default_rng(seed)
    radii = sorted(radii)
    matrix = rng.integers(0, rng.integers(1, 12), (n_targets + 40, dimension)) * 0.1
    points = matrix[:40]
    targets = matrix[40:]
    weights = rng.integers(1, 2**40, n_targets)
    actual = ranges.count_within_locally(
        points, targets, weights, np.array([*map(sq_radius, radii)])
    )
    assert actual.tolist() == compute_expected_counts(points, targets, radii, weights)


def test_local_range_counts_skip_most_distance_computations(monkeypatch):
    pair_counts = []

    def sq_distances_spy(a, b):
        pair_counts.append(np.broadcast(a, b).size // a.shape[-1])
        return sq_distances(a, b)

    monkeypatch.setattr(ranges, "sq_distances", sq_distances_spy)
    matrix = np.random.default_rng(1).uniform(size=(2**16, 2))
    counts = ranges.count_within_locally(
        matrix[:500], matrix, np.ones(2**16, np.int64), np.array([0.25])
    )
    assert sum(pair_counts) < 0.15 * counts.sum()


@pytest.mark.parametrize(("dimension", "block"), [(2, 40), (12, 40), (3, 65_536)])
def test_range_counts_with_ties_duplicates_and_outliers(
    spark, blocks_of, dimension, block
):
    matrix = np.round(make_clustered_points(2, 1500, dimension, 0.1), 1)
    matrix[::3], matrix[1:9:3] = matrix[0], [[1e6], [-1e9], [1e100]]
    points = matrix[:700]
    targets = matrix[5:]
    radii = [0.0, 0.3, 0.5, 4.0]
    blocks_of(block)
    assert compute_actual_counts(
        spark, points, targets, radii
    ) == compute_expected_counts(points, targets, radii)


def test_queries_are_not_routed_to_cells_fully_within_radius(
    spark, blocks_of, monkeypatch
):
    query_counts = []

    def map_in_cells_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return map_in_cells(queries_df, *args)

    monkeypatch.setattr(ranges, "map_in_cells", map_in_cells_spy)
    targets = np.random.default_rng(3).uniform(size=(6400, 2))
    points = 0.45 + 0.1 * targets[:200]
    radii = [0.65]
    n_cells = 128
    blocks_of(100)
    assert compute_actual_counts(
        spark, points, targets, radii
    ) == compute_expected_counts(points, targets, radii)
    assert 0 < sum(query_counts) < 0.1 * len(points) * n_cells


def test_range_counts_are_zero_without_targets(spark):
    points_df = spark.createDataFrame(to_points_table(np.ones((2, 3))))
    counts_df = ranges.count_within(points_df, points_df.limit(0), [1])
    assert sorted(map(tuple, counts_df.collect())) == [(0, 1.0, 0), (1, 1.0, 0)]


@pytest.mark.parametrize("radii", [[], [-1], [1, 1], [2, 1], [math.inf], [math.nan]])
def test_rejects_invalid_radii(spark, radii):
    with pytest.raises(ValueError, match="radii"):
        ranges.count_within(spark.range(0), spark.range(0), radii)


@pytest.mark.parametrize("block", [150, 65_536])
def test_outlier_near_dense_cluster_scores_higher_than_sparse_cluster(
    spark, blocks_of, block
):
    rng = np.random.default_rng(4)
    dense = rng.uniform(0, 0.1, (200, 3))
    sparse = rng.uniform(50, 70, (200, 3))
    matrix = np.vstack([[[0.6, 0.0, 0.0]], dense, sparse, np.tile(sparse[0], (200, 1))])
    blocks_of(block)
    points_df = spark.createDataFrame(to_points_table(matrix))
    actual = local_outlier_factors(points_df, 6).toArrow().sort_by("id")

    dist = np.sqrt(sq_distances(matrix[:401, None], matrix[:401]))
    neighbor_idx = dist.argsort(axis=1)[:, 1:7]
    dist = np.take_along_axis(dist, neighbor_idx, axis=1)
    mean_reach_dist = np.maximum(dist, dist[neighbor_idx, -1]).mean(axis=1)
    distinct_idx = [*range(401), *[201] * 200]
    factor = actual["factor"].to_numpy()
    k_dist = actual["k_dist"].to_numpy()
    assert factor == pytest.approx(
        (mean_reach_dist[:, None] / mean_reach_dist[neighbor_idx]).mean(axis=1)[
            distinct_idx
        ]
    )
    assert k_dist.tolist() == dist[distinct_idx, -1].tolist()
    assert factor[0] > 5 * factor[1:].max() and k_dist[0] < k_dist[201:].min()
