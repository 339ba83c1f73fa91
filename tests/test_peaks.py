"""Test density peak clustering against brute-force hill climbing on synthetic points."""

import math

import numpy as np
import pytest

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators.peaks import density_peaks
from tests.test_neighbors import to_points_table, make_clustered_points


def compute_expected_peaks(
    matrix: np.ndarray, radius: float, separation: float
) -> list[tuple]:
    sq_dist = sq_distances(matrix[:, None], matrix)
    dist = np.sqrt(sq_dist)
    density = (dist <= radius).sum(axis=1)
    canonical_ids = (sq_dist == 0).argmax(axis=1)
    results = {}
    for i in sorted(set(canonical_ids.tolist()), key=lambda i: (-density[i], i)):
        candidate_parents = [j for j in results if dist[i, j] <= separation]
        if candidate_parents:
            parent = min(candidate_parents, key=lambda j: (sq_dist[i, j], j))
            results[i] = density[i], parent, dist[i, parent], results[parent][-1]
        else:
            results[i] = density[i], None, None, i
    return [(i, *results[canonical_id]) for i, canonical_id in enumerate(canonical_ids)]


def compute_actual_peaks(
    spark, matrix: np.ndarray, radius: float, separation: float
) -> list[tuple]:
    points = spark.createDataFrame(to_points_table(matrix)).repartition(3)
    return sorted(map(tuple, density_peaks(points, radius, separation).collect()))


@pytest.mark.parametrize(("dimension", "block"), [(2, 65_536), (3, 64), (12, 65_536)])
def test_peaks_handle_ties_duplicates_and_outliers(spark, blocks_of, dimension, block):
    matrix = np.round(make_clustered_points(4, 600, dimension, 0.15), 1)
    matrix[::3], matrix[1], matrix[4] = matrix[5], 1e6, -1e6
    blocks_of(block)
    actual = compute_actual_peaks(spark, matrix, 0.5, 1.0)
    assert actual == compute_expected_peaks(matrix, 0.5, 1.0)
    assert actual[1] == (1, 1, None, None, 1)


def test_long_equal_density_chain_resolves_to_smallest_id(spark):
    actual = compute_actual_peaks(spark, np.arange(3000.0)[:, None], 0, math.inf)
    assert actual == [
        (0, 1, None, None, 0),
        *((i, 1, i - 1, 1.0, 0) for i in range(1, 3000)),
    ]


@pytest.mark.parametrize(
    ("radius", "separation"), [(-1, 1), (math.inf, 1), (1, -1), (1, math.nan)]
)
def test_rejects_invalid_radius_or_separation(spark, radius, separation):
    with pytest.raises(ValueError, match="negative"):
        density_peaks(
            spark.createDataFrame(to_points_table(np.eye(2))), radius, separation
        )
