"""Tests for input scans and swap costs in the site selection search. All points are synthetic."""

import numpy as np
import pytest

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators import facilities, medians
from tallyspan.operators.demand import materialize_groups
from tests.test_facilities import assert_no_improving_move
from tests.test_neighbors import to_points_table
from tests.test_sites import assert_no_improving_swap


def with_read_count(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_facility_location_scans_points_once(spark):
    matrix = np.tile(np.random.default_rng(3).exponential(size=(1200, 2)), (2, 1))
    df = spark.createDataFrame(to_points_table(matrix)).coalesce(2)
    points, rows_read = with_read_count(df)
    result = facilities.locate_facilities(
        points, df.filter("id < 30"), 240, stand_in=df.limit(1)
    )
    selected_ids = [row.id for row in result.collect()]
    assert_no_improving_move(
        np.sqrt(sq_distances(matrix[:, None], matrix[:30])), selected_ids, 240
    )
    assert len(selected_ids) > 1 and rows_read.value == len(matrix)


def test_k_median_scans_points_once(spark):
    matrix = np.tile(np.random.default_rng(4).exponential(size=(1200, 2)), (2, 1))
    df = spark.createDataFrame(to_points_table(matrix)).coalesce(2)
    points, rows_read = with_read_count(df)
    result = medians.k_median(
        points, df.filter("id < 30"), 4, stand_in=df.limit(1)
    ).collect()
    dist = np.sqrt(sq_distances(matrix[:, None], matrix[:30]))
    assert_no_improving_swap(dist, [row.id for row in result], 0.001)
    assert rows_read.value == len(matrix)


def test_pruning_distant_candidates_does_not_change_swap_cost(spark):
    cluster_centers = np.tile(
        [[0.0, 0.0], [40.0, 0.0], [80.0, 0.0], [120.0, 0.0]], (1100, 1)
    )
    matrix = cluster_centers + np.random.default_rng(5).normal(
        size=cluster_centers.shape
    )
    matrix[40:80] = matrix[:40]
    df = spark.createDataFrame(to_points_table(matrix))
    groups = materialize_groups(medians.with_weight(df))
    cost, swap = medians._find_best_swap(groups, df.filter("id < 80"), matrix[:8])
    dist = np.sqrt(sq_distances(matrix[:, None], matrix[:40]))
    costs = medians.compute_swap_costs(dist[:, :8], dist, np.ones(len(matrix)))
    assert (swap.slot, swap.id) == np.unravel_index(costs.argmin(), costs.shape)
    assert (cost, swap.cost) == pytest.approx(
        (dist[:, :8].min(axis=1).sum(), costs.min())
    )
