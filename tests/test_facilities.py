"""Brute-force checks of cost deltas for closing, opening and swapping sites on synthetic points."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators import facilities
from tallyspan.plans import sites
from tests.brute_force import PointSet
from tests.test_neighbors import to_points_table, make_clustered_points
from tests.test_sites import compute_distances, places


def compute_expected_cost_changes(
    dist: np.ndarray, open_sites, candidates, weights=1
) -> dict:
    """Return the change in total distance per (closed, opened) column pair; either may be None."""
    current_cost = (dist[:, open_sites].min(axis=1) * weights).sum()
    changes = {}
    for closed in [*open_sites, None]:
        remaining_dist = dist[:, [site for site in open_sites if site != closed]].min(
            axis=1, initial=np.inf
        )
        for opened in [*candidates, None]:
            new_dist = (
                remaining_dist
                if opened is None
                else np.minimum(remaining_dist, dist[:, opened])
            )
            changes[closed, opened] = (new_dist * weights).sum() - current_cost
    return changes


def assert_no_improving_move(
    dist: np.ndarray, open_sites: list[int], opening_cost: float
) -> None:
    changes = compute_expected_cost_changes(
        np.asfortranarray(dist), open_sites, range(dist.shape[1])
    )
    for (closed, opened), change in changes.items():
        assert (
            change + ((closed is None) - (opened is None)) * opening_cost
            >= -0.01 * opening_cost
        )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 600),
    st.integers(1, 9),
    st.sampled_from([1, 2, 5]),
)
def test_local_cost_deltas_match_brute_force(seed, n_points, n_sites, dimension):
    rng = np.random.default_rng(seed)
    candidates, points = np.split(
        rng.integers(0, 12, (20 + n_points, dimension)) * 0.1, [20]
    )
    weights = rng.integers(1, 5, n_points)
    dist = np.sqrt(sq_distances(points[:, None], candidates))
    actual = facilities.compute_local_cost_deltas(
        points, weights, candidates[:n_sites], candidates
    )
    expected = compute_expected_cost_changes(dist, range(n_sites), range(20), weights)
    assert actual.ravel() == pytest.approx(list(expected.values()), abs=1e-9)


def test_local_cost_deltas_prune_most_candidates(monkeypatch):
    pair_counts = []
    original_move_changes = facilities.move_changes

    def move_changes_spy(to_sites, to_candidates, weights):
        pair_counts.append(to_candidates.size)
        return original_move_changes(to_sites, to_candidates, weights)

    monkeypatch.setattr(facilities, "move_changes", move_changes_spy)
    points = np.random.default_rng(1).uniform(size=(20_000, 2))
    facilities.compute_local_cost_deltas(
        points, np.ones(20_000), points[:100], points[100:1100]
    )
    assert sum(pair_counts) < 0.15 * 20_000 * 1000


@pytest.mark.parametrize(("n_sites", "block"), [(1, 65_536), (6, 32)])
def test_cost_deltas_with_weights_duplicates_and_candidate_blocks(
    spark, blocks_of, n_sites, block
):
    matrix = np.round(make_clustered_points(2, 400, 3, 0.2), 1)
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(to_points_table(matrix)).withColumn(
        "weight", F.col("id") % 4
    )
    blocks_of(block)
    actual = facilities.evaluate_moves(
        df, df.filter(f"id < {n_sites}"), df.filter("id < 80")
    )
    actual, weights = actual.collect(), np.arange(400) % 4
    dist = np.sqrt(sq_distances(matrix[weights > 0, None], matrix[:80]))
    expected = compute_expected_cost_changes(
        dist, range(n_sites), range(80), weights[weights > 0]
    )
    del expected[None, None]
    assert len(actual) == len(expected)
    assert {row[:2]: row.change for row in actual} == pytest.approx(expected, abs=1e-9)


def test_evaluate_moves_handles_empty_candidates_and_empty_sites(spark):
    df = spark.createDataFrame(to_points_table(np.array([[0.0], [3.0], [4.0]])))
    moves_df = facilities.evaluate_moves(df, df.filter("id < 2"), df.limit(0))
    actual = sorted(map(tuple, facilities.select_best_moves(moves_df).collect()))
    assert actual == [(0, 3.0, None, None), (1, 6.0, None, None)]
    assert facilities.evaluate_moves(df, df.limit(0), df).isEmpty()


@pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "single", "empty"], indirect=True
)
def test_opened_sites_are_locally_optimal(spark, data_dir):
    actual = sites.facility_location_sites(spark, data_dir).orderBy("slot").collect()
    points = PointSet.of_pickups(data_dir)
    candidates = places(data_dir, "site_plans", "site_id")
    assert bool(actual) == bool(len(candidates))
    if actual:
        open_sites = [candidates.index[row.site_id] for row in actual]
        dist = compute_distances(points, candidates)
        assert open_sites == sorted(set(open_sites))
        assert_no_improving_move(dist, open_sites, 0.0002 * len(points))
        assert sum(row.n_points for row in actual) == len(points)
        assert sum(row.sum_dist for row in actual) == pytest.approx(
            dist[:, open_sites].min(1).sum()
        )


@pytest.mark.parametrize("misleading_weight", [1e-9, 4.0])
def test_full_passes_correct_a_poor_warm_start(spark, misleading_weight):
    matrix = np.random.default_rng(3).exponential(size=(300, 2))
    df = spark.createDataFrame(to_points_table(matrix)).coalesce(2)
    warm_start_df = df.withColumn("weight", F.lit(misleading_weight))
    sites_df = facilities.locate_facilities(
        df, df.filter("id < 30"), 30, stand_in=warm_start_df
    )
    dist = np.sqrt(sq_distances(matrix[:, None], matrix[:30]))
    assert_no_improving_move(dist, [row.id for row in sites_df.collect()], 30)


def test_rejects_too_many_sites_and_zero_opening_cost(spark, monkeypatch):
    monkeypatch.setattr(facilities, "MOST_SITES", 2)
    df = spark.createDataFrame(to_points_table(np.eye(3)))
    with pytest.raises(ValueError, match="at most 2 sites"):
        facilities.evaluate_moves(df, df, df)
    with pytest.raises(ValueError, match="opening_cost"):
        facilities.locate_facilities(df, df, 0)
