"""Check site selection and capacitated assignment against brute force. All points are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.functions.arrays import sq_distances, to_vector_column
from tallyspan.operators import medians, transport
from tallyspan.plans import sites
from tallyspan.plans.geometry_sql import HAS_VALID_COORDINATES
from tests.brute_force import PointSet
from tests.comparing import run_sql


def places(data_dir: str, table: str, id_column: str) -> PointSet:
    sql = f"SELECT {id_column}, [lat, lon] FROM {table} WHERE {HAS_VALID_COORDINATES}"
    return PointSet(*run_sql(sql, data_dir).to_pydict().values())


def compute_distances(points: PointSet, centers: PointSet) -> np.ndarray:
    return np.sqrt(sq_distances(points.matrix[:, None], centers.matrix))


def assert_no_improving_swap(
    dist: np.ndarray, selected: list[int], rel_tol: float
) -> None:
    cost = dist[:, selected].min(axis=1).sum()
    for closed in selected:
        remaining_dist = dist[:, [site for site in selected if site != closed]].min(
            axis=1, initial=np.inf
        )
        assert (
            np.minimum(dist, remaining_dist[:, None]).sum(axis=0).min()
            >= (1 - rel_tol) * cost
        )


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 4))
def test_swap_costs_match_brute_force(seed, k):
    rng = np.random.default_rng(seed)
    dist = rng.integers(0, 5, (30, 9)).astype(float)
    weights = rng.integers(1, 4, 30)
    costs = medians.compute_swap_costs(dist[:, :k], dist, weights)
    for closed, opened in np.ndindex(k, 9):
        sites_after_swap = [site for site in range(k) if site != closed] + [opened]
        assert costs[closed, opened] == weights @ dist[:, sites_after_swap].min(axis=1)


def test_k_median_sites_are_locally_optimal(spark, data_dir):
    result = sites.k_median_sites(spark, data_dir).orderBy("slot").collect()
    points = PointSet.of_pickups(data_dir)
    candidates = places(data_dir, "site_plans", "site_id")
    assert [row.slot for row in result] == list(range(1, min(12, len(candidates)) + 1))
    if result:
        selected = [candidates.index[row.site_id] for row in result]
        assert selected == sorted(set(selected))
        dist = compute_distances(points, candidates)
        assert_no_improving_swap(dist, selected, 0.001)
        for slot, row in enumerate(result):
            assigned_dist = dist[
                dist[:, selected].argmin(axis=1) == slot, selected[slot]
            ]
            assert (row.n_points, row.total_points) == (len(assigned_dist), len(points))
            assert row.sum_dist == pytest.approx(assigned_dist.sum())


@pytest.mark.parametrize("k", [1, 4])
def test_full_passes_recover_from_poor_warm_start(spark, small_blocks, monkeypatch, k):
    monkeypatch.setattr(medians, "REHEARSAL_CANDIDATES", 6)
    matrix = np.random.default_rng(1).exponential(size=(350, 3))
    df = spark.createDataFrame(
        pa.table({"id": range(350), "vec": to_vector_column(matrix)})
    )
    points = df.filter("id >= 50")
    candidates = df.filter("id < 50")
    result = medians.k_median(points, candidates, k, stand_in=points.limit(1)).collect()
    dist = np.sqrt(sq_distances(matrix[50:, None], matrix[:50]))
    assert len({row.id for row in result}) == k
    assert_no_improving_swap(dist, [row.id for row in result], 0.001)


def test_sites_are_opened_even_without_points(spark):
    candidates = spark.range(9).selectExpr("id", "array(double(id)) AS vec")
    assert medians.k_median(candidates.limit(0), candidates, 3).count() == 3


def assert_near_optimal_cost(
    dist: np.ndarray, assignments: np.ndarray, capacity: int, rel_tol: float
):
    """Assert that the cost is within `rel_tol` of the optimum found by negative-cycle canceling."""
    cost, assignments, m = (
        dist[np.arange(len(dist)), assignments].sum(),
        assignments.copy(),
        dist.shape[1],
    )
    assert np.bincount(assignments).max() <= capacity
    while True:
        # Node m models spare capacity: any center can lose a point; one below capacity can gain one.
        edge_costs = np.full((m + 1, m + 1), np.inf)
        move_costs = dist - dist[np.arange(len(dist)), assignments, None]
        np.minimum.at(edge_costs[:, :m], assignments, move_costs)
        (
            edge_costs[m, :m],
            edge_costs[:m, m][np.bincount(assignments, minlength=m) < capacity],
        ) = (0, 0)
        path_costs, predecessor = np.zeros(m + 1), np.arange(m + 1)
        for _ in range(m + 2):
            candidate_costs = path_costs[:, None] + edge_costs + 1e-9
            is_improved = candidate_costs.min(axis=0) < path_costs
            path_costs[is_improved] = candidate_costs.min(axis=0)[is_improved]
            predecessor[is_improved] = candidate_costs.argmin(axis=0)[is_improved]
        if not is_improved.any():
            optimal_cost = dist[np.arange(len(dist)), assignments].sum()
            assert cost <= (1 + rel_tol) * optimal_cost + 1e-6
            return
        path = [is_improved.argmax()]
        while predecessor[path[-1]] not in path:
            path.append(predecessor[path[-1]])
        cycle = path[path.index(predecessor[path[-1]]) :]
        moves = [(predecessor[j], j) for j in cycle if m not in (j, predecessor[j])]
        points_to_move = [
            np.where(assignments == i, move_costs[:, j], np.inf).argmin()
            for i, j in moves
        ]
        assignments[points_to_move] = [j for _, j in moves]


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 40), st.integers(1, 5), st.integers(0, 3))
def test_transport_plan_is_optimal_and_matches_dual_bound(
    seed, n_cells, m, spare_capacity
):
    rng = np.random.default_rng(seed)
    costs = rng.integers(0, 9, (n_cells, m)).astype(float)
    weights = rng.integers(1, 6, n_cells)
    capacity = -(-weights.sum() // m) + spare_capacity
    flows, prices = transport.solve_transport(costs, weights, capacity)
    assert (flows.sum(axis=1) == weights).all() and flows.min() >= 0
    dual_bound = weights @ (costs + prices).min(axis=1) - capacity * prices.sum()
    assert (flows * costs).sum() == pytest.approx(dual_bound, abs=1e-9)
    cell, center = np.divmod(np.arange(flows.size).repeat(flows.ravel()), m)
    assert_near_optimal_cost(costs[cell], center, capacity, 0)


def test_depot_assignment_is_near_optimal(spark, data_dir, sample_dir, monkeypatch):
    if data_dir != sample_dir:
        monkeypatch.setattr(transport, "FIRST_CELLS", 8)
    result = (
        sites.capacitated_assignment(spark, data_dir).orderBy("pickup_id").collect()
    )
    points = PointSet.of_pickups(data_dir)
    depots = places(data_dir, "depots", "depot_id")
    assert [row.pickup_id for row in result] == (points.ids if len(depots) else [])
    if result:
        (capacity,) = {row.capacity for row in result}
        assert capacity == -(-5 * len(points) // (4 * len(depots)))
        dist = compute_distances(points, depots)
        assignments = np.array([depots.index[row.assigned_depot_id] for row in result])
        assert [row.dist for row in result] == dist[
            np.arange(len(dist)), assignments
        ].tolist()
        assert_near_optimal_cost(dist, assignments, capacity, 0.01)


def test_insufficient_capacity_raises(spark):
    points = spark.range(9).selectExpr("id", "array(double(id), 0D) AS vec")
    with pytest.raises(ValueError, match="cannot take all"):
        transport.assign_with_capacity(points, points.limit(2), 4)
