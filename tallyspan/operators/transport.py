"""Capacity-constrained assignment of 2D points to centers with near-minimal total distance.

Spark aggregates the points into a bounded number of grid cells, and the transportation problem for
those cells is solved exactly. The solution includes a dual price for each center. Spark then
assigns each point to its cell's center and uses the prices to compute a lower bound on the optimal
cost. If the optimality gap exceeds the tolerance, the grid is refined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    MATRIX_CELLS,
    coordinates,
    distinct_positions,
    sq_distances,
)
from tallyspan.functions.boxes import median_splits
from tallyspan.operators.blocks import block_rows, chunks
from tallyspan.operators.ranking import with_running_total
from tallyspan.operators.traversal import grid_summary
from tallyspan.sources.folders import require_checkpoint_dir

FIRST_CELLS = 4096
MAX_CENTERS = 2048

# Size limit for the cell-by-center cost matrix, which is held in driver memory.
MAX_COST_MATRIX_ENTRIES = 2**24


def assign_with_capacity(
    points: DataFrame, centers: DataFrame, capacity: int, tolerance: float = 0.01
) -> DataFrame:
    """Assign each 2D point to a center, with at most ``capacity`` points per center.

    Returns ``(id, center_id, dist)``. The total distance is guaranteed to be at most
    ``1 + tolerance`` times the optimum. If the finest grid that fits on the driver cannot certify
    this, raises a ``RuntimeError`` reporting the cost and lower bound reached.

    Supports up to 2,048 centers, and returns no rows if there are none. Ids must be unique. The
    points are scanned several times, so persist them if they are expensive to compute.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    require_checkpoint_dir(points.sparkSession)
    points = points.select("id", "vec")
    center_table = (
        centers.select("id", "vec").limit(MAX_CENTERS + 1).toArrow().sort_by("id")
    )
    if len(center_table) > MAX_CENTERS:
        raise ValueError(f"there may be at most {MAX_CENTERS} centers")

    n_cells = FIRST_CELLS
    while len(center_table) and len(cells := grid_summary(points, n_cells).toArrow()):
        if cells["weight"].to_numpy().sum() > capacity * len(center_table):
            raise ValueError(
                f"{len(center_table)} centers cannot take all points at {capacity} each"
            )
        assignments, lower_bound = _assign_by_cells(
            points, cells, center_table, capacity
        )
        (cost,) = assignments.agg(F.sum("dist")).first()
        if cost <= (1 + tolerance) * max(lower_bound, 0.0):
            return assignments
        n_cells *= 4
        if n_cells * len(center_table) > MAX_COST_MATRIX_ENTRIES:
            raise RuntimeError(
                f"the cost is {cost}, but only {lower_bound} is proven necessary"
            )
    return points.limit(0).select(
        "id", F.col("id").alias("center_id"), F.lit(0.0).alias("dist")
    )


def _assign_by_cells(
    points: DataFrame, cells: pa.Table, centers: pa.Table, capacity: int
) -> tuple[DataFrame, float]:
    """Return the optimal assignment for the grid and a lower bound on any assignment's cost."""
    block_size = block_rows(points.sparkSession)
    level = cells["level"][0].as_py()
    cells = cells.take(
        median_splits(coordinates(cells), len(cells).bit_length() - 1)[0]
    )
    cell_xy = coordinates(cells)
    center_xy = coordinates(centers)
    center_ids = centers["id"].to_numpy()
    costs = np.sqrt(sq_distances(cell_xy[:, None], center_xy))
    flows, prices = solve_transport(costs, cells["weight"].to_numpy(), capacity)
    grid = np.floor(np.ldexp(cell_xy, -level))

    # A few cells are split across centers. Their points are sorted and assigned by row number.
    primary_center = flows.argmax(axis=1)
    is_shared = np.count_nonzero(flows, axis=1) > 1
    shared_cell, shared_center = np.nonzero(flows * is_shared[:, None])
    last_pos = np.cumsum(flows[shared_cell, shared_center])

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, block_size):
            xy = coordinates(rows)
            cell_idx = distinct_positions(
                np.vstack([grid, np.floor(np.ldexp(xy, -level))])
            )[1]
            cell_idx = cell_idx[len(grid) :].astype(np.int64)
            parts = np.array_split(xy, -(-len(xy) * len(center_xy) // MATRIX_CELLS))
            min_costs = [
                (np.sqrt(sq_distances(p[:, None], center_xy)) + prices).min(1)
                for p in parts
            ]
            new_columns = [cell_idx, is_shared[cell_idx], np.concatenate(min_costs)]
            yield from pa.table([*rows.columns, *new_columns], names).to_batches()

    def assign_centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, block_size):
            center_idx = primary_center[rows["cell"].to_numpy()]
            pos = rows["pos"].to_numpy()
            center_idx[pos > 0] = shared_center[np.searchsorted(last_pos, pos[pos > 0])]
            dist = np.sqrt(sq_distances(coordinates(rows), center_xy[center_idx]))
            yield from pa.table(
                [rows["id"], center_ids[center_idx], dist], result_names
            ).to_batches()

    schema = points.schema.toNullable().add("cell", "long").add("is_shared", "boolean")
    names = schema.add("cheapest", "double").names
    result_names = ["id", "center_id", "dist"]
    binned_points = points.mapInArrow(assign_cells, schema).checkpoint()
    ranked_shared = with_running_total(
        binned_points.filter("is_shared"), ["cell", "id"], "cell"
    )
    assignments = (
        binned_points.filter(~F.col("is_shared"))
        .select("id", "vec", "cell", F.lit(0).alias("pos"))
        .union(ranked_shared.select("id", "vec", "cell", "pos"))
        .mapInArrow(assign_centers, "id long, center_id long, dist double")
        .checkpoint()
    )
    # Dual lower bound: sum each point's minimum of distance plus price, then subtract each center's
    # price at full capacity. The margin allows for floating-point error in the subtraction.
    (total_min_cost,) = binned_points.agg(F.sum("cheapest")).first()
    return assignments, total_min_cost * (1 + 1e-12) - capacity * prices.sum()


def solve_transport(
    costs: np.ndarray, weights: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return min-cost integer ``flows[cell, center]`` and dual prices shifted to a minimum of 0.

    Each cell is always assigned to centers that minimize its cost plus the price. Excess flow is
    pushed along shortest paths between centers, raising prices, until none remains. Prices are
    warm-started from a coarser problem that merges groups of four consecutive cells, so similar
    cells should be adjacent in the input.
    """
    n_centers = costs.shape[1]
    all_centers = np.arange(n_centers)
    prices = np.zeros(n_centers)
    if len(costs) > 2 * n_centers:
        offsets = np.arange(0, len(costs), 4)
        merged_weights = np.add.reduceat(weights, offsets)
        mean_costs = (
            np.add.reduceat(costs * weights[:, None], offsets) / merged_weights[:, None]
        )
        prices = solve_transport(mean_costs, merged_weights, capacity)[1]

    # Add a zero-cost dummy cell to absorb the unused capacity.
    costs = np.vstack([costs, np.zeros(n_centers)])
    flows = np.zeros(costs.shape[::-1], np.int64)
    supply = np.append(weights, n_centers * capacity - weights.sum())
    flows[(costs + prices).argmin(axis=1), np.arange(len(costs))] = supply
    excess = flows.sum(axis=1) - capacity

    # edge_cell[i, j] is the cheapest cell to move from center i to j; edge_cost[i, j] is the cost.
    edge_cost = np.empty((n_centers, n_centers))
    edge_cell = np.zeros((n_centers, n_centers), np.intp)
    path = all_centers
    while excess.max() > 0:
        for center in path:
            assigned = np.flatnonzero(flows[center])
            cost_deltas = costs[assigned] - costs[assigned, center, None]
            edge_cost[center] = cost_deltas.min(axis=0, initial=np.inf)
            edge_cell[center] = (
                assigned[cost_deltas.argmin(axis=0)] if len(assigned) else 0
            )

        reduced_costs = np.maximum(edge_cost + prices - prices[:, None], 0)
        dist = np.where(excess > 0, 0, np.inf)
        predecessor = np.full(n_centers, -1)
        while (
            is_shorter := (new_dist := dist[:, None] + reduced_costs).min(axis=0) < dist
        ).any():
            predecessor[is_shorter] = new_dist.argmin(axis=0)[is_shorter]
            dist[is_shorter] = new_dist.min(axis=0)[is_shorter]
        path = [np.where(excess < 0, dist, np.inf).argmin()]
        prices -= np.minimum(dist, dist[path[0]])
        while predecessor[path[0]] >= 0:
            path.insert(0, predecessor[path[0]])

        moved_cells = edge_cell[path[:-1], path[1:]]
        amount = min(
            excess[path[0]], -excess[path[-1]], flows[path[:-1], moved_cells].min()
        )
        flows[path[:-1], moved_cells] -= amount
        flows[path[1:], moved_cells] += amount
        excess[[path[0], path[-1]]] += [-amount, amount]
    return flows.T[:-1], prices - prices.min()
