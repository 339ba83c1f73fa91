"""Select k candidate centers by local search to minimize total distance to the nearest center."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.functions.arrays import coordinates, distinct_positions, sq_distances
from tallyspan.operators.demand import (
    distances_to,
    prune_candidates,
    map_groups,
    materialize_groups,
    unpack_groups,
)

# Sample size limits for the warm start, which runs on the driver.
WARM_START_POINTS = 8192
REHEARSAL_CANDIDATES = 1024


def k_median(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    min_gain: float = 0.001,
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, vec)`` for ``k`` locally optimal centers, or all candidates if there are fewer.

    The cost is the sum of each point's distance to its nearest center, multiplied by its ``weight``
    if present. No swap of a center for another candidate lowers the cost by more than the fraction
    ``min_gain``, which keeps it within about five times the optimum (Arya et al., 2004).

    One pass over the points evaluates every swap and shuffles only per-candidate sums. To reduce
    the number of passes, the search is warm-started on a bounded number of rows from ``stand_in``,
    a small dataset distributed like the points (a sample by default). The last pass always covers
    all points and candidates. The points are merged, grouped and materialized once for all passes.
    Candidate ids must be unique. Without ``stand_in``, persist points that are costly to compute.
    """
    if k < 1 or not 0 < min_gain < 1:
        raise ValueError("need k >= 1 and 0 < min_gain < 1")
    spark = points.sparkSession
    candidates = candidates.select("id", "vec")
    candidate_sample = collect_sample(
        candidates, max(REHEARSAL_CANDIDATES, k + 1)
    ).sort_by("id")
    if len(candidate_sample) <= k:
        return candidates

    points = with_weight(points)
    point_sample = collect_sample(
        points if stand_in is None else with_weight(stand_in), WARM_START_POINTS
    )
    centers = candidate_sample.take(
        _solve_locally(point_sample, coordinates(candidate_sample), k, min_gain / 4)
    )
    groups = materialize_groups(points)
    while True:
        cost, swap = _find_best_swap(groups, candidates, coordinates(centers))
        # Use half of min_gain to allow for floating-point error in the sums.
        if swap is None or swap.cost >= cost * (1 - min_gain / 2):
            return spark.createDataFrame(centers, candidates.schema)
        new_center = (
            candidates.filter(F.col("id") == swap.id).toArrow().cast(centers.schema)
        )
        centers = pa.concat_tables(
            [centers[: swap.slot], new_center, centers[swap.slot + 1 :]]
        )


def compute_swap_costs(
    center_dists: np.ndarray, candidate_dists: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return ``costs[center, candidate]``, the total cost after replacing center with candidate.

    Whichever center is removed, a point is reassigned to the candidate if that is nearer. Its
    second-nearest center matters only if its assigned one is removed (Schubert and Rousseeuw, 2021).
    """
    assignments = center_dists.argmin(axis=1)
    padded = np.pad(center_dists, [(0, 0), (0, 1)], constant_values=np.inf)
    nearest, second_nearest = np.partition(padded, 1, axis=1)[:, :2].T
    dist_if_retained = np.minimum(candidate_dists, nearest[:, None])
    dist_if_removed = np.minimum(candidate_dists, second_nearest[:, None])
    is_assigned = assignments == np.arange(center_dists.shape[1])[:, None]
    return (is_assigned * weights) @ dist_if_removed + (
        ~is_assigned * weights
    ) @ dist_if_retained


def _find_best_swap(
    groups: DataFrame, candidates: DataFrame, centers: np.ndarray
) -> tuple:
    """Return the cost of ``centers`` and the ``(id, slot, cost)`` row of the lowest-cost swap."""

    def evaluate_swaps(rows: pa.Table, candidate_block: pa.Table) -> Iterator[pa.Table]:
        # Deduplicate candidates by position so that duplicates get bit-identical costs.
        distinct_idx, inverse_idx = distinct_positions(coordinates(candidate_block))
        candidate_coords = coordinates(candidate_block)[distinct_idx]
        costs = np.zeros((len(centers), len(candidate_coords)))
        current_cost = 0.0
        for group, weights in unpack_groups(rows):
            center_dists = distances_to(group, centers)
            is_pruned = np.ones(len(candidate_coords), bool)
            for batch_idx in prune_candidates(group, center_dists, candidate_coords):
                costs[:, batch_idx] += compute_swap_costs(
                    center_dists,
                    distances_to(group, candidate_coords[batch_idx]),
                    weights,
                )
                is_pruned[batch_idx] = False
            # No point in the group would move to a pruned candidate, so evaluating one is enough.
            pruned_dists = distances_to(group, candidate_coords[is_pruned][:1])
            costs[:, is_pruned] += compute_swap_costs(
                center_dists, pruned_dists, weights
            )
            current_cost += weights @ center_dists.min(axis=1)
        costs = costs[:, inverse_idx]
        yield pa.table(
            {
                "id": np.tile(candidate_block["id"].to_numpy(), len(centers)),
                "slot": np.arange(len(centers)).repeat(len(candidate_block)),
                "cost": costs.ravel(),
                "cost_now": np.full(costs.size, current_cost),
            }
        )

    schema = "id long, slot long, cost double, cost_now double"
    swap = (
        map_groups(groups, candidates, evaluate_swaps, schema)
        .groupBy("id", "slot")
        .agg(F.sum("cost").alias("cost"), F.sum("cost_now").alias("cost_now"))
        .orderBy("cost", "id", "slot")
        .first()
    )
    return (swap.cost_now if swap else 0.0), swap


def _solve_locally(
    points: pa.Table, candidates: np.ndarray, k: int, min_gain: float
) -> list[int]:
    """Greedily select ``k`` centers, then swap while the relative gain exceeds ``min_gain``."""
    if not len(points):
        return list(range(k))
    weights = points["weight"].to_numpy()
    dist = np.sqrt(
        sq_distances(coordinates(points)[:, None], np.asfortranarray(candidates))
    )
    selected, nearest = [], np.full(len(dist), np.inf)
    for _ in range(k):
        costs = weights @ np.minimum(dist, nearest[:, None])
        costs[selected] = np.inf
        selected.append(costs.argmin())
        nearest = np.minimum(nearest, dist[:, selected[-1]])
    while True:
        costs = compute_swap_costs(dist[:, selected], dist, weights)
        if not costs.min() < (1 - min_gain) * (weights @ dist[:, selected].min(axis=1)):
            return selected
        slot, selected[slot] = np.unravel_index(costs.argmin(), costs.shape)


def with_weight(points: DataFrame) -> DataFrame:
    """Select ``(id, vec, weight)``, defaulting ``weight`` to 1 if the column is missing."""
    weight = F.col("weight") if "weight" in points.columns else F.lit(1)
    return points.select("id", "vec", weight.cast("double").alias("weight"))


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect a pseudorandom sample of ``limit`` rows, or all rows if they fit within the limit."""
    head = df.limit(limit + 1).toArrow()
    if len(head) <= limit:
        return head
    # Oversample by 2x, plus a margin for small limits, to almost certainly get enough rows.
    fraction = min((2 * limit + 100) / df.count(), 1.0)
    oversampled = df.filter(F.pmod(F.xxhash64("id"), F.lit(2**32)) <= fraction * 2**32)
    return oversampled.orderBy(F.xxhash64(F.lit(1), "id")).limit(limit).toArrow()
