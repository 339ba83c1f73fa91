"""Facility location by local search, with cost deltas for closing, opening or swapping a site.

A move's change in total distance is the loss from closing the site, minus the gain from opening the
candidate, minus the loss recovered by reassigning the closed site's points to that candidate
(Resende and Werneck, 2007). All three terms derive from each point's nearest and second-nearest
sites, so a single pass evaluates every move. A candidate affects a point only if it is closer than
the second-nearest site, so each small group of points is compared only with the few candidates
within range of its bounding box.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.functions.arrays import coordinates
from tallyspan.operators.demand import (
    PointGroup,
    split_into_leaf_groups,
    distances_to,
    prune_candidates,
    prune_sites,
    map_groups,
    pack_groups,
    materialize_groups,
    find_two_nearest_sites,
    unpack_groups,
)
from tallyspan.operators.medians import (
    REHEARSAL_CANDIDATES,
    WARM_START_POINTS,
    collect_sample,
    with_weight,
)

MOST_SITES = 2048
GROUP_POINTS = 128

# Maximum number of cost deltas a task holds in memory, one per (site, candidate) pair.
MAX_COST_MATRIX_ENTRIES = 2**22


def move_changes(
    to_sites: np.ndarray, to_candidates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's opening delta, the sites with assigned points, and closing deltas.

    The closing deltas, indexed by ``[site, candidate]``, are the extra cost of also closing a site.
    An additional last column covers closing it without a replacement, which is infinite if it is
    the only site. Requires at least one point and positive weights.
    """
    assigned, nearest_dist, second_dist = find_two_nearest_sites(to_sites)
    point_open = np.minimum(to_candidates, nearest_dist[:, None])
    point_close = np.minimum(to_candidates, second_dist[:, None])
    point_close -= point_open
    point_open -= nearest_dist[:, None]
    active_sites = np.flatnonzero(np.bincount(assigned))
    # Unlike a matrix product, einsum gives bit-identical sums for candidates at the same position.
    open_deltas = np.einsum("i,ij->j", weights, point_open)
    close_deltas = [
        np.einsum("i,ij->j", weights * (assigned == site), point_close)
        for site in active_sites
    ]
    close_only_deltas = np.bincount(assigned, (second_dist - nearest_dist) * weights)[
        active_sites
    ]
    return open_deltas, active_sites, np.column_stack([close_deltas, close_only_deltas])


def compute_local_cost_deltas(
    points: np.ndarray, weights: np.ndarray, sites: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the cost delta of each move, indexed by ``[site, candidate]``.

    The last row holds open-only moves and the last column holds close-only moves.
    """
    return _sum_cost_deltas(
        split_into_leaf_groups(points, weights, GROUP_POINTS), sites, candidates
    )


def _sum_cost_deltas(
    groups: Iterable[PointGroup], sites: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    open_deltas = np.zeros(len(candidates) + 1)
    close_deltas = np.zeros((len(sites) + 1, len(open_deltas)))
    for group, weights in groups:
        site_idx = prune_sites(group, sites)
        is_pruned = np.ones(len(open_deltas), bool)
        to_sites = distances_to(group, sites[site_idx])
        for chunk in prune_candidates(group, to_sites, candidates):
            to_candidates = distances_to(group, candidates[chunk])
            chunk_open, active_sites, chunk_close = move_changes(
                to_sites, to_candidates, weights
            )
            open_deltas[chunk] += chunk_open
            close_deltas[site_idx[active_sites, None], chunk] += chunk_close[:, :-1]
            is_pruned[chunk] = False
        # For this group, opening a pruned candidate is equivalent to opening none.
        close_deltas[
            site_idx[active_sites, None], np.flatnonzero(is_pruned)
        ] += chunk_close[:, -1:]
    return close_deltas + open_deltas


def evaluate_moves(
    points: DataFrame, sites: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each move's change in total distance as ``(closed_id, opened_id, change)``.

    A move closes a site, opens a candidate or does both; a null id means nothing is closed or
    opened, respectively. The total sums each point's distance to its nearest site, multiplied by
    its ``weight`` if present. Closing the only site gives an infinite change. The result is empty
    if there are no sites or no points with positive weight.

    Supports up to 2,048 sites and any number of candidates, each with unique ids. If the candidates
    fit in one block, the points are scanned once and only partial sums are shuffled.
    """
    return _evaluate_moves_on_groups(
        pack_groups(_filter_demand_points(points)), sites, candidates
    )


def _filter_demand_points(points: DataFrame) -> DataFrame:
    return with_weight(points).filter(F.col("weight") > 0)


def _evaluate_moves_on_groups(
    groups: DataFrame, sites: DataFrame, candidates: DataFrame
) -> DataFrame:
    site_table = sites.select("id", "vec").limit(MOST_SITES + 1).toArrow().sort_by("id")
    if len(site_table) > MOST_SITES:
        raise ValueError(f"there may be at most {MOST_SITES} sites")
    closed_ids = pa.array([*site_table["id"].to_pylist(), None], pa.int64())

    def compute_deltas(rows: pa.Table, candidate_table: pa.Table) -> Iterator[pa.Table]:
        step = MAX_COST_MATRIX_ENTRIES // len(closed_ids)
        for start in range(0, len(candidate_table), step):
            chunk = candidate_table[start : start + step]
            deltas = _sum_cost_deltas(
                unpack_groups(rows), coordinates(site_table), coordinates(chunk)
            )
            col_idx = np.where(chunk["id"].is_null(), len(chunk), np.arange(len(chunk)))
            site, candidate = np.divmod(
                np.arange(len(closed_ids) * len(chunk)), len(chunk)
            )
            ids = {
                "closed_id": closed_ids.take(site),
                "opened_id": chunk["id"].take(candidate),
            }
            yield pa.table({**ids, "change": deltas[:, col_idx].ravel()})

    # Represent close-only moves as a null candidate, so they are evaluated once per point
    # regardless of how the candidates are partitioned.
    null_candidate = sites.select(F.lit(None).cast("long").alias("id"), "vec").limit(1)
    targets = candidates.select("id", "vec").union(null_candidate)
    served_groups = groups.filter(F.lit(len(site_table) > 0))
    return (
        map_groups(
            served_groups,
            targets,
            compute_deltas,
            "closed_id long, opened_id long, change double",
        )
        .dropna("all", subset=["closed_id", "opened_id"])
        .groupBy("closed_id", "opened_id")
        .agg(F.sum("change").alias("change"))
    )


def locate_facilities(
    points: DataFrame,
    candidates: DataFrame,
    opening_cost: float,
    min_gain: float = 0.01,
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, vec)`` of the candidates to open at ``opening_cost`` each, in distance units.

    In the result, no single close, open or swap reduces the total distance plus opening costs by
    more than ``min_gain * opening_cost``. Such a local optimum is roughly a 3-approximation (Arya
    et al., 2004). At least one candidate is opened if any exist. Raises ``ValueError`` if more than
    2,048 would be opened.

    As in ``k_median``, the search is warm-started on a bounded sample of ``stand_in``, and all
    later moves are evaluated on the full points and candidates. The points are merged, grouped and
    materialized once, then reused across iterations.
    """
    if not (0 < opening_cost < np.inf and min_gain > 0):
        raise ValueError("need a finite opening_cost > 0 and min_gain > 0")
    spark = points.sparkSession
    tolerance = min_gain * opening_cost
    candidates = candidates.select("id", "vec")
    candidate_sample = collect_sample(candidates, REHEARSAL_CANDIDATES).sort_by("id")
    if len(candidate_sample) <= 1:
        return candidates

    point_sample = collect_sample(
        with_weight(points if stand_in is None else stand_in), WARM_START_POINTS
    )
    selected = candidate_sample.take(
        _solve_locally(
            point_sample, coordinates(candidate_sample), opening_cost, tolerance
        )
    )
    site_count_delta = F.isnull("closed_id").cast("int") - F.isnull("opened_id").cast(
        "int"
    )
    groups = materialize_groups(_filter_demand_points(points))
    while True:
        sites = spark.createDataFrame(selected, candidates.schema)
        moves = _evaluate_moves_on_groups(groups, sites, candidates)
        net_deltas = moves.withColumn(
            "change", F.col("change") + site_count_delta * float(opening_cost)
        )
        best = net_deltas.orderBy("change", "closed_id", "opened_id").first()
        # Use half the tolerance to allow for rounding error in the sums.
        if best is None or best.change >= -tolerance / 2:
            return sites
        remaining = selected.filter(
            [site != best.closed_id for site in selected["id"].to_pylist()]
        )
        opened = candidates.filter(F.col("id") == F.lit(best.opened_id)).toArrow()
        selected = pa.concat_tables([remaining, opened.cast(selected.schema)])


def select_best_moves(moves: DataFrame) -> DataFrame:
    """Return ``(closed_id, closing_change, opened_id, moving_change)`` for each site.

    Reduces the output of ``evaluate_moves`` to each site's closing delta and best swap. Ties are
    broken by the smallest candidate id. The last two columns are null if there are no candidates.
    """
    is_swap = F.col("opened_id").isNotNull()
    return (
        moves.filter(F.col("closed_id").isNotNull())
        .groupBy("closed_id")
        .agg(
            F.min(F.when(~is_swap, F.col("change"))).alias("closing_change"),
            F.min(F.when(is_swap, F.struct("change", "opened_id"))).alias("swap"),
        )
        .select("closed_id", "closing_change", "swap.opened_id", "swap.change")
        .withColumnRenamed("change", "moving_change")
    )


def _solve_locally(
    points: pa.Table, candidates: np.ndarray, opening_cost: float, tolerance: float
) -> list[int]:
    """Run a best-improvement local search in memory, starting from the first candidate."""
    selected = [0]
    points = points.filter(points["weight"].to_numpy() > 0)
    while len(points) and len(selected) <= MOST_SITES:
        weights = points["weight"].to_numpy()
        deltas = compute_local_cost_deltas(
            coordinates(points), weights, candidates[selected], candidates
        )
        deltas[-1] += opening_cost
        deltas[:, -1] -= opening_cost
        if deltas.min() >= -tolerance / 4:
            break
        close_idx, open_idx = np.unravel_index(deltas.argmin(), deltas.shape)
        selected[close_idx : close_idx + 1] = (
            [open_idx] if open_idx < len(candidates) else []
        )
    return selected
