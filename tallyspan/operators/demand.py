"""Pack weighted points into spatial groups for searches that evaluate site costs iteratively.

A candidate affects a point only if it is closer than the second-nearest site, so each group is
compared only with the few candidates within range of its bounding box. Positions are deduplicated
and grouped once, and each group is stored as one row, which keeps per-iteration overhead low.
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
from tallyspan.functions.boxes import leaf_members
from tallyspan.functions.parcels import (
    PACKED_MATRIX_SCHEMA,
    pack_matrices,
    unpack_matrices,
)
from tallyspan.operators.blocks import MeasureFn, block_rows, chunks, map_with_targets
from tallyspan.sources.folders import require_checkpoint_dir

# A packed group has up to twice this many positions.
PACKED_POINTS = 512

# A group's (positions, weights).
PointGroup = tuple[np.ndarray, np.ndarray]


def split_into_leaf_groups(
    points: np.ndarray, weights: np.ndarray, min_size: int
) -> Iterator[PointGroup]:
    """Build a k-d tree over the points and yield the positions and weights of each leaf."""
    for members, is_valid in zip(*leaf_members(points, min_size)):
        yield points[members[is_valid]], weights[members[is_valid]]


def pack_groups(points: DataFrame) -> DataFrame:
    """Pack ``(vec, weight)`` points into one row per spatial group, without a shuffle."""
    block_size = block_rows(points.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, block_size):
            coords = coordinates(chunk)
            first_idx, inverse_idx = distinct_positions(coords)
            weights = np.bincount(inverse_idx, chunk["weight"].to_numpy())
            groups = split_into_leaf_groups(coords[first_idx], weights, PACKED_POINTS)
            yield from pack_matrices(
                [np.column_stack(group) for group in groups]
            ).to_batches()

    groups = points.select("vec", "weight").mapInArrow(
        pack_partition, PACKED_MATRIX_SCHEMA
    )
    return groups.withColumn("id", F.monotonically_increasing_id())


def materialize_groups(points: DataFrame) -> DataFrame:
    """Sum the weights of duplicate positions across partitions, then pack and checkpoint groups.

    Sorting limits each chunk to a narrow range of the first coordinate, giving more compact groups.
    """
    require_checkpoint_dir(points.sparkSession)
    positions = points.groupBy("vec").agg(F.sum("weight").alias("weight"))
    return pack_groups(positions.sortWithinPartitions(F.get("vec", 0))).checkpoint()


def map_groups(
    groups: DataFrame, candidates: DataFrame, cost_fn: MeasureFn, schema: str
) -> DataFrame:
    """Run ``map_with_targets`` on packed groups, with one block of points per task at a time."""
    return map_with_targets(
        groups, candidates, cost_fn, schema, points_per_row=2 * PACKED_POINTS
    )


def unpack_groups(table: pa.Table) -> Iterator[PointGroup]:
    """Yield the positions and weights stored in each packed row."""
    for matrix in map(np.asfortranarray, unpack_matrices(table)):
        yield matrix[:, :-1], matrix[:, -1]


def find_two_nearest_sites(
    site_dist: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest site index and its nearest and second-nearest distances.

    Ties go to the lowest index. The second distance is infinite if there is only one site.
    """
    nearest_idx = site_dist.argmin(axis=1)
    other_dist = site_dist.copy(order="F")
    other_dist[np.arange(len(nearest_idx)), nearest_idx] = np.inf
    return nearest_idx, site_dist.min(axis=1), other_dist.min(axis=1)


def prune_candidates(
    group: np.ndarray, site_dist: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Return batched indices of candidates that may be closer than a point's second-nearest site.

    There is at least one batch, and each is small enough to compare with the whole group at once.
    """
    search_radius = find_two_nearest_sites(site_dist)[2].max()
    clipped = np.clip(candidates, group.min(axis=0), group.max(axis=0))
    nearby_idx = np.flatnonzero(
        np.sqrt(sq_distances(candidates, clipped)) <= search_radius
    )
    return np.array_split(nearby_idx, len(nearby_idx) * len(group) // MATRIX_CELLS + 1)


def prune_sites(group: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the sorted indices of sites that may be nearest or second-nearest to some point."""
    low, high = group.min(axis=0), group.max(axis=0)
    max_sq_dist = sq_distances(sites, np.where(sites - low > high - sites, low, high))
    threshold = np.sort(max_sq_dist)[:2].max()
    return np.flatnonzero(sq_distances(sites, np.clip(sites, low, high)) <= threshold)


def distances_to(group: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the matrix ``dist[point, target]``, contiguous along the longer (point) axis."""
    return np.sqrt(sq_distances(targets[:, None], group)).T
