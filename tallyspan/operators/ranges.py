"""Exact range counting: count the points within given radii without enumerating the pairs.

The radii divide the space around a query into concentric rings. A k-d tree node whose bounding box
lies in one ring adds its size to that ring and is not traversed. This is applied at two levels: to
the cells of the whole table, so that a query is routed only to cells that straddle one of its ring
boundaries, and to the points in each such cell. The cost therefore depends on the points near the
boundaries rather than on all points within the radii.

With high intrinsic dimensionality nearly every box straddles a boundary, and the cost approaches
that of brute force.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspan.functions.arrays import (
    coordinates,
    distinct_positions,
    rough_sq_distances,
    sq_distances,
)
from tallyspan.functions.batches import group_starts
from tallyspan.functions.boxes import BoundingBoxTree, leaf_members
from tallyspan.functions.parcels import (
    PACKED_MATRIX_SCHEMA,
    pack_matrices,
    unpack_matrices,
)
from tallyspan.operators.blocks import block_rows, chunks, map_with_targets
from tallyspan.operators.cells import CellIndex, partition_into_cells, map_in_cells
from tallyspan.operators.neighbors import sq_radius
from tallyspan.sources.folders import require_checkpoint_dir

# Base minimum leaf size, multiplied by min(dimension, 4) ** 2, because further splits prune less
# in higher dimensions.
LEAF_POINTS = 16

# Number of queries compared against a leaf in one matrix product.
QUERIES_PER_PRODUCT = 1024

# A sphere intersects fewer cells when they are larger. Once a table fills this many tiles, tile
# size grows instead of tile count, up to the size of a block of points with this many coordinates.
FEWEST_TILES, TILE_COORDINATES = 64, 32

ROUTING_KEY_SCHEMA = "id long, cell long, slice long"


class RingCounts:
    """Accumulates the target weight in each ring around each query point."""

    def __init__(self, points: np.ndarray, sq_radii: np.ndarray):
        # Store each axis contiguously, because distances are summed one axis at a time.
        self.by_axis = np.array(points.T, float, order="C")
        self.sq_radii = sq_radii
        # The last ring is an overflow bucket for anything beyond the largest radius.
        self.counts = np.zeros((len(sq_radii) + 1, len(points)), np.int64)

    def add(self, query: np.ndarray, sq_dist: np.ndarray, weight: int) -> None:
        self.counts[self.sq_radii.searchsorted(sq_dist), query] += weight

    def add_whole(
        self,
        query: np.ndarray,
        min_sq_dist: np.ndarray,
        max_sq_dist: np.ndarray,
        weight: int,
    ) -> np.ndarray:
        """Count a group where it fits one ring; return indices of queries where it spans more."""
        bounds = self.sq_radii[:, None]
        is_straddling = ((min_sq_dist <= bounds) & (bounds < max_sq_dist)).any(axis=0)
        (contained,) = (~is_straddling & (max_sq_dist <= self.sq_radii[-1])).nonzero()
        if len(contained):
            self.add(query[contained], max_sq_dist[contained], weight)
        return is_straddling.nonzero()[0]

    def add_leaf(
        self,
        query: np.ndarray,
        min_sq_dist: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Count a leaf's points individually. Queries must be in ascending distance from its box.

        Distances are estimated with a matrix product. They are recomputed exactly for any query
        with an estimate within the error tolerance of a radius.
        """
        query_coords = self.by_axis.take(query, 1)
        estimates, scale, tolerance = rough_sq_distances(targets, query_coords)
        (weighted_idx,) = (weights != 1).nonzero()
        extra_weights = (weights[weighted_idx] - 1).astype(
            np.float32 if weights.sum() < 2**24 else float
        )
        for ring, n_in_range in enumerate(
            min_sq_dist.searchsorted(self.sq_radii, side="right")
        ):
            if not n_in_range:
                continue
            bound = self.sq_radii[ring]
            ring_estimates = estimates[:, :n_in_range]
            # No estimate is much above 2, so clamp the bound to avoid float32 overflow.
            scaled_bound = min(float(bound) / scale, 4.0)
            inside = ring_estimates < scaled_bound - tolerance
            outside = ring_estimates > scaled_bound + tolerance
            (ambiguous,) = (~(inside | outside).all(axis=0)).nonzero()
            if len(ambiguous):
                inside[:, ambiguous] = (
                    sq_distances(query_coords.T[ambiguous, None], targets).T <= bound
                )
            byte_mask = inside.view(np.uint8)
            n_within = (
                extra_weights @ byte_mask[weighted_idx].astype(extra_weights.dtype)
            ).astype(np.int64)
            # Summing as uint8 is fastest; take 255 rows at a time to avoid overflow.
            for start in range(0, len(byte_mask), 255):
                n_within += np.add.reduce(
                    byte_mask[start : start + 255], dtype=np.uint8
                )
            np.add.at(self.counts[ring], query[:n_in_range], n_within)
            np.subtract.at(self.counts[ring + 1], query[:n_in_range], n_within)

    def descend(
        self, tree: BoundingBoxTree, leaf_weights: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Count nodes contained in one ring, and yield each leaf that straddles a boundary once.

        Each leaf is yielded with the affected queries and their squared distances to its box.
        """
        weights = tree.totals(leaf_weights)
        stack = [(1, np.arange(self.by_axis.shape[1]), self.by_axis)]
        while stack:
            node, query, by_axis = stack.pop()
            min_sq_dist, max_sq_dist = tree.sq_to_sides(by_axis, node)
            straddling = self.add_whole(query, min_sq_dist, max_sq_dist, weights[node])
            if len(straddling) and node >= tree.n_leaves:
                yield node - tree.n_leaves, query[straddling], min_sq_dist[straddling]
            elif len(straddling):
                if len(straddling) < len(query):
                    query = query[straddling]
                    by_axis = by_axis.take(straddling, 1)
                stack += [(2 * node + 1, query, by_axis), (2 * node, query, by_axis)]

    def within(self) -> np.ndarray:
        """Return the cumulative ring weights, with one column per radius."""
        return self.counts[:-1].cumsum(axis=0).T


def count_within_locally(
    points: np.ndarray, targets: np.ndarray, weights: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    """Return weighted target counts as ``counts[point, radius]``, searching duplicates once."""
    distinct_idx, inverse_idx = distinct_positions(points)
    rings = RingCounts(points[distinct_idx], sq_radii)
    members, is_valid = leaf_members(
        targets, LEAF_POINTS * min(targets.shape[1], 4) ** 2
    )
    leaf_coords = targets[members].astype(float, copy=False)
    weights = weights[members] * is_valid
    tree = BoundingBoxTree(
        leaf_coords.min(axis=1), leaf_coords.max(axis=1), members[:, 0], members[:, 0]
    )
    for leaf, query, min_sq_dist in rings.descend(tree, weights.sum(axis=1)):
        order = min_sq_dist.argsort()
        for start in range(0, len(order), QUERIES_PER_PRODUCT):
            batch_idx = order[start : start + QUERIES_PER_PRODUCT]
            rings.add_leaf(
                query[batch_idx],
                min_sq_dist[batch_idx],
                leaf_coords[leaf],
                weights[leaf],
            )
    return rings.within()[inverse_idx]


def count_within(
    queries: DataFrame, targets: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Return ``(id, radius, n_within)``, the target count for each query and inclusive radius.

    A query that is also a target counts itself, and one with no targets in range gets 0. Query ids
    must be unique. Target ids are ignored, so every duplicate row is counted. Targets at the same
    position are pre-aggregated into one weighted row to avoid hot keys.

    The queries are read more than once, so persist them if they are costly to compute.
    """
    if (
        not radii
        or not all(a < b for a, b in pairwise([*radii, math.inf]))
        or radii[0] < 0
    ):
        raise ValueError(
            f"radii must be finite, not negative and ascending, got {radii}"
        )
    require_checkpoint_dir(queries.sparkSession)
    sq_radii = np.array([sq_radius(float(radius)) for radius in radii])
    count_cols = [f"within_{i}" for i in range(len(radii))]
    schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in ["id", *count_cols])
    )
    queries = queries.select("id", "vec")
    positions = (
        targets.groupBy("vec")
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"id": F.monotonically_increasing_id(), "tag": F.lit(0).cast("long")}
        )
        .checkpoint()
    )
    n_positions, dimension = positions.agg(F.count("*"), F.max(F.size("vec"))).first()

    def count_block(
        query_block: pa.Table, target_block: pa.Table
    ) -> Iterator[pa.Table]:
        weights = target_block["weight"].to_numpy()
        counts = count_within_locally(
            coordinates(query_block), coordinates(target_block), weights, sq_radii
        )
        yield pa.table([query_block["id"], *counts.T], schema.names)

    def count_partitioned() -> DataFrame:
        desired_blocks = n_positions // (
            FEWEST_TILES * block_rows(queries.sparkSession)
        )
        n_blocks = max(min(desired_blocks, TILE_COORDINATES // max(dimension, 4)), 1)
        return _count_in_cells(queries, positions, sq_radii, n_blocks, schema)

    if n_positions:
        partial_counts = map_with_targets(
            queries, positions, count_block, schema, instead_of_tiles=count_partitioned
        )
    else:
        partial_counts = queries.select(
            "id", *(F.lit(0).alias(name) for name in count_cols)
        )
    per_radius = [
        F.struct(F.lit(float(radius)).alias("radius"), F.sum(name).alias("n_within"))
        for radius, name in zip(radii, count_cols)
    ]
    total_counts = partial_counts.groupBy("id").agg(
        F.array(*per_radius).alias("counts")
    )
    return total_counts.select("id", F.inline("counts"))


def _count_in_cells(
    queries: DataFrame,
    positions: DataFrame,
    sq_radii: np.ndarray,
    n_blocks: int,
    schema: StructType,
) -> DataFrame:
    """Return one row of counts per query. Each task handles about ``n_blocks`` blocks per input.

    Each chunk of queries sends one packed matrix to every cell that straddles a ring boundary, and
    gets one back. However many cells a query visits, it has its own row only in input and output.
    """
    size = n_blocks * block_rows(queries.sparkSession)
    partitioned_targets, cells = partition_into_cells(positions, size=size)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, size):
            rows = rows.sort_by([("cell", "ascending"), ("slice", "ascending")])
            starts = group_starts(rows["cell"], rows["slice"])
            keys = {
                name: rows[name].to_numpy()[starts] for name in ("id", "cell", "slice")
            }
            weights = rows["weight"].to_numpy()
            matrices = np.split(
                np.column_stack([weights, coordinates(rows)]), starts[1:]
            )
            yield from pack_matrices(
                matrices, **keys, weight=np.add.reduceat(weights, starts)
            ).to_batches()

    def process_requests(
        request_block: pa.Table, target_block: pa.Table
    ) -> Iterator[pa.Table]:
        query_matrix, target_matrix = (
            np.concatenate([*unpack_matrices(table)])
            for table in (request_block, target_block)
        )
        weights = target_matrix[:, 0].astype(np.int64)
        counts = count_within_locally(
            query_matrix[:, 1:], target_matrix[:, 1:], weights, sq_radii
        )
        ends = request_block["n_rows"].to_numpy().cumsum()
        matrices = np.split(np.column_stack([query_matrix[:, 0], counts]), ends[:-1])
        yield pack_matrices(matrices, id=request_block["id"].to_numpy())

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, ids = np.zeros((len(sq_radii), size)), []
        for batch in batches:
            ids.append(batch["query_ids"].flatten())
            for matrix in unpack_matrices(batch):
                totals[:, matrix[:, 0].astype(np.intp)] += matrix[:, 1:].T
        ids = pa.concat_arrays(ids)
        yield pa.record_batch(
            [ids, *totals[:, : len(ids)].astype(np.int64)], schema.names
        )

    packed_targets = partitioned_targets.mapInArrow(
        pack_partition, f"{ROUTING_KEY_SCHEMA}, weight long, {PACKED_MATRIX_SCHEMA}"
    ).checkpoint()
    routed = _route_queries(queries, packed_targets, cells, sq_radii, size).checkpoint()
    is_request = F.col("cell").isNotNull()
    requests = routed.filter(is_request).drop("query_ids")
    return (
        map_in_cells(
            requests,
            packed_targets,
            process_requests,
            f"id long, {PACKED_MATRIX_SCHEMA}",
            F.col("n_rows") / n_blocks,
        )
        .withColumn("query_ids", F.array().cast("array<long>"))
        .unionByName(routed.filter(~is_request).drop("cell", "slice"))
        .groupBy("id")
        .applyInArrow(sum_partial_counts, schema)
    )


def _route_queries(
    queries: DataFrame,
    packed_targets: DataFrame,
    cells: CellIndex,
    sq_radii: np.ndarray,
    size: int,
) -> DataFrame:
    """Route each chunk of queries to cells as packed matrices, with ``id`` identifying the chunk.

    Each slice of a cell that straddles a ring boundary gets a row with the chunk-local indices and
    coordinates of the affected queries. One more row, with a null cell, holds all indices, the
    counts from fully contained cells, and the ``query_ids``.
    """
    totals = packed_targets.groupBy("cell").sum("weight").toArrow()
    weights = np.zeros(cells.boxes.n_leaves, np.int64)
    weights[totals[0].to_numpy()] = totals[1].to_numpy()

    def build_batches(
        chunk_id: int, entries: list[tuple], ids: pa.Array
    ) -> list[pa.RecordBatch]:
        cell, slice_no, matrices = zip(*entries)
        rows = pack_matrices(
            matrices, id=[chunk_id] * len(cell), cell=cell, slice=slice_no
        )
        id_lists = pa.ListArray.from_arrays([0] + [len(ids)] * len(rows), ids)
        return rows.append_column("query_ids", id_lists).to_batches()

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, size):
            rings = RingCounts(coordinates(rows), sq_radii)
            chunk_id = rows["row_no"][0].as_py()
            ids = rows["id"].combine_chunks()
            buffer, n_buffered = [], 0
            for cell, query, _ in rings.descend(cells.boxes, weights):
                query_coords = rings.by_axis.take(query, 1).T
                min_dist, max_dist = cells.ball_reach(query_coords, cell)
                straddling = rings.add_whole(
                    query, min_dist * min_dist, max_dist * max_dist, weights[cell]
                )
                if len(straddling):
                    query_matrix = np.column_stack([query, query_coords])[straddling]
                    for slice_no in range(cells.n_slices[cell]):
                        if n_buffered >= size:
                            yield from build_batches(chunk_id, buffer, ids[:0])
                            buffer, n_buffered = [], 0
                        buffer.append((cell, slice_no, query_matrix))
                        n_buffered += len(straddling)
            contained_counts = np.column_stack([np.arange(len(rows)), rings.within()])
            yield from build_batches(
                chunk_id, [(None, None, contained_counts), *buffer], ids
            )

    row_no = F.monotonically_increasing_id().alias("row_no")
    numbered = queries.select(F.col("id").cast("long"), "vec", row_no)
    return numbered.mapInArrow(
        route_partition,
        f"{ROUTING_KEY_SCHEMA}, {PACKED_MATRIX_SCHEMA}, query_ids array<long>",
    )
