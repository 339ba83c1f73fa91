"""Partition a point set into compact cells of bounded size, so that a search scans only a few.

A k-d tree is built from a sample, and every point is then assigned to a leaf. The bounds used for
pruning are computed from all points, so the sample affects only how balanced the cells are.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspan.functions.arrays import coordinates, distinct_positions, sq_distances
from tallyspan.functions.batches import expand_ranges
from tallyspan.functions.boxes import BoundingBoxTree, leaf_bounds, median_splits
from tallyspan.operators.blocks import (
    MAX_BROADCAST_BYTES,
    MeasureFn,
    block_rows,
    chunks,
    map_tiles,
)
from tallyspan.operators.joins import join_lookup_table
from tallyspan.sources.folders import checkpoint_and_count, require_checkpoint_dir

SAMPLES_PER_CELL = 32

# Bounding balls are padded by a relative tolerance for rounding and an absolute one for underflow
# when squaring, so that floating-point error cannot prune a valid result.
BALL_ROUNDING, BALL_UNDERFLOW = 1e-9, 1e-150

PairingFn = Callable[[DataFrame, DataFrame], DataFrame]


class CellIndex(NamedTuple):
    """Per-cell metadata shared with every task: bounding box, bounding ball and slice count."""

    boxes: BoundingBoxTree
    middles: np.ndarray
    radii: np.ndarray
    n_slices: np.ndarray

    def slices_of(
        self, cell_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``cell_ids``, repeated once per slice, and the matching slice ids."""
        return expand_ranges(np.zeros_like(cell_ids), self.n_slices[cell_ids])

    def tree_of_middles(self) -> BoundingBoxTree:
        """Return a copy of the tree with each cell's bounding box collapsed to the cell center."""
        leaves = slice(self.boxes.n_leaves, None)
        return BoundingBoxTree(
            self.middles,
            self.middles,
            self.boxes.least[leaves],
            self.boxes.greatest[leaves],
        )

    def ball_reach(
        self, points: np.ndarray, cell_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds from each point to the points of its paired cell.

        In high dimensions a bounding box is very loose, so the bounding ball gives a tighter bound.
        """
        dist = np.sqrt(sq_distances(points, self.middles[cell_ids]))
        radius = self.radii[cell_ids]
        radius = radius + (dist + radius) * BALL_ROUNDING + BALL_UNDERFLOW
        return np.fmax(dist - radius, 0.0), dist + radius


def partition_into_cells(
    points: DataFrame,
    prune_fn: Callable[[pa.Table], pa.Table] = lambda rows: rows,
    tags_apart: bool = False,
    size: int | None = None,
) -> tuple[DataFrame, CellIndex]:
    """Add ``cell`` and ``slice`` to ``points``, which must be non-empty and have a BIGINT ``tag``.

    A cell holds up to about half a block. The cell count is capped so that the sample fits in a
    broadcast (131,072 cells in four dimensions). A cell that still exceeds a block is
    hash-partitioned into slices numbered from 0, and slice 0 is never empty. ``prune_fn`` may drop
    points that no search needs from each chunk, such as duplicate positions, which no split can
    separate. With ``tags_apart``, each tag is a separate set that shares cells only at its
    boundaries. ``size`` overrides the configured block size.
    """
    spark = points.sparkSession
    require_checkpoint_dir(spark)
    size = size or block_rows(spark)
    n_points, dimension = points.agg(F.count("*"), F.max(F.size("vec"))).first()
    max_cells = max(MAX_BROADCAST_BYTES // (8 * dimension * SAMPLES_PER_CELL), 1)
    depth = min(
        math.ceil(2 * n_points / size - 1).bit_length(), max_cells.bit_length() - 1
    )

    n_sampled = SAMPLES_PER_CELL << depth
    sampled = points.select("vec", "tag").sample(min(n_sampled / n_points, 1.0), seed=0)
    sampled = sampled.limit(2 * n_sampled).toArrow()

    def get_set_keys(rows: pa.Table) -> np.ndarray:
        return rows["tag"].to_numpy() if tags_apart else np.zeros(len(rows), np.int64)

    set_ids = np.unique(get_set_keys(sampled), return_inverse=True)[1]
    sampled = sampled.take(
        distinct_positions(np.column_stack([coordinates(sampled), set_ids]))[0]
    )
    sample_coords, depth = coordinates(sampled), min(
        depth, len(sampled).bit_length() - 1
    )
    order, splits = median_splits(sample_coords, depth, get_set_keys(sampled))
    bounds = leaf_bounds(len(sample_coords), depth)
    centers = (
        np.add.reduceat(sample_coords[order], bounds[:-1]) / np.diff(bounds)[:, None]
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(prune_fn, chunks(batches, size)):
            coords = coordinates(chunk)
            cell_ids = splits.leaf_of(coords, get_set_keys(chunk))
            new_columns = [cell_ids, np.sqrt(sq_distances(coords, centers[cell_ids]))]
            yield from pa.table([*chunk.columns, *new_columns], col_names).to_batches()

    schema = points.schema.toNullable().add("cell", "long").add("off_middle", "double")
    col_names = schema.names
    assigned_df = points.mapInArrow(assign_cells, schema).checkpoint()

    coord_cols = [F.col("vec")[axis] for axis in range(dimension)]
    cell_stats = assigned_df.groupBy("cell").agg(
        F.array(*map(F.min, coord_cols)).alias("low"),
        F.array(*map(F.max, coord_cols)).alias("high"),
        F.min("tag").alias("least"),
        F.max("tag").alias("greatest"),
        F.max("off_middle").alias("radius"),
        F.ceil(F.count("*") / size).alias("n_slices"),
        F.min("id").alias("first_id"),
    )
    cell_stats = cell_stats.toArrow()

    def get_cell_stat(name: str, fill_value: float) -> np.ndarray:
        is_corner = name in ("low", "high")
        stat = (
            coordinates(pa.table({"vec": cell_stats[name]}))
            if is_corner
            else cell_stats[name]
        )
        values = np.full((2**depth, dimension) if is_corner else 2**depth, fill_value)
        values[cell_stats["cell"].to_numpy()] = stat
        return values

    tag_limits = np.iinfo(np.int64)
    boxes = BoundingBoxTree(
        get_cell_stat("low", math.inf),
        get_cell_stat("high", -math.inf),
        get_cell_stat("least", tag_limits.max),
        get_cell_stat("greatest", tag_limits.min),
    )
    index = CellIndex(
        boxes, centers, get_cell_stat("radius", 0.0), get_cell_stat("n_slices", 0)
    )
    slice_id = F.lit(0).cast("long")
    if index.n_slices.max() > 1:
        slice_counts = spark.createDataFrame(
            cell_stats.select(["cell", "n_slices", "first_id"])
        )
        assigned_df = assigned_df.join(F.broadcast(slice_counts), "cell")
        hash_bucket = F.pmod(F.xxhash64("id"), "n_slices")
        slice_id = F.when(F.col("id") == F.col("first_id"), slice_id).otherwise(
            hash_bucket
        )
    return assigned_df.select(*points.columns, "cell", slice_id.alias("slice")), index


def map_in_cells(
    queries: DataFrame,
    points: DataFrame,
    measure_fn: MeasureFn,
    schema: StructType | str,
    points_per_row: Column | int = 1,
) -> DataFrame:
    """Apply ``measure_fn(queries, points)`` to the rows that share a ``cell`` and ``slice``.

    If a slice has many queries, they are split into blocks by id and the slice is copied to each.
    """
    queries = queries.withColumn("place", F.col("id"))
    task_id = F.col("cell") + F.col("slice")
    by = ["cell", "slice"]
    return map_tiles(
        queries,
        points,
        measure_fn,
        schema,
        by,
        first_task=task_id,
        points_per_row=points_per_row,
    )


def index_large_sets(
    points: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    cell_join: PairingFn,
    tile_join: PairingFn,
) -> DataFrame | None:
    """Apply ``cell_join`` to sets with more than a block of targets, and ``tile_join`` to the rest.

    A small set has only one block of targets, so an index would not help. All large sets share one
    tree, and ``cell_join`` receives both sides with a BIGINT ``set_no`` to distinguish the sets.
    Without ``by``, the whole table is treated as one large set. Returns None if no set is large.
    """
    spark = points.sparkSession
    require_checkpoint_dir(spark)
    if not by:
        single_set_id = F.lit(0).cast("long")
        return cell_join(
            *(side.withColumn("set_no", single_set_id) for side in (points, targets))
        )

    # Wrapping the join key in a struct makes the join null-safe.
    key = F.struct(*by).alias("set_key")
    row_id = F.monotonically_increasing_id()
    large_sets = targets.groupBy(key).count().filter(F.col("count") > block_rows(spark))
    large_sets, n_large = checkpoint_and_count(
        large_sets.select("set_key", row_id.alias("set_no"))
    )
    if not n_large:
        return None

    def with_set_no(side: DataFrame) -> DataFrame:
        keyed = side.select("*", key, row_id.alias("set_place")).checkpoint()
        joined = join_lookup_table(
            keyed, large_sets, ["set_key"], "left", salt_by="set_place"
        )
        return joined.drop("set_key", "set_place")

    sides = [with_set_no(points), with_set_no(targets)]
    is_large = F.col("set_no").isNotNull()
    small_set_results = tile_join(
        *(side.filter(~is_large).drop("set_no") for side in sides)
    )
    return small_set_results.unionByName(
        cell_join(*(side.filter(is_large) for side in sides))
    )
