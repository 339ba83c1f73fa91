"""Point-to-target distances and pairwise distances within groups of points.

Spark handles partitioning, shuffling and aggregation, while NumPy computes the distances. Spark's
higher-order array functions are interpreted and are several times slower, even after accounting
for the cost of transferring data to Python.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspan.functions.arrays import (
    MATRIX_CELLS,
    coordinates,
    distinct_positions,
    nearest,
    matmul_error_bound,
    sq_distances,
    stacked_sq_distances,
)
from tallyspan.functions.batches import group_starts, stack_by_size, rebatch_by_key
from tallyspan.operators.blocks import block_rows, count_blocks, map_with_targets
from tallyspan.operators.cells import index_large_sets
from tallyspan.operators.joins import join_lookup_table
from tallyspan.operators.neighbors import farthest_neighbors, nearest_neighbors

# Groups up to this size are not worth splitting across tasks for pairwise computation.
MIN_PAIR_BLOCK_ROWS = 2048

# Groups up to this size are stacked and processed in vectorized batches.
STACKED_SET_ROWS = 64

# A squared distance estimate this many times its error bound is accurate to about ten digits.
ERROR_BOUND_MULTIPLIER = 1e9

# Points per band, sized so the distance matrix of two bands stays in CPU cache during aggregation.
BAND_ROWS = 384


def with_nearest_center(
    points: DataFrame,
    centers: DataFrame,
    by: Sequence[str] = (),
    farthest: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``center_id`` and ``sq_dist`` for the nearest (or farthest) center in each point's group.

    ``carry`` lists additional center columns to include. Ties are broken by the smallest center id.
    Points in groups without centers are dropped. Every other input row, including duplicates,
    produces exactly one output row.

    Centers are broadcast if they fit in one block. Otherwise each point is shuffled once to its
    group's centers or, if those span several blocks, routed to a few of them by a spatial index.
    """
    points = points.withColumn("row_no", F.monotonically_increasing_id())
    center_df = centers.select(
        F.col("id").alias("center_id"), *carry, F.lit(0.0).alias("sq_dist")
    )
    schema = StructType([*points.schema, *center_df.schema]).toNullable()
    output_cols = schema.names

    def assign_centers(rows: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        center_idx, sq_dist = nearest(coordinates(rows), coordinates(targets), farthest)
        matched_centers = targets.select(["id", *carry]).take(center_idx)
        yield pa.table([*rows.columns, *matched_centers.columns, sq_dist], output_cols)

    def merge_blocks(partial_df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            -F.col("sq_dist") if farthest else F.col("sq_dist"), "center_id"
        )
        best = F.min_by(F.struct(*output_cols), sort_key)
        return partial_df.groupBy("row_no").agg(best.alias("best")).select("best.*")

    def assign_tiled(
        df: DataFrame, targets: DataFrame, **options: Callable
    ) -> DataFrame:
        return map_with_targets(
            df, targets, assign_centers, schema, by, merge_blocks, **options
        )

    def assign_indexed(df: DataFrame, targets: DataFrame) -> DataFrame:
        return _center_by_index(df, targets, farthest, carry).select(output_cols)

    def dispatch_by_group_size() -> DataFrame | None:
        return index_large_sets(points, centers, by, assign_indexed, assign_tiled)

    centers = centers.select(*by, "id", "vec", *carry)
    return assign_tiled(points, centers, instead_of_tiles=dispatch_by_group_size).drop(
        "row_no"
    )


def _center_by_index(
    points: DataFrame, centers: DataFrame, farthest: bool, carry: Sequence[str]
) -> DataFrame:
    points = points.checkpoint()
    centers = centers.dropDuplicates(["set_no", "id"]).checkpoint()
    queries = points.select("row_no", "set_no", "vec").toDF("id", "tag", "vec")
    targets = centers.select("id", "set_no", "vec").toDF("id", "tag", "vec")
    matches = (farthest_neighbors if farthest else nearest_neighbors)(
        queries, targets, 1, "same"
    )
    join_keys = ["set_no", "center_id"]
    matches = matches.select("id", "tag", "neighbor_id", "sq_dist").toDF(
        "row_no", *join_keys, "sq_dist"
    )
    if carry:
        center_attrs = centers.select("set_no", F.col("id").alias("center_id"), *carry)
        matches = join_lookup_table(
            matches.checkpoint(), center_attrs, join_keys, salt_by="row_no"
        )
    return points.join(matches.drop("set_no"), "row_no")


def distances_to_set(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``(id, probe_id, sq_dist)`` for every combination of point and probe."""

    def compute_distances(rows: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        coords = np.asfortranarray(coordinates(rows))
        for probe_id, probe in zip(targets["id"], coordinates(targets)):
            yield pa.table(
                {
                    "id": rows["id"],
                    "probe_id": pa.repeat(probe_id, len(rows)),
                    "sq_dist": sq_distances(coords, probe),
                }
            )

    schema = "id long, probe_id long, sq_dist double"
    return map_with_targets(
        points.select("id", "vec"),
        probes.select("id", "vec"),
        compute_distances,
        schema,
    )


def pair_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, id_a, id_b, dist)`` for each unordered pair in a group, with ``id_a < id_b``.

    The output is quadratic in the group size, so use this only when individual pairs are needed.
    ``pair_statistics`` and ``greedy_matching`` reduce pairs without materializing them.
    """
    schema = points.select(*by).schema.toNullable()
    schema.add("id_a", "long").add("id_b", "long").add("dist", "double")

    def compute_stack_pairs(rows: pa.Table, stack: np.ndarray) -> pa.Table:
        a, b = np.triu_indices(stack.shape[1], 1)
        ids = rows["id"].to_numpy()[stack]
        return pa.table(
            {
                **{name: rows[name].take(stack[:, a].ravel()) for name in by},
                "id_a": np.minimum(ids[:, a], ids[:, b]).ravel(),
                "id_b": np.maximum(ids[:, a], ids[:, b]).ravel(),
                "dist": np.sqrt(stacked_sq_distances(rows, stack)[:, a, b]).ravel(),
            }
        )

    def compute_tile_pairs(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        left, right = _split_tile(tile)
        if not (len(left) and len(right)):
            return
        left_ids = left["id"].to_numpy()
        right_ids = right["id"].to_numpy()
        left_points = coordinates(left)
        right_points = np.asfortranarray(coordinates(right))
        step = max(MATRIX_CELLS // len(right), 1)
        for start in range(0, len(left), step):
            ids = left_ids[start : start + step, None]
            mask = (ids < right_ids) | (left is not right)
            sq_dist = sq_distances(
                left_points[start : start + step, None], right_points
            )[mask]
            yield pa.record_batch(
                {
                    **{name: pa.repeat(left[name][0], len(sq_dist)) for name in by},
                    "id_a": np.minimum(ids, right_ids)[mask],
                    "id_b": np.maximum(ids, right_ids)[mask],
                    "dist": np.sqrt(sq_dist),
                }
            )

    return _map_tiles(points, by, compute_stack_pairs, compute_tile_pairs, schema)


def pair_statistics(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact ``(*by, n_points, n_pairs, avg_dist, min_dist, diameter)`` for each group.

    The computation is quadratic, but each tile is pre-aggregated to one row, so pairs are never
    shuffled. If there are no pairs, the mean and minimum are null and the diameter is 0.
    """
    schema = points.select(*by).schema.toNullable().add("n_points", "long")
    schema.add("total", "double").add("smallest", "double").add("largest", "double")

    def aggregate_stack(rows: pa.Table, stack: np.ndarray) -> pa.Table:
        a, b = np.triu_indices(stack.shape[1], 1)
        dist = np.sqrt(stacked_sq_distances(rows, stack)[:, a, b])
        return pa.table(
            {
                **{name: rows[name].take(stack[:, 0]) for name in by},
                "n_points": np.full(len(stack), stack.shape[1]),
                "total": dist.sum(axis=1),
                "smallest": dist.min(axis=1, initial=math.inf),
                "largest": dist.max(axis=1, initial=0.0),
            }
        )

    def aggregate_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        left, right = _split_tile(tile)
        total, min_dist, max_dist = 0.0, math.inf, 0.0
        if len(left) and len(right):
            total, min_dist, max_dist = _distance_totals(left, right)
        yield pa.record_batch(
            {
                **{name: pa.repeat(tile[name][0], 1) for name in by},
                "n_points": [len(tile) if left is right else 0],
                "total": [total],
                "smallest": [min_dist],
                "largest": [max_dist],
            }
        )

    n_points = F.coalesce(F.sum("n_points"), F.lit(0))
    n_pairs = F.shiftright(n_points * (n_points - 1), 1)
    return (
        _map_tiles(points, by, aggregate_stack, aggregate_tile, schema)
        .groupBy(*by)
        .agg(
            n_points.alias("n_points"),
            n_pairs.alias("n_pairs"),
            F.try_divide(F.sum("total"), n_pairs).alias("avg_dist"),
            F.when(n_pairs > 0, F.min("smallest")).alias("min_dist"),
            F.coalesce(F.max("largest"), F.lit(0.0)).alias("diameter"),
        )
    )


def _map_tiles(
    points: DataFrame,
    by: Sequence[str],
    stack_func: Callable[[pa.Table, np.ndarray], pa.Table],
    tile_func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Process each pair once, using ``stack_func`` for small groups and ``tile_func`` otherwise.

    Each group is hash-partitioned into blocks, and a tile is a pair of blocks ``low <= high``.
    Every point is replicated once per block, so a group uses only enough blocks to fit in memory
    or to give each shuffle partition a few tiles. Ids must be unique within a group.
    """
    spark = points.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_block_rows = block_rows(spark)
    min_block_rows = min(MIN_PAIR_BLOCK_ROWS, max_block_rows)

    points = count_blocks(points, by, min_block_rows).attach(points, "most_blocks")
    max_blocks = F.col("most_blocks")
    min_blocks = F.ceil(max_blocks * min_block_rows / max_block_rows)
    n_blocks = F.greatest(
        min_blocks, F.least(max_blocks, F.lit(math.isqrt(8 * n_partitions)))
    )

    tile_keys = [*by, "low", "high"]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, tile_keys, max_block_rows):
            starts = group_starts(*rows.select(tile_keys).columns)
            sizes = np.diff(starts, append=len(rows))
            is_diagonal = (rows["low"].to_numpy() == rows["high"].to_numpy())[starts]
            is_small = is_diagonal & (sizes <= STACKED_SET_ROWS)
            for stack in stack_by_size(starts[is_small], sizes[is_small]):
                yield from stack_func(rows, stack).to_batches()
            for start, size in zip(starts[~is_small], sizes[~is_small]):
                yield from tile_func(rows.slice(start, size))

    # Assign a group's tiles to consecutive partitions to avoid skew from hash collisions.
    tile_idx = F.shiftright(F.col("high") * (F.col("high") + 1), 1) + F.col("low")
    return (
        points.select(*by, "id", "vec", n_blocks.alias("n_blocks"))
        .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn(
            "task", F.pmod(F.hash(F.lit(0), *by) + tile_idx, n_partitions).cast("int")
        )
        .drop("n_blocks", "other")
        .repartitionById(n_partitions, "task")
        .sortWithinPartitions(tile_keys)
        .mapInArrow(map_partition, schema)
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a tile's two blocks, or the same object twice if a block is paired with itself."""
    if tile["low"][0] == tile["high"][0]:
        return tile, tile
    is_low = pc.equal(tile["block"], tile["low"])
    return tile.filter(is_low), tile.filter(pc.invert(is_low))


class _Band(NamedTuple):
    """A small batch of distinct points. ``a.as_rows @ b.as_columns`` estimates squared distances.

    An estimate is considered accurate if it exceeds the sum of both points' ``floors`` thresholds.
    """

    points: np.ndarray
    copies: np.ndarray
    as_rows: np.ndarray
    as_columns: np.ndarray
    floors: np.ndarray
    highest_floor: float


def _distance_totals(left: pa.Table, right: pa.Table) -> tuple[float, float, float]:
    """Return the sum, minimum and maximum of the pairwise distances in one tile."""
    # Rounding error grows with distance from the origin. Center on the median, which is robust to
    # outliers.
    origin = np.median(coordinates(right), axis=0)
    bands = list(_split_into_bands(left, origin))
    if left is right:
        band_pairs = combinations_with_replacement(bands, 2)
    else:
        band_pairs = product(bands, _split_into_bands(right, origin))

    total, max_sq = 0.0, 0.0
    min_sq = (
        0.0
        if left is right and any(band.copies.max() > 1 for band in bands)
        else math.inf
    )
    buffer = np.empty(BAND_ROWS**2)
    for a, b in band_pairs:
        sq_dist = buffer[: len(a.points) * len(b.points)].reshape(len(a.points), -1)
        np.matmul(a.as_rows, b.as_columns, out=sq_dist)
        if a is b:
            np.fill_diagonal(sq_dist, math.inf)
        band_min_sq = sq_dist.min()
        if not band_min_sq > a.highest_floor + b.highest_floor:
            _recompute_short_distances(sq_dist, a, b)
            band_min_sq = sq_dist.min()
        if a is b:
            np.fill_diagonal(sq_dist, 0.0)
        min_sq = min(min_sq, band_min_sq)
        max_sq = max(max_sq, sq_dist.max())
        subtotal = a.copies @ (np.sqrt(sq_dist, out=sq_dist) @ b.copies)
        total += subtotal / 2 if a is b else subtotal
    return total, math.sqrt(min_sq), math.sqrt(max_sq)


def _split_into_bands(rows: pa.Table, origin: np.ndarray) -> Iterator[_Band]:
    """Deduplicate a block's coordinates and split them into bands."""
    points, counts = _weighted_positions(rows)
    if points.shape[1] != len(origin):
        raise ValueError(
            f"points differ in dimension: {points.shape[1]} and {len(origin)}"
        )
    for start in range(0, len(points), BAND_ROWS):
        chunk = slice(start, start + BAND_ROWS)
        centered = points[chunk] - origin
        sq_norms = np.einsum("ij,ij->i", centered, centered)
        ones = np.ones(len(centered))
        as_rows = np.column_stack([centered, sq_norms, ones])
        as_columns = np.vstack([-2 * centered.T, ones, sq_norms])
        thresholds = ERROR_BOUND_MULTIPLIER * matmul_error_bound(len(origin)) * sq_norms
        yield _Band(
            points[chunk],
            counts[chunk],
            as_rows,
            as_columns,
            thresholds,
            thresholds.max(),
        )


def _recompute_short_distances(sq_dist: np.ndarray, a: _Band, b: _Band) -> None:
    """Recompute very short distances exactly, in place, as the matrix product loses precision."""
    is_accurate = sq_dist > a.floors[:, None] + b.floors
    if a is b:
        np.fill_diagonal(is_accurate, True)
    recompute_idx = np.flatnonzero(~is_accurate)
    step = max(MATRIX_CELLS // a.points.shape[1], 1)
    for start in range(0, len(recompute_idx), step):
        i, j = np.divmod(recompute_idx[start : start + step], len(b.points))
        sq_dist[i, j] = sq_distances(a.points[i], b.points[j])


def _weighted_positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct coordinates and the number of points at each."""
    points = coordinates(rows)
    first_idx, inverse_idx = distinct_positions(points)
    return points[first_idx], np.bincount(inverse_idx).astype(float)
