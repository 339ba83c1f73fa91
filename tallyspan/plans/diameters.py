"""Compute the diameter (largest pairwise distance) of a point set, exactly and by two estimates.

In 2D, the farthest point from any point is a convex hull vertex, and a hull vertex of the full set
is also one of any subset that contains it. The pickup jobs therefore pre-filter to hull vertices
within each task. In other dimensions ``greedy_matching`` does its own pruning.
"""

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    coordinates,
    distinct_positions,
    first_n_indices_per_group,
    deduplicate_and_sort_by_id,
    nearest,
)
from tallyspan.functions.columns import (
    DEFAULT_SEED,
    random_sort_key,
    has_finite_coordinates,
    is_valid_vector,
)
from tallyspan.operators.blocks import (
    block_rows,
    chunks,
    map_with_targets,
    set_numbers,
    split_sets,
)
from tallyspan.operators.distances import (
    distances_to_set,
    with_nearest_center,
    pair_statistics,
)
from tallyspan.operators.matching import greedy_matching
from tallyspan.operators.traversal import farthest_first
from tallyspan.sources.folders import require_checkpoint_dir
from tallyspan.sources.loaders import parse_point_lines

# Smaller sets skip hull filtering, since too many of their points are vertices for it to help.
MIN_HULL_POINTS = 24


def diameter_report(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return ``(method, n_points, max_distance, seconds)`` for three diameter algorithms.

    ``exact`` is the true diameter. ``sampled`` is the largest distance from any point to one of
    ``k`` sampled points, and ``k_center`` is the diameter of ``k`` farthest-first centers. Both
    estimates are at least half the diameter; for ``k_center`` this requires ``k >= 2``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = points.sparkSession
    require_checkpoint_dir(spark)

    def compute_max_sq_dist(chunk: pa.Table, sample: pa.Table) -> Iterator[pa.Table]:
        _, sq_dist = nearest(coordinates(chunk), coordinates(sample), farthest=True)
        yield pa.table({"sq_dist": [sq_dist.max()]})

    points = points.select("id", "vec").persist()
    try:
        n_points = points.count()
        timestamps = [time.perf_counter()]

        # For the farthest pair, the mean pairwise distance equals the diameter.
        (exact,) = greedy_matching(points, 2).agg(F.max("avg_dist")).first()
        timestamps.append(time.perf_counter())

        sample = (
            points.withColumn("draw", random_sort_key("id", seed))
            .orderBy("draw")
            .limit(k)
        )
        chunk_maxima = map_with_targets(
            points, sample, compute_max_sq_dist, "sq_dist double"
        )
        (sampled,) = chunk_maxima.agg(F.sqrt(F.max("sq_dist"))).first()
        timestamps.append(time.perf_counter())

        centers = farthest_first(
            points, k, start_order=random_sort_key("id", seed)
        ).checkpoint()
        (k_center,) = greedy_matching(centers, 2).agg(F.max("avg_dist")).first()
        timestamps.append(time.perf_counter())
    finally:
        points.unpersist()

    report = {
        "method": ["exact", "sampled", "k_center"],
        "n_points": [n_points] * 3,
        "max_distance": [exact or 0.0, sampled or 0.0, k_center or 0.0],
        "seconds": np.diff(timestamps),
    }
    return spark.createDataFrame(pa.table(report))


def diameter_report_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    dimension: int = 4,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the diameter report for ``point_lines``; ``tallyspan diameter`` prints it for files."""
    lines = spark.read.parquet(f"{data_dir}/point_lines.parquet")
    points = (
        parse_point_lines(lines, dimension, strict)
        .filter(F.col("status") == "ok")
        .select(F.col("line_id").alias("id"), "vec")
    )
    return diameter_report(points, k, seed).drop("seconds")


def diameter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact diameter and farthest pair of all pickups, including outliers."""
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )
    n_points = points.select("id").distinct().count()
    pair = greedy_matching(_filter_hull_vertices(points), 2).filter(
        F.col("avg_dist").isNotNull()
    )
    return pair.agg(
        F.lit(n_points).cast("long").alias("n_points"),
        F.coalesce(F.max("avg_dist"), F.lit(0.0)).alias("diameter"),
        F.min("id").alias("id_a"),
        F.max("id").alias("id_b"),
    )


def diameter_per_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact diameter of each depot's pickups. A null ``depot_id`` is its own group."""
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(
            "depot_id",
            F.col("pickup_id").alias("id"),
            F.array("lat", "lon").alias("vec"),
        )
    )
    point_counts = points.groupBy("depot_id").agg(
        F.count_distinct("id").alias("n_points")
    )
    pairs = (
        greedy_matching(_filter_hull_vertices(points, ["depot_id"]), 2, ["depot_id"])
        .filter(F.col("avg_dist").isNotNull())
        .groupBy(
            F.col("depot_id").alias("pair_of"), F.col("avg_dist").alias("diameter")
        )
        .agg(F.min("id").alias("id_a"), F.max("id").alias("id_b"))
    )
    return (
        point_counts.join(pairs, F.col("depot_id").eqNullSafe(F.col("pair_of")), "left")
        .fillna(0.0, ["diameter"])
        .select("depot_id", "n_points", "diameter", "id_a", "id_b")
    )


def diameter_sampled(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the diameter from ``k`` random feature vectors and the point farthest from each.

    By the triangle inequality every ``dist`` is at least half the diameter.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    sample = (
        points.withColumn("draw", random_sort_key("id", seed)).orderBy("draw").limit(k)
    )
    farthest = (
        distances_to_set(points, sample)
        .groupBy(F.col("probe_id").alias("sample_id"))
        .agg(
            F.min_by("id", F.struct(-F.col("sq_dist"), "id")).alias("farthest_id"),
            F.sqrt(F.max("sq_dist")).alias("dist"),
        )
    )
    # Unpartitioned windows are safe here: there is one row for each of the k sampled points.
    return farthest.select(
        F.row_number().over(Window.orderBy("sample_id")).cast("long").alias("slot"),
        "sample_id",
        "farthest_id",
        "dist",
        F.max("dist").over(Window.partitionBy()).alias("estimate"),
    )


def diameter_k_center(
    spark: SparkSession,
    data_dir: str,
    k: int = 32,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bound the diameter of the feature vectors using ``k`` farthest-first centers.

    The centers are a subset of the points, so ``center_diameter`` is a lower bound. Every point is
    within ``radius`` of a center, so ``upper_bound`` is ``center_diameter + 2 * radius``.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    # Select one extra center: its distance is the covering radius of the first k.
    centers = farthest_first(
        points, k + 1, start_order=random_sort_key("id", seed)
    ).checkpoint()
    next_center = centers.filter(F.col("pick") > k).first()
    radius = next_center.dist if next_center else 0.0
    return pair_statistics(centers.filter(F.col("pick") <= k)).select(
        F.col("n_points").alias("n_centers"),
        F.col("diameter").alias("center_diameter"),
        F.lit(radius).alias("radius"),
        (F.col("diameter") + 2 * radius).alias("upper_bound"),
    )


def farthest_neighbor_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farthest neighbor of each pickup, excluding the pickup itself.

    The largest ``dist`` is the diameter, and the smallest identifies the best single center.
    """
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").filter(
        has_finite_coordinates()
    )
    point_cols = [F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec")]

    # Repartition the per-chunk hull vertices into blocks and filter again, until a pass runs on a
    # single block or fails to halve the vertex count.
    vertices = _filter_hull_vertices(pickups.select(point_cols))
    n_vertices = vertices.count()
    while True:
        n_blocks = n_vertices // block_rows(spark) + 1
        vertices = _filter_hull_vertices(vertices.repartition(n_blocks, "id"))
        n_before = n_vertices
        n_vertices = vertices.count()
        if n_blocks == 1 or n_vertices > n_before / 2:
            break

    # A point matches itself only if all points coincide and it has the smallest id. In that case,
    # fall back to the second smallest id, if there is one.
    smallest_ids = [
        row.id for row in vertices.select("id").distinct().orderBy("id").take(2)
    ]
    second_id = smallest_ids[1] if len(smallest_ids) == 2 else None
    other_id = F.when(F.col("center_id") != F.col("id"), F.col("center_id")).otherwise(
        second_id
    )

    points = pickups.dropDuplicates(["pickup_id"]).select(point_cols)
    return with_nearest_center(points, vertices, farthest=True).select(
        F.col("id").alias("pickup_id"),
        other_id.alias("farthest_id"),
        F.sqrt("sq_dist").alias("dist"),
    )


def _filter_hull_vertices(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter 2D points to the convex hull vertices of each group within each chunk, and checkpoint.

    If several points coincide at a vertex, the two smallest ids are kept. No shuffle is needed.
    """
    require_checkpoint_dir(points.sparkSession)
    chunk_size = block_rows(points.sparkSession)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_size):
            group_ids = set_numbers(chunk, by)
            in_small_group = np.bincount(group_ids)[group_ids] < MIN_HULL_POINTS
            yield from chunk.filter(in_small_group).to_batches()
            for _, group in split_sets(chunk.filter(~in_small_group), by):
                group = deduplicate_and_sort_by_id(
                    group.filter(_is_hull_vertex(coordinates(group)))
                )
                _, vertex_ids = distinct_positions(coordinates(group))
                yield from group.take(
                    first_n_indices_per_group(vertex_ids, 2)
                ).to_batches()

    return points.mapInArrow(filter_partition, points.schema).checkpoint()


def _is_hull_vertex(xy: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the convex hull vertices, using Quickhull.

    Each edge is split at the point farthest outside it, until no points remain outside.
    """
    # Complex numbers sort by x and then y, so the minimum and maximum are both hull vertices.
    z = xy[:, 0] + 1j * xy[:, 1]
    vertices = [z.min(), z.max()]
    edges = [(vertices[0], vertices[1], z), (vertices[1], vertices[0], z)]
    while edges:
        start, end, candidates = edges.pop()
        edge, offset = end - start, candidates - start
        cross_product = edge.real * offset.imag - edge.imag * offset.real
        is_outside = cross_product > 0
        if is_outside.any():
            candidates = candidates[is_outside]
            vertices.append(candidates[cross_product[is_outside].argmax()])
            edges += [
                (start, vertices[-1], candidates),
                (vertices[-1], end, candidates),
            ]
    vertices = np.unique(vertices)
    return vertices[np.searchsorted(vertices, z)] == z
