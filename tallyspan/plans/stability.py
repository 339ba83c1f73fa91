"""Measure clustering stability across random seeds and select the best seed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import coordinates, nearest
from tallyspan.functions.columns import DEFAULT_SEED, random_sort_key, is_valid_vector
from tallyspan.operators.blocks import map_with_targets, split_sets
from tallyspan.operators.traversal import farthest_first
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)


def compare_seeds(
    points: DataFrame, k: int, n_groups: int, seeds: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``points`` with each seed and return a report and the best seed's centers.

    For each seed, farthest-first traversal selects ``k`` centers from the coresets of the groups
    ``id mod n_groups``. Each point is assigned to its nearest center, with ties going to the one
    selected first. The report has columns ``(seed, radius, is_best, agreement)``. The best seed has
    the smallest radius, with ties going to the lowest seed. ``agreement`` is the Rand index against
    the best seed: the fraction of point pairs that both clusterings group or both separate.

    Each pass over the points handles all seeds, and pair counts come from a contingency table of
    cluster assignments. IDs must be unique. Persist ``points`` if it is expensive to compute.
    """
    if n_groups < 1 or not seeds:
        raise ValueError("need n_groups >= 1 and at least one seed")
    require_checkpoint_dir(points.sparkSession)
    points = points.select("id", "vec")
    seed_col = F.explode(F.lit(sorted(set(seeds))).cast("array<long>")).alias("seed")
    seeded = points.select(
        seed_col, F.pmod("id", n_groups).alias("group_no"), "id", "vec"
    )
    start_order = random_sort_key("id", F.col("seed"))
    coresets = farthest_first(
        seeded, k, ["seed", "group_no"], start_order=start_order
    ).checkpoint()
    centers = farthest_first(
        coresets, k, ["seed"], start_order=start_order
    ).checkpoint()
    targets_df = centers.select("seed", F.col("pick").alias("id"), "vec")

    def assign(
        batch: pa.Table, targets: pa.Table
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        matrix = coordinates(batch)
        center_sets = split_sets(targets, ["seed"])
        return {
            seed: nearest(matrix, coordinates(group)) for (seed,), group in center_sets
        }

    def compute_radii(batch: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        for seed, (_, sq_dist) in assign(batch, targets).items():
            yield pa.table({"seed": [seed], "sq_dist": [sq_dist.max()]})

    schema = "seed long, sq_dist double"
    radii = (
        map_with_targets(points, targets_df, compute_radii, schema, whole_sets=True)
        .groupBy("seed")
        .agg(F.sqrt(F.max("sq_dist")).alias("radius"))
        .checkpoint()
    )
    (best_seed,) = radii.agg(F.min_by("seed", F.struct("radius", "seed"))).first()

    def count_overlaps(batch: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        assignments = assign(batch, targets)
        for seed, (labels, _) in assignments.items():
            cell_ids, counts = np.unique(
                labels * k + assignments[best_seed][0], return_counts=True
            )
            columns = [np.full(len(counts), seed), cell_ids // k, cell_ids % k, counts]
            yield pa.table(columns, ["seed", "own", "best", "n"])

    # A pair is discordant if its points share a cluster in exactly one of the two clusterings.
    row_total, col_total = (
        F.sum("n").over(Window.partitionBy("seed", c)) for c in ("own", "best")
    )
    schema = "seed long, own long, best long, n long"
    n, n_points = F.col("n"), F.sum("n")
    rand_indices = (
        map_with_targets(points, targets_df, count_overlaps, schema, whole_sets=True)
        .groupBy("seed", "own", "best")
        .agg(n_points.cast("double").alias("n"))
        .withColumn("at_odds", n * (row_total + col_total - 2 * n))
        .groupBy("seed")
        .agg(
            (1 - F.try_divide(F.sum("at_odds"), n_points * (n_points - 1))).alias(
                "agreement"
            )
        )
    )
    is_best = F.col("seed") == F.lit(best_seed).cast("long")
    report = radii.withColumn("is_best", is_best).join(rand_indices, "seed")
    return report, centers.filter(is_best).select("seed", "pick", "id", "vec")


def cluster_seed_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 12,
    n_groups: int = 16,
    seeds: Sequence[int] = range(DEFAULT_SEED, DEFAULT_SEED + 8),
    dimension: int = 32,
) -> DataFrame:
    """Cluster the feature vectors with several seeds and write the best seed's ``centers``.

    Low ``agreement`` indicates that the clusters depend on the seed rather than on the data.
    """
    output = VersionedFolder(
        spark, output_dir or create_output_dir(spark, "seed-stability")
    )
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    report, centers = compare_seeds(points, k, n_groups, seeds)
    with output.new_version() as version_dir:
        centers.withColumnRenamed("id", "vec_id").write.parquet(
            f"{version_dir}/centers"
        )
    return report
