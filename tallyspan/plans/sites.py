"""Facility location and assignment jobs that minimize the total distance to the pickups.

The jobs in ``plans.centers`` minimize the maximum distance. These weight all points equally, so
outliers have little effect. Pickups are deduplicated and must have finite coordinates to count.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.columns import has_finite_coordinates
from tallyspan.operators.distances import with_nearest_center
from tallyspan.operators.facilities import (
    select_best_moves,
    locate_facilities,
    evaluate_moves,
)
from tallyspan.operators.medians import WARM_START_POINTS, k_median
from tallyspan.operators.transport import assign_with_capacity
from tallyspan.operators.traversal import grid_summary
from tallyspan.sources.folders import require_checkpoint_dir


def _load_positions(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Load the rows with finite coordinates as deduplicated ``(id, vec)`` points."""
    valid_rows = (
        spark.read.parquet(path)
        .filter(has_finite_coordinates())
        .select(id_column, "lat", "lon")
    )
    return (
        valid_rows.distinct().select(id_column, F.array("lat", "lon")).toDF("id", "vec")
    )


def k_median_sites(
    spark: SparkSession, data_dir: str, k: int = 12, min_gain: float = 0.001
) -> DataFrame:
    """Select ``k`` candidate sites that approximately minimize the total distance to the pickups.

    The result is a local optimum: no single swap reduces the total by more than the fraction
    ``min_gain``. Each site is returned with the count and total distance of its assigned pickups.
    """
    require_checkpoint_dir(spark)
    points = _load_positions(
        spark, f"{data_dir}/pickups.parquet", "pickup_id"
    ).checkpoint()
    candidates = _load_positions(
        spark, f"{data_dir}/site_plans.parquet", "site_id"
    ).checkpoint()
    warm_start_summary = grid_summary(points, WARM_START_POINTS)
    return _build_site_report(
        points, k_median(points, candidates, k, min_gain, warm_start_summary)
    )


def facility_location_sites(
    spark: SparkSession,
    data_dir: str,
    min_saving: float = 0.0002,
    min_gain: float = 0.01,
) -> DataFrame:
    """Select candidate sites by uncapacitated facility location, without fixing their number.

    The opening cost is ``min_saving`` times the pickup count, so a site stays open only if it
    reduces the mean distance by about ``min_saving``. No single close, open or swap move saves more
    than ``min_gain`` times the opening cost. The output schema matches ``k_median_sites``.
    """
    require_checkpoint_dir(spark)
    points = _load_positions(
        spark, f"{data_dir}/pickups.parquet", "pickup_id"
    ).checkpoint()
    candidates = _load_positions(
        spark, f"{data_dir}/site_plans.parquet", "site_id"
    ).checkpoint()
    opening_cost = min_saving * max(points.count(), 1)
    warm_start_summary = grid_summary(points, WARM_START_POINTS)
    sites = locate_facilities(
        points, candidates, opening_cost, min_gain, warm_start_summary
    )
    return _build_site_report(points, sites)


def depot_relocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of closing each depot and the best candidate site to relocate it to.

    Both are measured as the change in total distance from all pickups to their nearest depot, with
    the other depots fixed; a negative ``moving_change`` is a saving. Candidates are deduplicated by
    position, keeping the smallest id. Returns no rows if there are no pickups.
    """
    points = _load_positions(spark, f"{data_dir}/pickups.parquet", "pickup_id")
    depots = _load_positions(spark, f"{data_dir}/depots.parquet", "depot_id")
    candidates = _load_positions(spark, f"{data_dir}/site_plans.parquet", "site_id")
    distinct_candidates = candidates.groupBy("vec").agg(F.min("id").alias("id"))
    moves = select_best_moves(evaluate_moves(points, depots, distinct_candidates))
    return moves.withColumnsRenamed({"closed_id": "depot_id", "opened_id": "site_id"})


def _build_site_report(points: DataFrame, sites: DataFrame) -> DataFrame:
    site_stats = (
        with_nearest_center(points, sites)
        .groupBy(F.col("center_id").alias("id"))
        .agg(F.count("*").alias("n_points"), F.sum(F.sqrt("sq_dist")).alias("sum_dist"))
    )
    # The unpartitioned windows are safe because they contain only the open sites.
    return (
        sites.join(site_stats, "id", "left")
        .fillna(0, ["n_points", "sum_dist"])
        .select(
            F.row_number().over(Window.orderBy("id")).cast("long").alias("slot"),
            F.col("id").alias("site_id"),
            "n_points",
            "sum_dist",
            F.sum("n_points").over(Window.partitionBy()).alias("total_points"),
        )
    )


def capacitated_assignment(
    spark: SparkSession, data_dir: str, headroom: float = 1.25, tolerance: float = 0.01
) -> DataFrame:
    """Assign every pickup to a depot, minimizing total distance subject to depot capacity.

    The capacity is ``headroom`` times the mean number of pickups per depot, rounded up. The total
    distance is guaranteed to be within relative ``tolerance`` of the constrained optimum.
    """
    require_checkpoint_dir(spark)
    points = _load_positions(
        spark, f"{data_dir}/pickups.parquet", "pickup_id"
    ).checkpoint()
    depots = _load_positions(spark, f"{data_dir}/depots.parquet", "depot_id")
    capacity = math.ceil(
        Fraction(str(headroom)) * points.count() / max(depots.count(), 1)
    )
    return assign_with_capacity(points, depots, capacity, tolerance).select(
        F.col("id").alias("pickup_id"),
        F.col("center_id").alias("assigned_depot_id"),
        "dist",
        F.lit(capacity).cast("long").alias("capacity"),
    )
