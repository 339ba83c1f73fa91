"""Streaming jobs for coverage alerts, diameters, k-center clustering and diverse subsets.

Except for alerts, each job maintains a fixed-size summary instead of storing every point. Adding a
point to a summary is idempotent, so duplicate rows and replayed batches need no tracking.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    coordinates,
    first_n_indices_per_group,
    deduplicate_and_sort_by_id,
    nearest,
    sq_distances,
    farthest_first_indices,
)
from tallyspan.functions.columns import has_finite_coordinates, is_valid_vector
from tallyspan.operators.blocks import summarize_sets
from tallyspan.operators.distances import distances_to_set, with_nearest_center
from tallyspan.operators.matching import greedy_matching
from tallyspan.operators.traversal import CELLS_PER_CENTER, farthest_first, grid_summary
from tallyspan.plans.diversity import improve_by_swaps
from tallyspan.sources.folders import VersionedFolder, create_output_dir

PICKUPS_SCHEMA = "pickup_id long, picked_at timestamp_ntz, lat double, lon double"

# With 12 directions, one is within 7.5 degrees of the diameter, and cos(7.5 degrees) > 0.99.
N_DIRECTIONS = 12

# Number of summary clusters for each of the k diverse vectors to select.
CLUSTERS_PER_PICK = 16


def stream_coverage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    max_dist: float = 0.15,
) -> DataFrame:
    """Append one row to ``alerts`` for each pickup farther than ``max_dist`` from every depot.

    Each batch is anti-joined against the existing alerts, which handles both duplicate pickups and
    replayed batches with no extra state. Duplicates share the same ``picked_at``, so the table is
    partitioned by its week (0 if null), and each batch reads only the partitions that its own
    alerts fall in.
    """
    output_dir = output_dir or create_output_dir(spark, "alert-stream")
    path = f"{output_dir}/alerts"
    schema = "pickup_id long, nearest_depot_id long, dist double, week long"
    empty_df = spark.createDataFrame([], schema).limit(0)
    empty_df.write.mode("ignore").partitionBy("week").parquet(path)
    week = F.coalesce(
        F.floor(F.unix_date(F.col("picked_at").cast("date")) / 7), F.lit(0)
    )
    depots = (
        spark.read.parquet(f"{data_dir}/depots.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("depot_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )
    points = (
        spark.readStream.schema(PICKUPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{pickups.parquet}}")
        .filter(has_finite_coordinates())
        .select(
            F.col("pickup_id").alias("id"),
            F.array("lat", "lon").alias("vec"),
            week.alias("week"),
        )
    )

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = (
            with_nearest_center(batch, depots)
            .select(
                F.col("id").alias("pickup_id"),
                F.col("center_id").alias("nearest_depot_id"),
                F.sqrt("sq_dist").alias("dist"),
                "week",
            )
            .filter(F.col("dist") > max_dist)
            .distinct()
            .persist()
        )
        try:
            weeks = [row.week for row in alerts.select("week").distinct().collect()]
            existing = (
                spark.read.schema(schema)
                .parquet(path)
                .filter(F.col("week").isin(weeks))
            )
            inserts = alerts.join(existing, "pickup_id", "left_anti")
            inserts.hint("rebalance", "week").write.mode("append").partitionBy(
                "week"
            ).parquet(path)
        finally:
            alerts.unpersist()

    (
        points.writeStream.foreachBatch(append_alerts)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(schema).parquet(path).drop("week")


def stream_daily_diameter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Approximate the diameter of each day's pickups to within 1% and write it to ``diameters``.

    The state for each day holds the two extreme points along each projection direction. The
    estimate is the largest distance among those pairs.
    """
    output_dir = output_dir or create_output_dir(spark, "diameter-stream")
    output = VersionedFolder(spark, output_dir)
    extremes = []
    for direction_idx in range(N_DIRECTIONS):
        angle = math.pi * direction_idx / N_DIRECTIONS
        projection = F.col("lat") * math.cos(angle) + F.col("lon") * math.sin(angle)
        # Break ties by id so the two extremes differ whenever a day has at least two pickups.
        point = F.struct(projection.alias("along"), "pickup_id", "lat", "lon")
        extremes.append(F.struct(F.min(point).alias("low"), F.max(point).alias("high")))
    daily_extremes = (
        spark.readStream.schema(PICKUPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{pickups.parquet}}")
        .filter(has_finite_coordinates() & F.col("picked_at").isNotNull())
        .groupBy(F.to_date("picked_at").alias("picked_on"))
        .agg(F.array(*extremes).alias("extremes"))
    )

    def write_diameters(batch: DataFrame, batch_id: int) -> None:
        low_id = F.col("low.pickup_id")
        high_id = F.col("high.pickup_id")
        d_lat = F.col("high.lat") - F.col("low.lat")
        d_lon = F.col("high.lon") - F.col("low.lon")
        pair = F.struct(
            F.sqrt(d_lat * d_lat + d_lon * d_lon).alias("diameter"),
            F.when(low_id != high_id, F.least(low_id, high_id)).alias("id_a"),
            F.when(low_id != high_id, F.greatest(low_id, high_id)).alias("id_b"),
        )
        diameters = (
            batch.select("picked_on", F.inline("extremes"))
            .groupBy("picked_on")
            .agg(F.max(pair).alias("widest"))
            .select("picked_on", "widest.id_a", "widest.id_b", "widest.diameter")
        )
        with output.new_version() as version:
            diameters.write.parquet(f"{version}/diameters")

    (
        daily_extremes.writeStream.outputMode("complete")
        .foreachBatch(write_diameters)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "picked_on date, id_a long, id_b long, diameter double"
    if version := output.current():
        return spark.read.schema(schema).parquet(f"{version}/diameters")
    return spark.createDataFrame([], schema)


def stream_k_center(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    k: int = 100,
) -> DataFrame:
    """Maintain at most ``k`` ``centers`` that cover all pickups seen so far.

    Each batch is merged into the stored grid ``summary``, from which the centers are recomputed.
    The summary is independent of arrival order, so the covering radius is always within a factor
    of 3 of the optimum.
    """
    output_dir = output_dir or create_output_dir(spark, "center-stream")
    output = VersionedFolder(spark, output_dir)
    points = (
        spark.readStream.schema(PICKUPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{pickups.parquet}}")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )

    def update_centers(batch: DataFrame, batch_id: int) -> None:
        if prev_version := output.current():
            prev_summary = spark.read.parquet(f"{prev_version}/summary")
            batch = batch.unionByName(prev_summary, allowMissingColumns=True)
        summary = grid_summary(batch, CELLS_PER_CENTER * k)
        with output.new_version() as version:
            summary.write.parquet(f"{version}/summary")
            centers = farthest_first(
                spark.read.parquet(f"{version}/summary"), k
            ).select(
                F.col("id").alias("pickup_id"),
                F.col("vec")[0].alias("lat"),
                F.col("vec")[1].alias("lon"),
            )
            centers.write.parquet(f"{version}/centers")

    (
        points.writeStream.foreachBatch(update_centers)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "pickup_id long, lat double, lon double"
    if version := output.current():
        return spark.read.schema(schema).parquet(f"{version}/centers")
    return spark.createDataFrame([], schema)


def stream_diverse_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    k: int = 8,
    dimension: int = 32,
) -> DataFrame:
    """Maintain a diverse subset of ``k`` feature vectors from a stream in the ``choice`` table.

    The ``summary`` is a coreset of farthest-first centers with up to ``k`` delegates per cluster,
    because the optimal subset may need several points from one outlying cluster (Ceccarello,
    Pietracaprina, Pucci and Upfal, 2017). It adapts to data drift. After each batch, the subset is
    selected by greedy matching on the summary and refined by swap-based local search; the previous
    subset is reused if it scores higher.

    In high dimensions, no fixed-size summary can guarantee an approximation ratio for every input.
    The subset is therefore stored with an ``upper_bound`` on the mean pairwise distance of any
    ``k`` points seen so far, which bounds the optimality gap.
    """
    output_dir = output_dir or create_output_dir(spark, "diversity-stream")
    output = VersionedFolder(spark, output_dir)
    points = (
        spark.readStream.schema("vec_id long, vec array<double>")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{feature_vectors.parquet}}")
        .filter(is_valid_vector("vec", dimension))
        .toDF("id", "vec")
    )

    def select_delegates(table: pa.Table) -> pa.Table:
        table = deduplicate_and_sort_by_id(table)
        matrix = coordinates(table)
        center_indices, _ = farthest_first_indices(matrix, CLUSTERS_PER_PICK * k)
        cluster_ids, _ = nearest(matrix, matrix[center_indices])
        # Rank each cluster's center first, then its points farthest from the mean of all centers.
        priority = sq_distances(matrix, matrix[center_indices].mean(axis=0))
        priority[center_indices] = np.inf
        order = np.argsort(-priority, kind="stable")
        return table.take(order[first_n_indices_per_group(cluster_ids[order], k)])

    def update_subset(batch: DataFrame, batch_id: int) -> None:
        candidates, prev_rows = batch, []
        if prev_version := output.current():
            candidates = batch.union(spark.read.parquet(f"{prev_version}/summary"))
            prev_df = spark.read.parquet(f"{prev_version}/choice").withColumnRenamed(
                "vec_id", "id"
            )
            prev_rows = prev_df.collect()
        summary = summarize_sets(candidates, select_delegates).checkpoint()
        if summary.isEmpty():
            return
        subset = improve_by_swaps(summary, greedy_matching(summary, k))
        if len(prev_rows) == k > 1 and prev_rows[0].avg_dist > subset.first().avg_dist:
            subset = improve_by_swaps(summary, prev_df)

        # Bound the k largest distances from the subset's centroid over all points. For points in
        # earlier batches, the distance can grow by at most the distance the centroid has moved.
        centroid = coordinates(subset.toArrow()).mean(axis=0)
        centroid_df = spark.createDataFrame(
            [(0, centroid.tolist())], "id long, vec array<double>"
        )
        farthest_rows = (
            distances_to_set(batch, centroid_df).orderBy(F.desc("sq_dist")).take(k)
        )
        radii = [math.sqrt(row.sq_dist) for row in farthest_rows]
        if prev_rows:
            radii += [
                r + math.dist(prev_rows[0].middle, centroid) for r in prev_rows[0].reach
            ]
        radii = np.sort(radii)[-k:]
        # Mean squared pairwise distance is twice the sample variance, which the squared radii
        # bound. By the triangle inequality, a pair's distance is also at most the sum of its radii.
        rms_bound = math.sqrt(2 * np.square(radii).sum() / max(len(radii) - 1, 1))
        bound = {
            "middle": centroid,
            "reach": radii,
            "upper_bound": min(rms_bound, 2 * radii.mean()),
        }
        subset = subset.withColumns(
            {name: F.lit(value) for name, value in bound.items()}
        )

        with output.new_version() as version:
            summary.write.parquet(f"{version}/summary")
            subset.withColumnRenamed("id", "vec_id").coalesce(1).write.parquet(
                f"{version}/choice"
            )

    (
        points.writeStream.foreachBatch(update_subset)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "slot long, vec_id long, avg_dist double"
    if version := output.current():
        return spark.read.schema(schema).parquet(f"{version}/choice")
    return spark.createDataFrame([], schema)
