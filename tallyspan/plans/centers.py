"""Jobs for k-center selection and clustering.

Most jobs here build on ``farthest_first``. Each pick's distance is the covering radius of the
previous picks, so jobs that report radii request one more pick than they return.
Window functions run over this small set of picks, never over the input points.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import coordinates, nearest, sq_distances
from tallyspan.functions.columns import (
    DEFAULT_SEED,
    random_sort_key,
    has_finite_coordinates,
    is_valid_vector,
    most_frequent,
)
from tallyspan.operators.blocks import block_rows, map_with_targets, summarize_sets
from tallyspan.operators.distances import with_nearest_center, pair_statistics
from tallyspan.operators.ranking import with_running_total
from tallyspan.operators.traversal import CELLS_PER_CENTER, farthest_first, grid_summary
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)

# Trial radii for k-center with outliers, as fractions of the best radius found so far.
TRIAL_SHARES = (0.15, 0.4, 0.7)

# Maximum number of blocks of cells collected for the highest-gain disks in one greedy cover pass.
POOLED_BLOCKS = 16


def k_center_traversal(
    spark: SparkSession,
    data_dir: str,
    k: int = 50,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` well-separated feature vectors, each with its distance to the previous picks."""
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    picks = farthest_first(points, k, start_order=random_sort_key("id", seed))
    return picks.select("pick", F.col("id").alias("vec_id"), "dist")


def k_center_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group feature vectors into ``k`` clusters and report size, radius and most frequent label.

    Each point's center and distance are written to the ``assignments`` table. Ties go to the
    center that was selected first.
    """
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "clusters")
    output = VersionedFolder(spark, output_dir)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec", "label")
    )
    picks = farthest_first(
        points, k, start_order=random_sort_key("id", seed)
    ).checkpoint()
    centers = picks.select("pick", F.col("id").alias("center_id"))

    centers_by_pick = picks.select(
        F.col("pick").alias("id"), "vec", F.col("id").alias("picked_id")
    )
    assignments = with_nearest_center(
        points, centers_by_pick, carry=["picked_id"]
    ).select(
        F.col("id").alias("vec_id"),
        "label",
        F.col("center_id").alias("pick"),
        F.col("picked_id").alias("center_id"),
        F.sqrt("sq_dist").alias("dist"),
    )
    with output.new_version() as version:
        assignments.write.parquet(f"{version}/assignments")

    clusters = (
        spark.read.parquet(f"{version}/assignments")
        .groupBy("pick", "label")
        .agg(F.count("*").alias("cnt"), F.max("dist").alias("radius"))
        .groupBy("pick")
        .agg(
            F.sum("cnt").alias("n_points"),
            F.max("radius").alias("radius"),
            most_frequent("label", "cnt").alias("top_label"),
            F.max(F.when(F.col("label").isNotNull(), F.col("cnt"))).alias("top_cnt"),
        )
    )
    return centers.join(clusters, "pick", "left").fillna(
        0, ["n_points", "radius", "top_cnt"]
    )


def k_center_per_depot(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select ``k`` centers from each depot's pickups, with the covering radius after each pick."""
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(
            "depot_id",
            F.col("pickup_id").alias("id"),
            F.array("lat", "lon").alias("vec"),
        )
    )
    radius = F.lead("dist", default=0.0).over(
        Window.partitionBy("depot_id").orderBy("pick")
    )
    return (
        farthest_first(
            points, k + 1, by=["depot_id"], start_order=random_sort_key("id", seed)
        )
        .select(
            "depot_id", "pick", F.col("id").alias("pickup_id"), radius.alias("radius")
        )
        .filter(F.col("pick") <= k)
    )


def center_count_curve(
    spark: SparkSession, data_dir: str, max_k: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the centers' covering radius, diameter and mean pairwise distance for each ``k``.

    The picks for a smaller ``k`` are a prefix of those for a larger one, so a single traversal
    produces the whole curve. Choose ``k`` at the elbow, where the radius levels off.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )
    picks = (
        farthest_first(points, max_k + 1, start_order=random_sort_key("id", seed))
        .withColumn("radius", F.lead("dist", default=0.0).over(Window.orderBy("pick")))
        .filter(F.col("pick") <= max_k)
        .checkpoint()
    )
    prefixes = picks.withColumn("k", F.explode(F.sequence("pick", F.lit(max_k))))
    return (
        pair_statistics(prefixes, by=["k"])
        .join(picks.select(F.col("pick").alias("k"), "radius"), "k")
        .select("k", "radius", F.col("diameter").alias("center_diameter"), "avg_dist")
    )


def cover_within_radius(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: float = 0.75,
    picks_per_stage: int = 64,
) -> DataFrame:
    """Add farthest-first centers until every pickup is within ``radius`` of a center.

    Each stage appends its picks to the ``centers`` table as a single file. Rerunning with the same
    ``output_dir`` resumes from that table, either after an interruption or with a smaller radius.
    """
    if radius < 0:
        raise ValueError(f"radius must not be negative, got {radius}")
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "cover")
    table_path = f"{output_dir}/centers"
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )
    schema = "pick long, id long, vec array<double>, dist double"
    spark.createDataFrame([], schema).limit(0).write.mode("ignore").parquet(table_path)

    # The last stored pick is the first redundant one. An incomplete stage means no points remain.
    n_expected = 0
    while True:
        stored = spark.read.schema(schema).parquet(table_path)
        n_stored, is_covered = stored.agg(F.count("*"), F.min("dist") <= radius).first()
        if is_covered or n_stored < n_expected:
            break
        centers = stored if n_stored else None
        picks = farthest_first(
            points, picks_per_stage, centers=centers, stop_radius=radius
        )
        picks = picks.withColumn("pick", F.col("pick") + n_stored)
        picks.coalesce(1).write.mode("append").parquet(table_path)
        n_expected = n_stored + picks_per_stage

    radii = stored.select(
        (F.col("pick") - 1).alias("pick"), F.col("dist").alias("radius")
    )
    return (
        stored.filter(F.col("dist").isNull() | (F.col("dist") > radius))
        .join(radii, "pick", "left")
        .fillna(0.0, ["radius"])
        .select("pick", F.col("id").alias("pickup_id"), "radius")
    )


def extend_depots(spark: SparkSession, data_dir: str, n_new: int = 10) -> DataFrame:
    """Add depots one at a time, each at the pickup farthest from its nearest depot.

    ``n_gained`` counts the pickups strictly closer to a new depot than to every previous one.
    If there are no existing depots, the first is placed at the pickup with the smallest id.
    """
    require_checkpoint_dir(spark)
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").filter(
        has_finite_coordinates()
    )
    point_columns = [F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec")]
    points = pickups.select(point_columns)
    distinct_points = pickups.dropDuplicates(["pickup_id"]).select(point_columns)
    depots = (
        spark.read.parquet(f"{data_dir}/depots.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("depot_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )

    if depots.isEmpty():
        picks = farthest_first(points, n_new, start_order=F.col("id"))
        baseline = distinct_points.withColumn("sq_dist", F.lit(math.inf))
    else:
        picks = farthest_first(points, n_new, centers=depots)
        baseline = with_nearest_center(distinct_points, depots)
    picks = picks.checkpoint()

    def count_gains(rows: pa.Table, new_depots: pa.Table) -> Iterator[pa.Table]:
        new_depots = new_depots.sort_by("pick")
        positions = coordinates(rows)
        min_sq_dist = rows["sq_dist"].to_numpy()
        gains = []
        for depot in coordinates(new_depots):
            sq_dist = sq_distances(positions, depot)
            gains.append(np.count_nonzero(sq_dist < min_sq_dist))
            min_sq_dist = np.minimum(min_sq_dist, sq_dist)
        yield pa.table({"pick": new_depots["pick"], "n_gained": gains})

    gains = (
        map_with_targets(
            baseline, picks, count_gains, "pick long, n_gained long", whole_sets=True
        )
        .groupBy("pick")
        .agg(F.sum("n_gained").alias("n_gained"))
    )
    return picks.join(gains, "pick").select(
        "pick", F.col("id").alias("pickup_id"), "dist", "n_gained"
    )


def k_center_large(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Select hundreds of centers for all pickups in one pass, and compute their radius in another.

    The traversal runs on a grid summary, which adds at most one cell diagonal to the radius. The
    resulting radius is at most three times the optimum.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
    )
    candidates = (
        grid_summary(points, CELLS_PER_CENTER * k).select("id", "vec").checkpoint()
    )
    if candidates.count() < k:
        # There are fewer distinct positions than centers, so some centers must share a position.
        candidates = candidates.union(points.distinct().orderBy("id").limit(k))
    centers = farthest_first(candidates, k).checkpoint()

    (radius,) = (
        with_nearest_center(points, centers).agg(F.sqrt(F.max("sq_dist"))).first()
    )
    return centers.select(
        F.row_number().over(Window.orderBy("id")).cast("long").alias("slot"),
        F.col("id").alias("pickup_id"),
        F.lit(radius).cast("double").alias("radius"),
    )


def k_center_with_outliers(
    spark: SparkSession, data_dir: str, k: int = 16, points_per_outlier: int = 1000
) -> DataFrame:
    """Select ``k`` centers covering all but the farthest pickups, so none is wasted on outliers.

    The reported radius is exact and at most three times the optimum. Each iteration targets a third
    of the best radius so far, aggregates the points on a grid scaled to that target, and computes a
    greedy cover. The search ends only when the target is proven infeasible. If an iteration neither
    proves this nor improves the centers, the cell size is halved.
    """
    if k < 1 or points_per_outlier < 2:
        raise ValueError("k must be at least 1, and points_per_outlier at least 2")
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .dropDuplicates(["pickup_id"])
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
        .checkpoint()
    )
    n_points = points.count()
    n_outliers = n_points // points_per_outlier
    center_ids = [
        row.id for row in farthest_first(points, k, start_order=F.col("id")).collect()
    ]
    radius = 0.0
    if n_points > k:
        (radius,) = _radii_without_outliers(points, [center_ids], n_points, n_outliers)

    lower_bound, cells_per_radius = 0.0, 4
    while lower_bound < (target_radius := radius / 3 * (1 - 1e-12)):
        disks = _build_disks(points, target_radius, cells_per_radius).persist()
        covers, n_uncovered = _cover_greedily(disks, target_radius, k)
        if (
            n_uncovered > n_outliers
            or _uncovered_lower_bound(disks, k, n_outliers) > n_outliers
        ):
            lower_bound = target_radius
        disks.unpersist()

        # A cover may use fewer than k centers, so pad it with the previous ones.
        covers = list(
            {tuple(dict.fromkeys(picks + list(center_ids)))[:k] for picks in covers}
        )
        best = min(
            zip(_radii_without_outliers(points, covers, n_points, n_outliers), covers)
        )
        if best[0] < radius:
            radius, center_ids = best
        else:
            cells_per_radius *= 2

    # The unpartitioned window contains only the k centers.
    return points.filter(F.col("id").isin(*center_ids)).select(
        F.row_number().over(Window.orderBy("id")).cast("long").alias("slot"),
        F.col("id").alias("pickup_id"),
        F.lit(n_outliers).cast("long").alias("n_outliers"),
        F.lit(radius).alias("radius"),
    )


def _build_disks(points: DataFrame, radius: float, cells_per_radius: int) -> DataFrame:
    """Return ``(center, member)`` pairs of grid cells that may contain points within ``radius``.

    Each cell has a representative point's ``id``, ``lat`` and ``lon``, its point count as
    ``weight``, and the ``diagonal`` of its points' bounding box. The number of pairs per cell is
    bounded regardless of how many points it contains.
    """
    lat = F.col("vec")[0]
    lon = F.col("vec")[1]
    cell_size = radius / cells_per_radius
    cells = (
        points.groupBy(
            F.rint(lat / cell_size).alias("y"), F.rint(lon / cell_size).alias("x")
        )
        .agg(
            F.struct(
                F.min("id").alias("id"),
                F.min_by(lat, "id").alias("lat"),
                F.min_by(lon, "id").alias("lon"),
                F.count("*").alias("weight"),
                F.hypot(F.max(lat) - F.min(lat), F.max(lon) - F.min(lon)).alias(
                    "diagonal"
                ),
            ).alias("member"),
            F.array(F.min(lat), F.min(lon)).alias("low"),
            F.array(F.max(lat), F.max(lon)).alias("high"),
        )
        # Bucket cells into tiles wider than the radius, so only adjacent tiles need to be joined.
        .withColumns(
            {axis: F.rint(F.col(axis) / (cells_per_radius + 2)) for axis in ("y", "x")}
        )
        .checkpoint()
    )
    centers = cells.withColumnsRenamed(
        {"member": "center", "low": "own_low", "high": "own_high"}
    )
    for axis in ("y", "x"):
        adjacent = F.array_distinct(
            F.array(F.col(axis) - 1, F.col(axis), F.col(axis) + 1)
        )
        centers = centers.withColumn(axis, F.explode(adjacent))
    low, high, own_low, own_high = map(F.col, ["low", "high", "own_low", "own_high"])
    gaps = [
        F.greatest(low[i] - own_high[i], own_low[i] - high[i], F.lit(0.0))
        for i in (0, 1)
    ]
    return (
        centers.join(cells, ["y", "x"])
        .filter(F.hypot(*gaps) <= radius)
        .select("center", "member")
    )


def _cover_greedily(
    disks: DataFrame, radius: float, k: int
) -> tuple[list[list[int]], int]:
    """Select the disk with the most uncovered points ``k`` times, covering an expanded radius.

    If some ``k`` centers achieve ``radius``, then covering three times that radius, plus a margin
    for cell size, leaves only outliers (Charikar, Khuller, Mount and Narasimhan, 2001). Smaller
    cover radii have no guarantee but usually do better, so they are evaluated in the same Spark
    jobs. Returns the centers for each cover radius and the uncovered point count for the largest.

    Each pass scores all disks and collects a bounded pool of those with the highest gain. Gains
    never increase, so selection continues from the pool while its best disk beats all others.
    """
    weight = F.col("member.weight")
    cells = disks.filter(F.col("center.id") == F.col("member.id"))
    (diagonal,) = cells.agg(F.max("member.diagonal")).first()
    cover_radii = [3 * radius * fraction for fraction in TRIAL_SHARES] + [
        3 * radius + 4 * diagonal
    ]
    member = F.col("member.lat"), F.col("member.lon")
    center = F.col("center.lat"), F.col("center.lon")
    in_disk = [_is_within(r / 1.5, member, center) for r in cover_radii[:-1]] + [
        F.lit(True)
    ]

    picks = [[] for _ in cover_radii]
    uncovered = [F.lit(True)] * len(cover_radii)
    active_trials = list(range(len(cover_radii)))
    while active_trials:
        gains = {
            f"gain_{t}": F.when(in_disk[t] & uncovered[t], weight)
            for t in active_trials
        }
        pool, cutoffs = _collect_heaviest_disks(disks, gains)
        for trial, name in zip(list(active_trials), gains):
            for disk in _picks_from_pool(pool, name, cutoffs[name], cover_radii[trial]):
                picks[trial].append(disk["id"])
                uncovered[trial] &= ~_is_within(
                    cover_radii[trial], member, (disk["lat"], disk["lon"])
                )
                if len(picks[trial]) == k:
                    break
            if len(picks[trial]) == k or cutoffs[name] is None:
                active_trials.remove(trial)

    return picks, cells.filter(uncovered[-1]).agg(F.sum(weight)).first()[0] or 0


def _is_within(distance: float, place: tuple, other: tuple) -> Column | np.ndarray:
    """Check whether two ``(lat, lon)`` pairs are within ``distance`` of each other.

    Uses the same arithmetic for columns, arrays and scalars.
    """
    d_lat = place[0] - other[0]
    d_lon = place[1] - other[1]
    return d_lat * d_lat + d_lon * d_lon <= distance * distance


def _collect_heaviest_disks(
    disks: DataFrame, gains: dict[str, Column]
) -> tuple[pa.Table, dict]:
    """Collect the cells of the disks with the highest total for each gain, sorted by disk id.

    Also returns a cutoff for each gain: ``(sum, id)`` of the next-best disk, or None.
    """
    cells = disks.select(
        "center.id",
        "center.lat",
        "center.lon",
        F.col("member.lat").alias("member_lat"),
        F.col("member.lon").alias("member_lon"),
        *(F.coalesce(gain, F.lit(0)).alias(name) for name, gain in gains.items()),
    )
    sums = [F.sum(name).alias(name) for name in gains]
    disk_totals = (
        cells.groupBy("id").agg(F.count("*").alias("n_cells"), *sums).checkpoint()
    )
    max_disk_cells, n_pairs = disk_totals.agg(
        F.max("n_cells"), F.sum("n_cells")
    ).first()
    max_pool_rows = POOLED_BLOCKS * block_rows(disks.sparkSession)
    cutoffs = dict.fromkeys(gains)
    if n_pairs > max_pool_rows:
        top_n = max(max_pool_rows // (max_disk_cells * len(gains)), 1)
        top_ids = set()
        for name in gains:
            ranked = disk_totals.filter(F.col(name) > 0).orderBy(
                F.desc(name), F.desc("id")
            )
            top = ranked.select(name, "id").take(top_n + 1)
            cutoffs[name] = tuple(top.pop()) if len(top) > top_n else None
            top_ids.update(row.id for row in top)
        top_ids = disks.sparkSession.createDataFrame(
            pa.table({"id": np.fromiter(top_ids, "i8")})
        )
        cells = cells.join(F.broadcast(top_ids), "id", "left_semi")
    return cells.toArrow().sort_by("id"), cutoffs


def _picks_from_pool(
    pool: pa.Table, gain_col: str, cutoff: tuple[int, int] | None, cover_radius: float
) -> Iterator[dict]:
    """Yield the highest-gain disk and mark nearby cells covered, until it is below ``cutoff``."""
    pool = pool.filter(pool[gain_col].to_numpy() > 0)
    ids, disk_offsets = np.unique(pool["id"].to_numpy(), return_index=True)
    member_coords = pool["member_lat"].to_numpy(), pool["member_lon"].to_numpy()
    weights = pool[gain_col].to_numpy().copy()
    while weights.any():
        gains = np.add.reduceat(weights, disk_offsets)
        best_idx = len(gains) - 1 - gains[::-1].argmax()
        if cutoff and (gains[best_idx], ids[best_idx]) < cutoff:
            return
        (disk,) = pool.slice(disk_offsets[best_idx], 1).to_pylist()
        yield disk
        weights[_is_within(cover_radius, member_coords, (disk["lat"], disk["lon"]))] = 0


def _uncovered_lower_bound(disks: DataFrame, k: int, n_outliers: int) -> float:
    """Return a lower bound on the number of points left uncovered by any ``k`` disks.

    Builds a fractional packing: each cell gets a fraction of its weight such that no disk's total
    exceeds a limit. Any weight beyond ``k`` times the limit must then be uncovered. Scaling each
    cell by the limit over its largest disk load always gives a feasible packing, and repeating this
    increases the weights. Several limits are tried.
    """
    limits = {f"part_{n}": n * (n_outliers + 1) / k for n in (1, 2, 8, 32, 256)}
    by_disk = Window.partitionBy("center.id")
    by_cell = Window.partitionBy("member.id")
    packing = disks.withColumns({col: F.lit(1.0) for col in limits})
    for _ in range(3):
        packing = packing.withColumns(
            {f"{col}_load": F.sum(col).over(by_disk) for col in limits}
        )
        scales = {
            col: limit / F.max(f"{col}_load").over(by_cell)
            for col, limit in limits.items()
        }
        packing = packing.withColumns(
            {col: F.least("member.weight", F.col(col) * scales[col]) for col in limits}
        )
    bounds = [F.sum(col) * (1 - 1e-9) - k * limit for col, limit in limits.items()]
    cells = packing.filter(F.col("center.id") == F.col("member.id"))
    return cells.agg(F.greatest(*bounds)).first()[0]


def _radii_without_outliers(
    points: DataFrame, choices: Sequence[Sequence[int]], n_points: int, n_outliers: int
) -> list[float]:
    """Return the radius for each set of center ids, excluding the ``n_outliers`` farthest points.

    All sets are evaluated in one pass, and only each task's largest distances are shuffled.
    """
    centers = points.filter(F.col("id").isin(*set().union(*choices)))
    top_n = n_outliers + 1
    block_size = block_rows(points.sparkSession)

    def compute_distances(rows: pa.Table, center_table: pa.Table) -> Iterator[pa.Table]:
        matrix = coordinates(rows)
        ids = center_table["id"].to_numpy()
        for choice_idx, choice in enumerate(choices):
            _, sq_dist = nearest(
                matrix, coordinates(center_table)[np.isin(ids, choice)]
            )
            largest = np.sqrt(
                np.sort(sq_dist)[-top_n:] if top_n <= block_size else sq_dist
            )
            yield pa.table(
                {"choice": np.full(len(largest), choice_idx), "dist": largest}
            )

    schema = "choice long, dist double"
    distances = map_with_targets(
        points, centers, compute_distances, schema, whole_sets=True
    )
    if top_n <= block_size:
        largest = summarize_sets(
            distances,
            lambda rows: rows.sort_by([("dist", "descending")])[:top_n],
            ["choice"],
        )
        return [
            radius
            for _, radius in sorted(largest.groupBy("choice").min("dist").collect())
        ]

    # The outliers do not fit in one block, so rank them among all distances.
    distances = distances.checkpoint()
    return [
        _ranked_distance(
            distances.filter(F.col("choice") == choice_idx), n_points, n_outliers
        )
        for choice_idx in range(len(choices))
    ]


def _ranked_distance(distances: DataFrame, n_points: int, n_outliers: int) -> float:
    """Return the maximum ``dist`` after dropping the top ``n_outliers``, for any outlier count."""
    # Use a quantile sketch to get a safe lower bound, then rank only the tail above it.
    rank_error = 0.0005
    quantile = max(1 - (n_outliers + 1) / n_points - 2 * rank_error, 0.0)
    (lower_bound,) = distances.approxQuantile("dist", [quantile], rank_error)
    tail = distances.filter(F.col("dist") >= lower_bound).groupBy("dist").count()
    ranked = with_running_total(tail, [F.desc("dist")], "count")
    return (
        ranked.filter(F.col("running_total") > n_outliers).agg(F.max("dist")).first()[0]
    )
