"""Sampling and linear-time approximations of all-pairs distance statistics.

All randomness comes from hashing a seed and an id, so results are deterministic across runs and
independent of input partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    MATRIX_CELLS,
    coordinates,
    sq_distances,
    to_vector_column,
)
from tallyspan.functions.columns import (
    DEFAULT_SEED,
    has_finite_coordinates,
    is_valid_vector,
)
from tallyspan.operators.blocks import (
    block_rows,
    chunks,
    count_blocks,
    map_with_targets,
    split_sets,
    summarize_sets,
)
from tallyspan.operators.distances import with_nearest_center
from tallyspan.operators.joins import join_lookup_table
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.folders import require_checkpoint_dir

# Projecting onto 8 directions estimates a length to within 1.3%; 1%-wide bins add at most 1% error.
N_PROJECTIONS = 8
BIN_GROWTH = 1.01

# Sampling a million pairs gives a standard error of at most 0.05 percentile points.
SAMPLED_PAIRS = 1_000_000
POINTS_PER_RING = 16_384

# Each ring's distances are reduced to this many strata, adding at most 0.1 percentile points of
# error.
STRATA_PER_RING = 512

# Each label is summarized by shells (distance buckets of increasing width) around pivot points.
# The pivot count starts at this value and grows until the error bounds are tight enough.
FIRST_PIVOTS = 16
SHELL_GROWTH_FACTOR = 1.4

# The moments of a cell take 9 kB in 32 dimensions, so a whole block of cells would take 600 MB.
CELLS_PER_BATCH = 1024


def sample_rows(df: DataFrame, key: str, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly sample exactly ``k`` rows with distinct ``key`` by taking the smallest key hashes.

    ``DataFrame.sample`` neither returns an exact size nor is stable under repartitioning.
    To reduce the deduplication shuffle, rows are first filtered to a small hash range, which is
    widened if it contains too few keys.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    require_checkpoint_dir(df.sparkSession)
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
    fraction = (2 * k + 20) / max(df.count(), 1)
    while True:
        sample = (
            df.filter(key_hash < fraction)
            .dropDuplicates([key])
            .orderBy(key_hash, key)
            .limit(k)
        )
        sample = sample.checkpoint()
        if fraction >= 1 or sample.count() == k:
            return sample
        fraction *= 16


def sample_k_points(
    spark: SparkSession, data_dir: str, k: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample exactly ``k`` distinct pickups."""
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").filter(
        has_finite_coordinates()
    )
    sample = sample_rows(
        pickups.select("pickup_id", "lat", "lon"), "pickup_id", k, seed
    )

    # The unpartitioned window is safe because it only covers the k sampled rows.
    slot = F.row_number().over(Window.orderBy("pickup_id")).cast("long")
    return sample.select(slot.alias("slot"), "pickup_id", "lat", "lon")


def approx_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean pairwise pickup distance per service, with at most 2.5% error.

    The length of a 2D vector is pi/2 times its mean projected length. In one dimension, the mean
    distance can be computed from a sorted histogram. Bins widen with distance from the service's
    centroid, so outliers have the same relative precision as nearby points. No sampling is used.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select("pickup_id", "service", "lat", "lon")
        .distinct()
        .checkpoint()
    )
    centroids = (
        points.groupBy("service")
        .agg(F.avg("lat").alias("lat0"), F.avg("lon").alias("lon0"))
        .checkpoint()
    )

    # If there are too many services to broadcast, use a shuffle join and salt the skewed keys.
    can_broadcast = centroids.count() <= block_rows(spark)
    if can_broadcast:
        points, centroids = (
            df.withColumn("n_salts", F.lit(1)) for df in (points, centroids)
        )
    else:
        blocks = count_blocks(points, ["service"], block_rows(spark))
        points, centroids = (blocks.attach(df, "n_salts") for df in (points, centroids))
    n_salts = F.col("n_salts")
    origins = centroids.withColumn(
        "origin_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    origins = origins.drop("n_salts").withColumnRenamed("service", "origin_of")
    centered = points.join(
        F.broadcast(origins) if can_broadcast else origins,
        F.col("service").eqNullSafe(F.col("origin_of"))
        & (F.pmod(F.xxhash64("pickup_id"), n_salts) == F.col("origin_salt")),
    )

    angles = [math.pi * i / N_PROJECTIONS for i in range(N_PROJECTIONS)]
    d_lat = F.col("lat") - F.col("lat0")
    d_lon = F.col("lon") - F.col("lon0")
    offsets = F.array(
        *[d_lat * math.cos(angle) + d_lon * math.sin(angle) for angle in angles]
    )
    bin_idx = F.floor(F.log(F.abs("offset")) / math.log(BIN_GROWTH))
    bins = (
        centered.select("service", F.posexplode(offsets).alias("direction", "offset"))
        .groupBy("service", "direction", F.col("offset") > 0, bin_idx)
        .agg(
            F.count("*").alias("n"),
            ((F.min("offset") + F.max("offset")) / 2).alias("middle"),
        )
    )

    # Weight each gap between adjacent bins by the number of pairs with one point on either side.
    projection_window = Window.partitionBy("service", "direction")
    ordered_window = projection_window.orderBy("middle")
    n_points = F.sum("n").over(projection_window)
    n_before = F.sum("n").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("middle") - F.lag("middle").over(ordered_window)
    weighted_gap = gap * n_before * (n_points - n_before)
    weighted_gaps = bins.select(
        "service", n_points.alias("n_points"), weighted_gap.alias("span")
    )

    n_pairs = F.col("n_points") / 2 * (F.col("n_points") - 1)
    total = F.coalesce(F.sum("span"), F.lit(0.0)) * (math.pi / 2 / N_PROJECTIONS)
    estimates = weighted_gaps.groupBy("service", "n_points").agg(total.alias("total"))
    # Round to 7 significant digits so floating-point summation order does not affect the result.
    rounded = F.format_string("%.6e", F.try_divide("total", n_pairs)).try_cast("double")
    return estimates.select("service", "n_points", rounded.alias("approx_avg_dist"))


def approx_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate percentiles of the pairwise distance between feature vectors by sampling pairs.

    Points are hash-partitioned into rings, and each is paired with the next few in its ring. Every
    pair is equally likely, and using all points equally often gives lower variance than independent
    sampling. For small tables, all pairs are evaluated. Each ring splits its sorted distances into
    equal-sized strata and emits only the median and size of each stratum.
    """
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.xxhash64(F.lit(seed), "vec_id").alias("draw"), "vec")
    )
    n_points = points.count()
    n_rings = max(n_points // POINTS_PER_RING, 1)
    pairs_per_point = math.ceil(SAMPLED_PAIRS / max(n_points, 1))

    def summarize_ring_distances(ring: pa.Table) -> pa.Table:
        matrix = coordinates(ring.sort_by("draw"))
        size = len(matrix)
        tiled = np.asfortranarray(np.vstack([matrix, matrix]))
        sq_dist = [np.empty(0)]
        for offset in range(1, min(pairs_per_point, size // 2) + 1):
            # An offset of half the ring size would otherwise count each pair twice.
            n_pairs = offset if 2 * offset == size else size
            sq_dist.append(
                sq_distances(tiled[:n_pairs], tiled[offset : offset + n_pairs])
            )
        dist = np.sqrt(np.sort(np.concatenate(sq_dist)))
        edges = np.unique(np.arange(STRATA_PER_RING + 1) * len(dist) // STRATA_PER_RING)
        return pa.table(
            {"dist": dist[(edges[:-1] + edges[1:]) // 2], "count": np.diff(edges)}
        )

    sample = (
        points.withColumn("ring", F.pmod("draw", n_rings))
        .groupBy("ring")
        .applyInArrow(summarize_ring_distances, "dist double, count long")
        .groupBy("dist")
        .agg(F.sum("count").alias("count"))
    )
    ranked = with_running_total(sample, ["dist"], "count")
    cumulative_pct = 100 * F.col("running_total") / F.col("grand_total")
    quantiles = [
        F.struct(
            F.lit(pct).cast("long").alias("pct"),
            F.lit(math.comb(n_points, 2)).cast("long").alias("n_pairs"),
            F.min(F.when(cumulative_pct >= pct, F.col("dist"))).alias("approx_dist"),
        )
        for pct in percents
    ]
    return ranked.agg(F.array(*quantiles).alias("quantiles")).select(
        F.inline("quantiles")
    )


def approx_label_silhouette(
    spark: SparkSession, data_dir: str, dimension: int = 32, max_error: float = 0.02
) -> DataFrame:
    """Estimate each label's mean silhouette score, a measure of separation from other labels.

    A point's silhouette is ``(b - a) / max(a, b)``, or 0 if undefined, where ``a`` is its mean
    distance to the rest of its label and ``b`` is its mean distance to the nearest other label.
    Per-label summaries give lower and upper bounds on each point's silhouette. They are refined
    until the midpoint of each label's mean bounds is within ``max_error`` of both bounds.
    """
    if max_error < 1e-4:
        raise ValueError(f"max_error must be at least 0.0001, got {max_error}")
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension) & F.col("label").isNotNull())
        .select("label", F.col("vec_id").alias("id"), "vec")
    )
    own_total = F.filter("totals", lambda total: total["label"] == F.col("label"))[0]
    other_totals = F.filter("totals", lambda total: total["label"] != F.col("label"))

    def mean_silhouette(a_bound: str, b_bound: str) -> Column:
        a = F.try_divide(own_total[a_bound], own_total["size"] - 1)
        b = F.array_min(
            F.transform(other_totals, lambda total: total[b_bound] / total["size"])
        )
        return F.avg(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))

    n_pivots = FIRST_PIVOTS
    while True:
        intervals = (
            _bound_total_distances(points, n_pivots, by=[])
            .groupBy("label")
            .agg(
                F.count("*").alias("n_points"),
                mean_silhouette("high", "low").alias("low"),
                mean_silhouette("low", "high").alias("high"),
            )
            .checkpoint()
        )
        if intervals.filter(F.col("high") - F.col("low") > 2 * max_error).isEmpty():
            midpoint = (F.col("low") + F.col("high")) / 2
            return intervals.select(
                "label", "n_points", midpoint.alias("approx_silhouette")
            )
        n_pivots *= 4


def approx_label_medoids(
    spark: SparkSession, data_dir: str, dimension: int = 32, tolerance: float = 0.02
) -> DataFrame:
    """Find each label's approximate medoid: a point with near-minimal mean intra-label distance.

    A per-label summary bounds each point's mean distance. The best candidate is evaluated exactly,
    followed by every candidate whose lower bound is more than ``tolerance`` below that result. If
    too many candidates remain, the summary is refined first. ``avg_dist`` is exact.
    """
    if tolerance < 0:
        raise ValueError(f"tolerance must not be negative, got {tolerance}")
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension) & F.col("label").isNotNull())
        .select("label", F.col("vec_id").alias("id"), "vec")
    )

    def sum_distances(table: pa.Table, candidates: pa.Table) -> Iterator[pa.Table]:
        matrix = np.asfortranarray(coordinates(table))
        totals = [
            np.sqrt(sq_distances(matrix, point)).sum()
            for point in coordinates(candidates)
        ]
        partial_sums = candidates.select(["label", "id"]).append_column(
            "total", pa.array(totals)
        )
        yield partial_sums.append_column(
            "n_points", pa.repeat(len(table), len(candidates))
        )

    def compute_exact_totals(candidates: DataFrame) -> DataFrame:
        schema = "label string, id long, total double, n_points long"
        return (
            map_with_targets(points, candidates, sum_distances, schema, by=["label"])
            .groupBy("label", "id")
            .agg(F.sum("total").alias("total"), F.sum("n_points").alias("n_points"))
        )

    n_pivots = FIRST_PIVOTS
    while True:
        bounds = (
            _bound_total_distances(points, n_pivots, by=["label"])
            .select("id", "vec", F.inline("totals"))
            .checkpoint()
        )
        # Compare in single precision so that floating-point summation order does not break ties.
        sort_key = F.struct(F.col("high").cast("float"), "id")
        best_candidates = bounds.groupBy("label").agg(
            F.min_by("id", sort_key).alias("id"), F.min_by("vec", sort_key).alias("vec")
        )
        best_candidates = compute_exact_totals(best_candidates).checkpoint()
        unpruned = (
            join_lookup_table(
                bounds, best_candidates.select("label", "total"), ["label"]
            )
            .filter((1 + tolerance) * F.col("low") < F.col("total"))
            .groupBy("label", "vec")
            .agg(F.min("id").alias("id"))
            .checkpoint()
        )
        # Evaluating this many candidates costs about as much as a pass with a finer summary.
        if (
            unpruned.groupBy("label")
            .count()
            .filter(F.col("count") > dimension * n_pivots)
            .isEmpty()
        ):
            break
        n_pivots *= 4

    cost = F.struct(F.col("total").cast("float"), "id")
    return (
        best_candidates.union(compute_exact_totals(unpruned))
        .groupBy("label", "n_points")
        .agg(
            F.min_by("id", cost).alias("vec_id"),
            (F.min_by("total", cost) / F.col("n_points")).alias("avg_dist"),
        )
    )


def _summarize_labels(points: DataFrame, n_pivots: int) -> DataFrame:
    """Group each label's points into cells by nearest pivot and distance bucket (``shell``).

    Returns ``(label, id, shell, vec, moments)``, where ``id`` and ``vec`` identify the pivot.
    ``moments`` is the sum of the outer products w w^T, where w = (v, |v|^2, 1) and v is a point's
    offset from the pivot. Outliers and heavily duplicated points, which sampling would miss or
    miscount, get their own cells.
    """
    require_checkpoint_dir(points.sparkSession)
    block_size = block_rows(points.sparkSession)
    cell_keys = ["label", "id", "shell"]
    id_hash = F.xxhash64(F.lit(DEFAULT_SEED), "id")
    pivots = (
        points.groupBy("label", F.pmod(id_hash, n_pivots))
        .agg(F.min_by("id", id_hash).alias("id"), F.min_by("vec", id_hash).alias("vec"))
        .select("label", "id", "vec", F.col("vec").alias("pivot"))
    )
    members = with_nearest_center(points, pivots, by=["label"], carry=["pivot"]).select(
        "label",
        F.col("center_id").alias("id"),
        F.floor(F.log(F.sqrt("sq_dist")) / math.log(SHELL_GROWTH_FACTOR)).alias(
            "shell"
        ),
        "pivot",
        "vec",
    )

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, block_size):
            cell_tables = (table for _, table in split_sets(chunk, cell_keys))
            while cell_batch := list(islice(cell_tables, CELLS_PER_BATCH)):
                yield from compute_moments(cell_batch).combine_chunks().to_batches()

    def compute_moments(cell_batch: list[pa.Table]) -> pa.Table:
        first_rows, moments = [], []
        for table in cell_batch:
            offsets = coordinates(table) - table["pivot"][0].as_py()
            augmented = np.column_stack(
                [offsets, (offsets**2).sum(axis=1), np.ones(len(table))]
            )
            first_rows.append(table[:1])
            moments.append((augmented.T @ augmented).ravel())
        cells = (
            pa.concat_tables(first_rows)
            .select([*cell_keys, "pivot"])
            .rename_columns([*cell_keys, "vec"])
        )
        return cells.append_column("moments", to_vector_column(np.array(moments)))

    def merge_moments(partial_sums: pa.Table) -> pa.Table:
        total = np.sum(partial_sums["moments"].to_numpy(), axis=0)
        # Copy the row with take(); a slice would keep its entire source batch in memory.
        first_row = partial_sums[:1].drop_columns("moments").take([0])
        return first_row.append_column("moments", to_vector_column(total[None]))

    schema = (
        "label string, id long, shell long, vec array<double>, moments array<double>"
    )
    return summarize_sets(
        members.mapInArrow(sum_moments, schema),
        merge_moments,
        cell_keys,
        CELLS_PER_BATCH,
    )


def _bound_total_distances(
    points: DataFrame, n_pivots: int, by: Sequence[str]
) -> DataFrame:
    """Add ``totals``: each ``label``, its ``size`` and bounds on the total distance to its points.

    With ``by=["label"]``, only the point's own label is included. For the distance D from a point
    to the points of a cell, the moments give mean(D^2) and mean(D^4) exactly. mean(D) is at most
    mean(D^2)^0.5 (``high``) and, by Hölder's inequality, at least mean(D^2)^1.5 / mean(D^4)^0.5
    (``low``). The bounds converge as the variance of D within a cell approaches zero.
    """

    def sum_over_cells(table: pa.Table, all_cells: pa.Table) -> Iterator[pa.Table]:
        matrix = coordinates(table)
        width = matrix.shape[1] + 2
        batch_size = max(MATRIX_CELLS // width, 1)
        labels, sizes, bounds = [], [], []
        for (label,), label_cells in split_sets(all_cells, ["label"]):
            moments = np.stack(label_cells["moments"].to_numpy()).reshape(
                -1, width, width
            )
            low, high = np.zeros((2, len(table)))
            for pivot, cell_moments in zip(coordinates(label_cells), moments):
                for start in range(0, len(table), batch_size):
                    batch = slice(start, start + batch_size)
                    # D^2 is the dot product of w and the augmented vector below.
                    offsets = pivot - matrix[batch]
                    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
                    augmented = np.column_stack(
                        [2 * offsets, np.ones(len(offsets)), sq_norms]
                    )
                    products = augmented @ (cell_moments / cell_moments[-1, -1])
                    mean_d2 = np.maximum(products[:, -1], 0.0)
                    mean_d4 = np.maximum(
                        np.einsum("ij,ij->i", products, augmented), mean_d2**2
                    )
                    total = cell_moments[-1, -1] * np.sqrt(mean_d2)
                    high[batch] += total
                    low[batch] += (
                        total * mean_d2 / np.sqrt(np.where(mean_d4 > 0, mean_d4, 1.0))
                    )
            labels.append(label)
            sizes.append(moments[:, -1, -1].sum())
            bounds.append([low, high])

        low, high = np.transpose(bounds, (1, 2, 0)).reshape(2, -1)
        if not np.isfinite(low).all():
            raise ValueError(
                "coordinates must stay below 1e70, or their fourth powers overflow"
            )
        totals = pa.StructArray.from_arrays(
            [labels * len(table), sizes * len(table), low, high],
            ["label", "size", "low", "high"],
        )
        list_offsets = np.arange(len(table) + 1, dtype=np.int32) * len(labels)
        yield table.append_column(
            "totals", pa.ListArray.from_arrays(list_offsets, totals)
        )

    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        sums = [F.sum(f"total.{name}").alias(name) for name in ("size", "low", "high")]
        return (
            partial_sums.withColumn("total", F.explode("totals"))
            .groupBy(*points.columns, F.col("total.label").alias("other"))
            .agg(F.struct(F.first("total.label").alias("label"), *sums).alias("total"))
            .groupBy(*points.columns)
            .agg(F.collect_list("total").alias("totals"))
        )

    schema = """label string, id long, vec array<double>,
                totals array<struct<label: string, size: double, low: double, high: double>>"""
    cells = _summarize_labels(points, n_pivots)
    return map_with_targets(
        points, cells, sum_over_cells, schema, by, combine=merge_partial_sums
    )
