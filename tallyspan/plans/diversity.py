"""Diversity maximization: select a small subset of points with a large mean pairwise distance.

There are three methods. *Greedy matching* repeatedly selects the farthest remaining pair. The
*two-round* method reduces each group to a coreset of ``k`` farthest-first centers and then runs
matching on the coresets; it is a linear-time heuristic with no approximation guarantee. *Local
search* improves any subset until no single-point swap increases its mean distance.
"""

import time
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    coordinates,
    deduplicate_and_sort_by_id,
    mean_distance,
    sq_distances,
)
from tallyspan.functions.columns import (
    DEFAULT_SEED,
    random_sort_key,
    has_finite_coordinates,
    is_valid_vector,
)
from tallyspan.operators.blocks import map_with_targets, summarize_sets
from tallyspan.operators.distances import pair_statistics
from tallyspan.operators.matching import greedy_matching
from tallyspan.operators.traversal import farthest_first
from tallyspan.sources.folders import require_checkpoint_dir
from tallyspan.sources.loaders import parse_point_lines

# Number of highest-gain candidates collected to the driver in each local search pass.
SWAP_CANDIDATES = 2048


def diversity_report(
    points: DataFrame, k: int, n_groups: int, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, dict[str, float]]:
    """Select ``k`` diverse points with the two-round method, grouping by ``id mod n_groups``.

    Returns ``(pick, id, vec, n_points, avg_dist)`` and the duration of each step in seconds.
    """
    if k < 1 or n_groups < 1:
        raise ValueError(f"k and n_groups must be at least 1, got {k} and {n_groups}")
    require_checkpoint_dir(points.sparkSession)
    start_time = time.perf_counter()
    points = points.select(
        F.pmod("id", n_groups).alias("group_no"), "id", "vec"
    ).persist()
    try:
        n_points = points.count()
        load_end = time.perf_counter()
        coreset = farthest_first(
            points, k, ["group_no"], start_order=random_sort_key("id", seed)
        )
        coreset = coreset.checkpoint()
        coreset_end = time.perf_counter()
    finally:
        points.unpersist()

    selected = greedy_matching(coreset, k).checkpoint()
    matching_end = time.perf_counter()
    n_selected = selected.count()
    if n_selected != min(k, n_points):
        raise RuntimeError(f"chose {n_selected} points instead of {min(k, n_points)}")

    timings = {
        "loading": load_end - start_time,
        "coreset": coreset_end - load_end,
        "matching": matching_end - coreset_end,
    }
    n_points_column = F.lit(n_points).cast("long").alias("n_points")
    return selected.select("pick", "id", "vec", n_points_column, "avg_dist"), timings


def diversity_report_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    n_groups: int = 64,
    dimension: int = 4,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run two-round selection on ``point_lines``, as ``tallyspan diversity`` does for files."""
    lines = spark.read.parquet(f"{data_dir}/point_lines.parquet")
    points = (
        parse_point_lines(lines, dimension, strict)
        .filter(F.col("status") == "ok")
        .select(F.col("line_id").alias("id"), "vec")
    )
    selected, _ = diversity_report(points, k, n_groups, seed)
    return selected.select("pick", F.col("id").alias("line_id"), "n_points", "avg_dist")


def diverse_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 7,
    n_groups: int = 4,
    dimension: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` diverse ``embeddings`` with the two-round method, scored by mean distance."""
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, got {n_groups}")
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .select(
            F.col("vec_id").alias("id"),
            F.col("embedding").cast("array<double>").alias("vec"),
        )
        .filter(is_valid_vector("vec", dimension))
        .withColumn("group_no", F.pmod("id", n_groups))
    )
    coreset = farthest_first(
        points, k, ["group_no"], start_order=random_sort_key("id", seed)
    )
    coreset = coreset.checkpoint()
    return greedy_matching(coreset, k).select(
        "pick", F.col("id").alias("vec_id"), "avg_dist"
    )


def diverse_pickups(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    n_groups: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` diverse ``pickups`` with the two-round method to outline the service area."""
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, got {n_groups}")
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(has_finite_coordinates())
        .select(F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("vec"))
        .withColumn("group_no", F.pmod("id", n_groups))
    )
    coreset = farthest_first(
        points, k, ["group_no"], start_order=random_sort_key("id", seed)
    )
    coreset = coreset.checkpoint()
    return greedy_matching(coreset, k).select(
        "pick",
        F.col("id").alias("pickup_id"),
        F.col("vec")[0].alias("lat"),
        F.col("vec")[1].alias("lon"),
        "avg_dist",
    )


def diversity_matching(
    spark: SparkSession, data_dir: str, k: int = 7, dimension: int = 32
) -> DataFrame:
    """Select ``k`` diverse feature vectors by exact greedy matching on the full dataset."""
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    return greedy_matching(points, k).select(
        "pick", F.col("id").alias("vec_id"), "pair_dist"
    )


def diversity_per_label(
    spark: SparkSession,
    data_dir: str,
    k: int = 6,
    n_groups: int = 8,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` diverse points per label, including null, with the two-round method."""
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, got {n_groups}")
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select("label", F.col("vec_id").alias("id"), "vec")
        .withColumn("group_no", F.pmod("id", n_groups))
    )
    start_order = random_sort_key("id", seed)
    coresets = farthest_first(points, k, ["label", "group_no"], start_order=start_order)
    coresets = coresets.checkpoint()
    selected = greedy_matching(coresets, k, by=["label"])
    return selected.select("label", "pick", F.col("id").alias("vec_id"))


def diversity_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (4, 8, 16),
    group_counts: Sequence[int] = (1, 8, 64),
    dimension: int = 32,
) -> DataFrame:
    """Evaluate the two-round method over a grid of ``k`` values and group counts.

    The coreset for a smaller ``k`` is a prefix of the coreset for the largest, so each group is
    traversed only once.
    """
    require_checkpoint_dir(spark)
    n_groups_column = F.explode(F.lit(list(group_counts)).cast("array<long>"))
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec", n_groups_column.alias("n_groups"))
        .withColumn("group_no", F.pmod("id", "n_groups"))
    )
    centers = farthest_first(points, max(ks), by=["n_groups", "group_no"]).checkpoint()

    results = []
    for k in ks:
        coresets = centers.filter(F.col("pick") <= k)
        sizes = coresets.groupBy("n_groups").agg(F.count("*").alias("coreset_size"))
        selected = greedy_matching(coresets, k, by=["n_groups"])
        scores = selected.filter(F.col("pick") == 1).select("n_groups", "avg_dist")
        results.append(sizes.join(scores, "n_groups").withColumn("k", F.lit(k)))

    grid = pa.Table.from_pylist(
        [{"k": k, "n_groups": n} for k in ks for n in group_counts]
    )
    return (
        spark.createDataFrame(grid)
        .join(reduce(DataFrame.union, results), ["k", "n_groups"], "left")
        .fillna(0, ["coreset_size"])
    )


def diversity_method_comparison(
    spark: SparkSession, data_dir: str, k: int = 10, dimension: int = 32
) -> DataFrame:
    """Compare random sampling, farthest-first and matching by mean and minimum pairwise distance.

    Matching targets the mean distance, while farthest-first targets the minimum.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    subsets = {
        "random": points.withColumn("draw", random_sort_key("id"))
        .orderBy("draw")
        .limit(k),
        "k_center": farthest_first(points, k),
        "matching": greedy_matching(points, k),
    }
    selected = reduce(
        DataFrame.union,
        [
            df.select(F.lit(name).alias("method"), "id", "vec")
            for name, df in subsets.items()
        ],
    )
    scores = pair_statistics(selected.checkpoint(), by=["method"])
    methods = spark.createDataFrame(pa.table({"method": list(subsets)}))
    return methods.join(scores, "method", "left").select(
        "method", "avg_dist", "min_dist"
    )


def improve_by_swaps(
    points: DataFrame, initial: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Improve the small subset ``initial`` by local search with single-point swaps.

    Each pass scans the points for the best swap candidates, then applies as many swaps as possible
    among them, so many swaps need only a few passes. The final pass verifies that no swap would
    increase the mean distance by more than the relative ``tolerance``.

    Returns ``(slot, id, vec, avg_dist)``, with the slots in id order.
    """
    selected = deduplicate_and_sort_by_id(initial.select("id", "vec").toArrow())
    while len(selected) > 1:
        ids, subset = selected["id"].to_numpy(), coordinates(selected)

        def select_top_candidates(table: pa.Table) -> pa.Table:
            table = deduplicate_and_sort_by_id(table)
            gain = _swap_gains(coordinates(table), subset).max(axis=1)
            gain[np.isin(table["id"], ids)] = -np.inf
            return table.take(np.argsort(-gain, kind="stable")[:SWAP_CANDIDATES])

        candidates = summarize_sets(
            points.select("id", "vec"), select_top_candidates
        ).toArrow()
        pool = deduplicate_and_sort_by_id(
            pa.concat_tables([selected.cast(candidates.schema), candidates])
        )
        matrix = coordinates(pool)
        member_indices = np.flatnonzero(np.isin(pool["id"], ids))

        # After the first swap, accept smaller gains too, to reduce the number of passes.
        total_dist = mean_distance(subset) * len(subset) * (len(subset) - 1) / 2
        min_gain = 0.9 * tolerance * total_dist
        while True:
            gains = _swap_gains(matrix, matrix[member_indices])
            gains[member_indices] = -np.inf
            candidate_idx, slot = np.unravel_index(gains.argmax(), gains.shape)
            if not gains[candidate_idx, slot] > min_gain:
                break
            total_dist += gains[candidate_idx, slot]
            member_indices[slot], min_gain = (
                candidate_idx,
                0.01 * tolerance * total_dist,
            )

        selected = pool.take(np.sort(member_indices))
        if np.array_equal(selected["id"], ids):
            break

    avg_dist = mean_distance(coordinates(selected)) if len(selected) else None
    selected = selected.add_column(0, "slot", pa.array(np.arange(1, len(selected) + 1)))
    return points.sparkSession.createDataFrame(selected).withColumn(
        "avg_dist", F.lit(avg_dist).cast("double")
    )


def _swap_gains(candidates: np.ndarray, subset: np.ndarray) -> np.ndarray:
    """Return the change in total pairwise distance for each (candidate, subset member) swap."""
    candidates = np.asfortranarray(candidates)
    dist = np.sqrt([sq_distances(candidates, member) for member in subset])
    member_dist_sums = np.sqrt(sq_distances(subset[:, None], subset)).sum(axis=1)
    return (sum(dist) - dist).T - member_dist_sums


def diversity_swap_optimum(
    spark: SparkSession, data_dir: str, k: int = 12, dimension: int = 32
) -> DataFrame:
    """Select ``k`` feature vectors such that no single swap improves mean distance by over 0.1%."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.col("vec_id").alias("id"), "vec")
    )
    initial = points.withColumn("draw", random_sort_key("id")).orderBy("draw").limit(k)
    return improve_by_swaps(points, initial).select(
        "slot", F.col("id").alias("vec_id"), "avg_dist"
    )


def diversity_one_per_label(
    spark: SparkSession, data_dir: str, dimension: int = 32, tolerance: float = 0.001
) -> DataFrame:
    """Select one feature vector per label by local search with within-label swaps.

    A point's ``reach`` is its total distance to the selected points of the other labels. Each pass
    proposes the point with the highest ``reach`` per label. Simultaneous swaps can interfere, so
    the lowest-gain half is dropped until the rest together gain at least as much as the best single
    swap. The search stops when no swap improves the mean distance by the relative ``tolerance``.
    """
    require_checkpoint_dir(spark)
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension) & F.col("label").isNotNull())
        .select("label", F.col("vec_id").alias("id"), "vec")
    )
    selected = (
        points.groupBy("label")
        .agg(F.min("id").alias("id"), F.min_by("vec", "id").alias("vec"))
        .checkpoint()
    )

    def sum_distances(table: pa.Table, members: pa.Table) -> Iterator[pa.Table]:
        matrix = np.asfortranarray(coordinates(table))
        dist_sums = np.zeros(len(table))
        same_label_idx = (
            pc.index_in(table["label"], members["label"]).fill_null(-1).to_numpy()
        )
        for member_idx, member in enumerate(coordinates(members)):
            dist_sums += np.sqrt(sq_distances(matrix, member)) * (
                same_label_idx != member_idx
            )
        table = table.append_column("reach", pa.array(dist_sums))
        yield table.append_column("is_chosen", pc.is_in(table["id"], members["id"]))

    def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
        return partial_sums.groupBy("label", "id", "vec").agg(
            F.sum("reach").alias("reach"), F.max("is_chosen").alias("is_chosen")
        )

    schema = "label string, id long, vec array<double>, reach double, is_chosen boolean"
    # Compare in single precision so that floating-point summation order does not break ties.
    sort_key = F.struct(-F.col("reach").cast("float"), "id")
    current_dist_sum = F.max_by("reach", "is_chosen")
    _, n_pairs, avg_dist, *_ = pair_statistics(selected).first()
    while n_pairs:
        candidates = (
            map_with_targets(
                points, selected, sum_distances, schema, combine=merge_partial_sums
            )
            .groupBy("label")
            .agg(
                F.min_by("id", sort_key).alias("id"),
                F.min_by("vec", sort_key).alias("vec"),
                ((F.min_by("reach", sort_key) - current_dist_sum) / n_pairs).alias(
                    "gain"
                ),
            )
            .filter(F.col("gain") > 0.9 * tolerance * avg_dist)
            .checkpoint()
        )
        n_swaps, best_gain = candidates.agg(F.count("*"), F.max("gain")).first()
        if not n_swaps:
            break
        target_avg_dist = avg_dist + best_gain
        while True:
            swaps = (
                candidates.orderBy(F.desc("gain"), "label").limit(n_swaps).drop("gain")
            )
            trial = selected.withColumn("is_new", F.lit(False)).union(
                swaps.select("*", F.lit(True))
            )
            latest_values = [
                F.max_by(name, "is_new").alias(name) for name in ("id", "vec")
            ]
            trial = trial.groupBy("label").agg(*latest_values).checkpoint()
            avg_dist = pair_statistics(trial).first().avg_dist
            if n_swaps == 1 or avg_dist >= target_avg_dist:
                break
            n_swaps //= 2
        selected = trial

    return selected.select(
        "label",
        F.col("id").alias("vec_id"),
        F.lit(avg_dist).cast("double").alias("avg_dist"),
    )
