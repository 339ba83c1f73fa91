"""Select mutually distant points by greedy matching. With k = 2, this gives the exact diameter.

Small groups are matched within a single task. Large groups are first pruned, without affecting the
result, to the points that could be in a selected pair. Bounds from a ball cover eliminate most
points in linear time, and the rest are resolved by computing pairwise distances in blocks. The
blocks are compact cells of a spatial tree, and each point is replicated only to the cells that
could contain a sufficiently distant neighbor.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import (
    coordinates,
    distinct_positions,
    estimate_sq_distances,
    first_n_indices_per_group,
    deduplicate_and_sort_by_id,
    nearest,
    sq_distances,
    stacked_sq_distances,
    farthest_first_indices,
    to_vector_column,
)
from tallyspan.functions.batches import group_starts, stack_by_size, rebatch_by_key
from tallyspan.operators.blocks import (
    block_rows,
    chunks,
    count_blocks,
    map_with_targets,
    split_sets,
    summarize_sets,
)
from tallyspan.operators.cells import (
    partition_into_cells,
    index_large_sets,
    map_in_cells,
)
from tallyspan.operators.distances import STACKED_SET_ROWS
from tallyspan.sources.folders import require_checkpoint_dir

# Number of balls covering a large group. More balls tighten the bounds but cost more per point.
COVER_BALLS = 128

# Bounds are relaxed by this factor so that rounding error cannot prune a valid result.
ROUNDING_SAFETY_FACTOR = 1 - 1e-9


def greedy_matching(points: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Select ``k`` points per group by extracting the farthest remaining pair ``k // 2`` times.

    Their mean distance is at least half the optimum (Hassin, Rubinstein and Tamir, 1997). Each pair
    lists its smaller id first, and ties are broken by the smallest first id, then second id. For
    odd ``k``, the remaining point with the smallest id is appended. Groups with at most ``k``
    points are returned in full, ordered by id. Duplicate rows count once.

    Returns ``(*by, pick, id, vec, pair_dist, avg_dist)``. ``pair_dist`` is the distance of the
    point's pair, or null if it is unpaired. ``avg_dist`` is the mean pairwise distance of the
    group's selected points, or null if there are fewer than two.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = points.sparkSession
    points = points.select(*by, "id", "vec")
    schema = points.select(
        *by, F.col("id").alias("pick"), "id", "vec"
    ).schema.toNullable()
    schema.add("pair_dist", "double").add("avg_dist", "double")

    # Work per task is quadratic, so limit each task to a fraction of a block.
    rows_per_task = max(block_rows(spark) // 4, 1)
    blocks = count_blocks(points, by, rows_per_task)
    is_large = F.col("n_blocks") > 1
    small_df = blocks.attach(points).where(~is_large).drop("n_blocks")
    while blocks.largest > 1:
        require_checkpoint_dir(spark)
        large_df = blocks.attach(points).where(is_large).drop("n_blocks")
        candidates = _prune_candidates(large_df, k, by).checkpoint()
        points = candidates.select(*by, "id", "vec")
        prev_max_blocks = blocks.largest
        blocks = count_blocks(points, by, rows_per_task)
        small_df = small_df.unionByName(
            blocks.attach(points).where(~is_large).drop("n_blocks")
        )
        # Stop pruning once a pass no longer halves the largest group.
        if blocks.largest > max(prev_max_blocks // 2, 1):
            large_df = blocks.attach(candidates).where(is_large).drop("n_blocks")
            small_df = small_df.unionByName(
                _find_farthest_pair_endpoints(large_df, k, by)
            )
            break

    group_keys = list(by) or ["whole_table"]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, group_keys, rows_per_task):
            rows = rows.take(group_starts(*rows.select([*group_keys, "id"]).columns))
            starts = group_starts(*rows.select(group_keys).columns)
            for selected_idx, pair_dist, avg_dist in _match_sets(rows, starts, k):
                n_groups, n_selected = selected_idx.shape
                selected_rows = rows.take(selected_idx.ravel())
                yield from pa.table(
                    {
                        **{name: selected_rows[name] for name in by},
                        "pick": np.tile(np.arange(1, n_selected + 1), n_groups),
                        "id": selected_rows["id"],
                        "vec": to_vector_column(coordinates(selected_rows)),
                        "pair_dist": pa.array(pair_dist.ravel(), from_pandas=True),
                        "avg_dist": pa.array(
                            avg_dist.repeat(n_selected), from_pandas=True
                        ),
                    }
                ).to_batches()

    small_df = (
        small_df.repartition(*by)
        if by
        else small_df.repartition(1).withColumn(*group_keys, F.lit(0))
    )
    return small_df.sortWithinPartitions(*by, "id").mapInArrow(match_partition, schema)


def _match_sets(
    rows: pa.Table, starts: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Match the id-sorted groups at offsets ``starts``, processing small groups in batches.

    For each batch, yields arrays with one entry per group: the selected row indices, their pair
    distances and their mean pairwise distance. Undefined distances are NaN.
    """
    sizes = np.diff(starts, append=len(rows))
    for stack in stack_by_size(starts, sizes):
        (n_groups, size), group_idx = stack.shape, np.arange(len(stack))[:, None]
        n_pairs = k // 2 if size > k else 0
        pairs = np.empty((n_groups, n_pairs, 2), np.intp)
        pair_sq_dist = np.empty((n_groups, n_pairs))
        if size > STACKED_SET_ROWS:
            for i, start in enumerate(stack[:, 0]):
                coords = coordinates(rows.slice(start, size))
                pairs[i], pair_sq_dist[i] = _farthest_pairs(coords, n_pairs)
        else:
            sq_dist = np.where(
                np.tri(size, dtype=bool), -1.0, stacked_sq_distances(rows, stack)
            )
            for pair_idx in range(n_pairs):
                flat = sq_dist.reshape(n_groups, -1)
                pairs[:, pair_idx] = np.column_stack(
                    np.divmod(flat.argmax(axis=1), size)
                )
                pair_sq_dist[:, pair_idx] = flat.max(axis=1)
                sq_dist[group_idx, pairs[:, pair_idx]] = sq_dist[
                    group_idx, :, pairs[:, pair_idx]
                ] = -1.0

        # Fill the remaining slots with unpaired points, smallest id first.
        paired = pairs.reshape(n_groups, -1)
        is_paired = np.zeros(stack.shape, bool)
        is_paired[group_idx, paired] = True
        unpaired = np.argsort(is_paired, axis=1, kind="stable")[
            :, : min(k, size) - 2 * n_pairs
        ]
        selected_idx = stack[group_idx, np.hstack([paired, unpaired])]
        pair_dist = np.hstack(
            [np.sqrt(pair_sq_dist).repeat(2, axis=1), np.full(unpaired.shape, np.nan)]
        )
        total = np.sqrt(stacked_sq_distances(rows, selected_idx)).sum(axis=(1, 2))
        yield selected_idx, pair_dist, total / (
            math.perm(selected_idx.shape[1], 2) or np.nan
        )


def _farthest_pairs(points: np.ndarray, n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily match points in memory and return the index pairs and their squared distances.

    Each point's farthest neighbor is cached. Once that neighbor is matched, the cached distance is
    only an upper bound, and is recomputed if it could still be the maximum.
    """
    pairs = np.empty((n_pairs, 2), np.intp)
    pair_sq_dist = np.empty(n_pairs)
    unmatched = np.ones(len(points), bool)
    neighbor = np.zeros(len(points), np.intp)
    sq_dist = np.full(len(points), np.inf)
    stale = unmatched.copy()
    for pair_idx in range(n_pairs):
        remaining = np.flatnonzero(unmatched)
        refresh_idx = np.flatnonzero(
            unmatched
            & stale
            & (sq_dist >= sq_dist[unmatched & ~stale].max(initial=0.0))
        )
        farthest_idx, sq_dist[refresh_idx] = nearest(
            points[refresh_idx], points[remaining], farthest=True
        )
        neighbor[refresh_idx], stale[refresh_idx] = remaining[farthest_idx], False

        first = remaining[sq_dist[remaining].argmax()]
        # When all remaining points coincide, a point may be its own farthest neighbor.
        pairs[pair_idx] = (
            (first, neighbor[first]) if sq_dist[first] > 0 else remaining[:2]
        )
        pair_sq_dist[pair_idx] = sq_dist[first]
        unmatched[pairs[pair_idx]] = False
        stale |= ~unmatched[neighbor]
    return pairs, pair_sq_dist


def _prune_candidates(points: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Filter out points that cannot be selected.

    Each group is covered by balls centered on a subset of its points. Matching those centers gives
    ``floor``, a lower bound on the distance of every selected pair. A point is kept only if some
    ball could contain a neighbor at least that far away, or if it is flagged as ``small_id``.
    ``from_middle`` is its distance to the centroid of the centers, and ``ball`` is the index of its
    nearest center.
    """
    n_balls = max(COVER_BALLS, 4 * k)
    schema = points.schema.toNullable().add("floor", "double")
    schema.add("from_middle", "double").add("small_id", "boolean").add("ball", "long")

    def merge_balls(balls: pa.Table) -> pa.Table:
        # Keep the largest ball for each center, since it contains the others.
        balls = deduplicate_and_sort_by_id(balls.sort_by([("radius", "descending")]))
        centers = coordinates(balls)
        center_idx, _ = farthest_first_indices(centers, n_balls)
        assignments, sq_dist = nearest(centers, centers[center_idx])
        radius = np.zeros(len(center_idx))
        np.maximum.at(
            radius, assignments, np.sqrt(sq_dist) + balls["radius"].to_numpy()
        )
        return (
            balls.drop_columns("radius")
            .take(center_idx)
            .append_column("radius", pa.array(radius))
        )

    def filter_candidates(rows: pa.Table, balls: pa.Table) -> Iterator[pa.Table]:
        centers = coordinates(balls)
        radius = balls["radius"].to_numpy() / ROUNDING_SAFETY_FACTOR
        lower_bound, center_bounds = _pair_distance_lower_bounds(centers, k)
        # Minimum distance from each center for a point to have a match in that ball.
        min_dist = np.fmax(
            np.maximum(lower_bound, center_bounds - radius) - radius, 0.0
        )

        # At most k points are selected, and the smallest ids take priority among coincident points.
        rows = deduplicate_and_sort_by_id(rows)
        rows = rows.take(
            first_n_indices_per_group(distinct_positions(coordinates(rows))[1], k + 1)
        )
        coords = coordinates(rows)
        mask = np.empty(len(rows), bool)
        ball_idx = np.empty(len(rows), np.int64)
        for chunk, sq_dist, error_bound in estimate_sq_distances(coords, centers):
            mask[chunk] = ~((sq_dist - min_dist**2).max(axis=1) + error_bound < 0)
            ball_idx[chunk] = sq_dist.argmin(axis=1)
        # Retain the smallest ids to supply the last point for odd k and keep more than k points.
        is_small_id = np.arange(len(rows)) <= k
        mask |= is_small_id

        centroid_dist = np.sqrt(sq_distances(coords[mask], centers.mean(axis=0)))
        extra_cols = [
            pa.repeat(lower_bound, len(centroid_dist)),
            centroid_dist,
            is_small_id[mask],
            ball_idx[mask],
        ]
        yield pa.table([*rows.filter(mask).columns, *extra_cols], schema.names)

    balls = summarize_sets(points.withColumn("radius", F.lit(0.0)), merge_balls, by)
    return map_with_targets(
        points, balls, filter_candidates, schema, by, whole_sets=True
    )


def _pair_distance_lower_bounds(sample: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """Use a sample of a group to compute lower bounds on the full group's selected pair distances.

    Returns a global bound that holds for every pair, and a bound per sample point for any pair
    containing it. Both rely on at most ``k - 2`` points being removed before any selection, so one
    of ``k - 1`` disjoint pairs, or of a point's ``k - 1`` farthest neighbors, always remains.
    """
    n_required = max(k - 1, 1)
    if len(sample) < 2 * n_required:
        return 0.0, np.zeros(len(sample))
    global_sq_bound = _farthest_pairs(sample, n_required)[1][-1]
    point_sq_bounds = np.sort(sq_distances(sample[:, None], sample), axis=1)[
        :, -n_required
    ]
    return (
        float(np.sqrt(global_sq_bound) * ROUNDING_SAFETY_FACTOR),
        np.sqrt(point_sq_bounds) * ROUNDING_SAFETY_FACTOR,
    )


def _farthest_partners(
    rows: pa.Table, queries: pa.Table, k: int, lower_bound: float
) -> pa.Table:
    """Find each query's ``k`` farthest neighbors in ``rows`` that are at least ``lower_bound`` away.

    Returns ``(id_a, id_b, sq_dist)``. Rows are processed one ball at a time. A query skips a ball
    if its maximum distance to that ball is below ``lower_bound``, or below its distance to ``k``
    neighbors already found.
    """
    query_ids = queries["id"].to_numpy()
    query_points = coordinates(queries)
    sq_threshold = np.full(len(queries), lower_bound * lower_bound)
    results = [(np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0))]
    for _, ball in split_sets(rows, ["ball"]):
        ids = ball["id"].to_numpy()
        neighbors = coordinates(ball)
        centroid = neighbors.mean(axis=0, keepdims=True)
        radius = np.sqrt(sq_distances(neighbors, centroid).max())
        centroid_sq_dist = [
            sq[:, 0] + error
            for _, sq, error in estimate_sq_distances(query_points, centroid)
        ]
        max_dist = (
            np.sqrt(np.concatenate(centroid_sq_dist)) + radius
        ) / ROUNDING_SAFETY_FACTOR
        active_idx = np.flatnonzero(max_dist * max_dist >= sq_threshold)

        segment_starts = np.arange(k) * len(neighbors) // k
        for chunk, estimates, error_bound in estimate_sq_distances(
            query_points[active_idx], neighbors
        ):
            chunk_idx = active_idx[chunk]
            if len(neighbors) >= k:
                # Each of the k segments contains a neighbor at least this far away, so closer
                # neighbors can be pruned.
                top_k_bound = np.maximum.reduceat(
                    estimates, segment_starts, axis=1
                ).min(axis=1)
                sq_threshold[chunk_idx] = np.maximum(
                    sq_threshold[chunk_idx], top_k_bound - error_bound
                )
            query_idx, neighbor_idx = np.nonzero(
                ~(estimates < (sq_threshold[chunk_idx] - error_bound)[:, None])
            )
            sq_dist = sq_distances(
                query_points[chunk_idx[query_idx]], neighbors[neighbor_idx]
            )
            order = np.lexsort((ids[neighbor_idx], -sq_dist))
            top_k = order[first_n_indices_per_group(query_idx[order], k)]
            results.append(
                (chunk_idx[query_idx[top_k]], ids[neighbor_idx[top_k]], sq_dist[top_k])
            )

    query_idx, neighbor_ids, sq_dist = map(np.concatenate, zip(*results))
    order = np.lexsort((neighbor_ids, -sq_dist))
    top_k = order[first_n_indices_per_group(query_idx[order], k)]
    id_a, id_b = np.sort([query_ids[query_idx[top_k]], neighbor_ids[top_k]], axis=0)
    return pa.table({"id_a": id_a, "id_b": id_b, "sq_dist": sq_dist[top_k]})


def _replicate_to_far_cells(
    queries: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition each ``set_no`` into cells and replicate each query to sufficiently distant cells.

    Each query traverses the bounding box tree, pruning subtrees whose maximum distance is below its
    ``floor``. Bounding boxes are loose in high dimensions, so each cell's bounding ball must pass
    the same check.
    """
    tagged = targets.select(
        "id", "vec", "from_middle", "ball", F.col("set_no").alias("tag")
    )
    targets, cells = partition_into_cells(tagged, tags_apart=True)
    schema = queries.schema.toNullable().add("cell", "long").add("slice", "long")
    output_cols = schema.names
    block_size = block_rows(queries.sparkSession)

    def replicate_rows(rows: pa.Table) -> Iterator[pa.Table]:
        points = coordinates(rows)
        lower_bound = rows["floor"].to_numpy()
        boxes = cells.boxes
        set_no = rows["set_no"].to_numpy()

        def negated_max_distance(query_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
            in_tag_range = (boxes.least[node] <= set_no[query_idx]) & (
                set_no[query_idx] <= boxes.greatest[node]
            )
            return np.where(
                in_tag_range,
                -np.sqrt(boxes.sq_to_far_side(points[query_idx], node)),
                np.nan,
            )

        for query_idx, cell in boxes.walk(
            len(rows), negated_max_distance, (-lower_bound).take
        ):
            meets_bound = (
                cells.ball_reach(points[query_idx], cell)[1] >= lower_bound[query_idx]
            )
            query_idx, cell = query_idx[meets_bound], cell[meets_bound]
            for i, slice_no in cells.slices_of(cell):
                yield pa.table(
                    [*rows.take(query_idx[i]).columns, cell[i], slice_no], output_cols
                )

    def replicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, block_size):
            for replicas in replicate_rows(rows):
                yield from replicas.to_batches()

    return queries.mapInArrow(replicate_partition, schema), targets


def _find_farthest_pair_endpoints(
    candidates: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Compute candidate pair distances and keep the few points that matching could select.

    By the triangle inequality, every selected pair has an *outer* endpoint, at least ``floor / 2``
    from the centroid. Only pairs that include an outer point are evaluated.

    At most ``k - 2`` points are removed before any selection, so a pair is never selected if
    ``k - 1`` longer pairs share one of its endpoints. Once those pairs are dropped, removing a
    point eliminates at most ``2 * k`` pairs, so only the longest ``2 * k * k`` are needed.
    """
    # Deduplicate so a row cannot count as several neighbors. The shuffle also spreads the work
    # across all cores.
    spark = candidates.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        candidates.repartition(n_partitions, "id")
        .dropDuplicates([*by, "id"])
        .checkpoint()
    )
    outer_points = candidates.where(F.col("from_middle") >= F.col("floor") / 2)
    schema = candidates.select(*by).schema.toNullable()
    schema.add("id_a", "long").add("id_b", "long").add("sq_dist", "double")

    def find_pairs(rows: pa.Table, queries: pa.Table) -> Iterator[pa.Table]:
        lower_bound = queries["floor"][0].as_py()
        max_centroid_dist = queries["from_middle"].to_numpy().max()
        rows = rows.filter(
            rows["from_middle"].to_numpy() + max_centroid_dist >= lower_bound
        )
        if len(rows):
            pairs = _farthest_partners(rows, queries, k, lower_bound)
            key_cols = [pa.repeat(queries[name][0], len(pairs)) for name in by]
            yield pa.table([*key_cols, *pairs.columns], schema.names)

    def find_pairs_in_cell(queries: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
        for (set_no,), group_queries in split_sets(queries, ["set_no"]):
            yield from find_pairs(
                rows.filter(rows["tag"].to_numpy() == set_no), group_queries
            )

    def search_indexed(df: DataFrame, queries: DataFrame) -> DataFrame:
        return map_in_cells(
            *_replicate_to_far_cells(queries, df), find_pairs_in_cell, schema
        )

    def search_tiled(
        df: DataFrame, queries: DataFrame, **options: Callable
    ) -> DataFrame:
        return map_with_targets(df, queries, find_pairs, schema, by, **options)

    def dispatch_by_group_size() -> DataFrame | None:
        return index_large_sets(
            candidates, outer_points, by, search_indexed, search_tiled
        )

    pairs = search_tiled(
        candidates, outer_points, instead_of_tiles=dispatch_by_group_size
    )
    rank_order = [F.desc("sq_dist"), "id_a", "id_b"]
    top_pairs = pairs.where(F.col("id_a") != F.col("id_b")).distinct()
    for id_col in ("id_a", "id_b"):
        rank = F.row_number().over(Window.partitionBy(*by, id_col).orderBy(rank_order))
        top_pairs = top_pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    sort_keys = [
        ("sq_dist", "descending"),
        ("id_a", "ascending"),
        ("id_b", "ascending"),
    ]
    top_pairs = summarize_sets(
        top_pairs, lambda pairs: pairs.sort_by(sort_keys)[: 2 * k * k], by
    )

    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*by, "id").alias("key")
    endpoint_keys = top_pairs.withColumn(
        "id", F.explode(F.array("id_a", "id_b"))
    ).select(join_key)
    endpoints = (
        candidates.select(*by, "id", "vec", join_key)
        .join(endpoint_keys, "key", "left_semi")
        .drop("key")
    )
    small_ids = candidates.where(F.col("small_id")).select(*by, "id", "vec")
    return endpoints.unionByName(
        summarize_sets(
            small_ids, lambda rows: deduplicate_and_sort_by_id(rows)[: k + 1], by
        )
    )
