"""Center selection operators: exact farthest-first traversal and a grid summary of 2D points."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.functions.arrays import (
    coordinates,
    distinct_positions,
    deduplicate_and_sort_by_id,
    nearest,
    farthest_first_indices,
    to_vector_column,
)
from tallyspan.functions.columns import random_sort_key
from tallyspan.operators.blocks import (
    MAX_BROADCAST_SETS,
    block_rows,
    chunks,
    count_blocks,
    map_with_targets,
    summarize_sets,
)
from tallyspan.operators.distances import with_nearest_center
from tallyspan.sources.folders import require_checkpoint_dir

# Maximum size, in blocks, of a set that is traversed in a single task.
MOST_BLOCKS_PER_TASK = 8

# Approximate number of passes over a set that is split across tasks.
TYPICAL_PASSES = 4

# Number of candidates collected per pass over a large set, as a fraction of the block size.
CANDIDATE_SHARE = 0.25

# Checkpointing the points costs about as much as computing their distances to this many picks.
PICKS_PER_CHECKPOINT = 64

# Computing distances copies the points, so each block is processed in batches of this many rows.
MEASURED_ROWS = 8192

FARTHEST_FIRST_ORDER = [("sq_dist", "descending"), ("id", "ascending")]

# With this many grid cells per center, a cell's diagonal is less than the optimal radius:
# k smaller disks could not intersect that many cells of the next finer grid.
CELLS_PER_CENTER = 64


def farthest_first(
    points: DataFrame,
    k: int,
    by: Sequence[str] = (),
    *,
    start_order: Column | None = None,
    centers: DataFrame | None = None,
    stop_radius: float = -math.inf,
) -> DataFrame:
    """Select ``k`` points per set, each the farthest from its nearest previous pick.

    The covering radius is at most twice the optimum (Gonzalez, 1985). The traversal starts at the
    first point in ``start_order`` (random by default), or resumes from existing ``centers``, which
    must include at least one center per set. It stops early for a set after a pick whose distance
    is at most ``stop_radius``.

    Returns ``(*by, pick, id, vec, dist)``. ``dist`` is the distance to the nearest previous center,
    or null if there is none, and equals the covering radius of the previous centers. No id is
    selected twice and duplicate rows count once, so the input does not need deduplicating.

    Small sets are traversed in a single task. Large sets are scanned several times, so persist the
    input if it is expensive to compute.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = points.sparkSession
    points = points.select(*by, "id", "vec")

    # Multiple passes repeat work, so split a set of a few blocks only if it would be a straggler.
    blocks = count_blocks(points, by, block_rows(spark))
    blocks_per_core = (
        TYPICAL_PASSES * blocks.total // spark.sparkContext.defaultParallelism
    )
    blocks_per_task = min(max(blocks_per_core, 1), MOST_BLOCKS_PER_TASK) if by else 1

    from_scratch = centers is None
    if from_scratch:
        points = points.withColumn("sq_dist", F.lit(math.inf))
        start_key = random_sort_key("id") if start_order is None else start_order
    else:
        points = with_nearest_center(points, centers, by).drop("center_id")
        start_key = F.col("id")
    schema = points.schema.toNullable().add("pick", "long")

    def traverse_set(rows: pa.Table) -> pa.Table:
        rows = deduplicate_and_sort_by_id(rows)
        matrix = coordinates(rows)
        sq_dist = rows["sq_dist"].to_numpy()
        if from_scratch:
            start_idx = pc.index(rows["draw"], pc.min(rows["draw"])).as_py()
        else:
            start_idx = sq_dist.argmax()
        order, pick_sq_dist = farthest_first_indices(matrix, k, start_idx, sq_dist)
        order = order[: np.count_nonzero(np.sqrt(pick_sq_dist) > stop_radius) + 1]
        return _as_picks(rows.take(order), pick_sq_dist[: len(order)], by)

    points = blocks.attach(points)
    small_sets = points.where(F.col("n_blocks") <= blocks_per_task).withColumn(
        "draw", start_key
    )
    picks = small_sets.groupBy(*by).applyInArrow(traverse_set, schema)
    if blocks.largest > blocks_per_task:
        large_sets = points.where(F.col("n_blocks") > blocks_per_task)
        large_set_picks = _traverse_in_passes(large_sets, start_key, k, by, stop_radius)
        picks = picks.unionByName(large_set_picks) if by else large_set_picks

    has_predecessor = (F.col("pick") > 1) | F.lit(not from_scratch)
    dist = F.when(has_predecessor, F.sqrt("sq_dist"))
    return picks.select(*by, "pick", "id", "vec", dist.alias("dist"))


def _traverse_in_passes(
    points: DataFrame, start_key: Column, k: int, by: Sequence[str], stop_radius: float
) -> DataFrame:
    """Run an exact farthest-first traversal of large sets, selecting several points per pass.

    Each pass collects a set's *candidates*, the few thousand points farthest from the current
    picks, and continues the traversal on those alone. Distances never increase, so a pick whose
    distance is at least the last candidate's initial distance matches a traversal of the full set.
    This always holds for the first pick, and for dozens on clustered data. Candidates are merged by
    tree aggregation, so the number per task does not grow with the set.

    If all picks fit in a broadcast, the points are not shuffled. Otherwise they are partitioned
    into blocks up front, and each pass shuffles only the picks. About every 64 picks, the points
    are checkpointed with their nearest distance, making the work linear in k rather than quadratic.
    """
    spark = points.sparkSession
    require_checkpoint_dir(spark)
    block_size = block_rows(spark)
    start = F.min_by(
        F.struct("id", "vec", "sq_dist"), F.struct(-F.col("sq_dist"), start_key, "id")
    )
    picks = (
        points.groupBy(*by, "n_blocks")
        .agg(start.alias("start"))
        .select(*by, "start.*", F.lit(1).cast("long").alias("pick"), "n_blocks")
        .withColumn("done", F.lit(k == 1) | (F.sqrt("sq_dist") <= stop_radius))
        .checkpoint()
    )
    n_sets = picks.count() if by else 1
    can_broadcast = n_sets * k <= block_size and n_sets <= MAX_BROADCAST_SETS
    columns = [*by, "id", "vec", "n_blocks", "sq_dist"]
    pick_schema = picks.schema.toNullable()
    point_schema = points.select(columns).schema.toNullable()
    candidate_schema = point_schema.toNullable().add("fence", "boolean")

    def update_distances(rows: pa.Table, picked: pa.Table) -> pa.Table:
        _, sq_dist_to_picks = nearest(coordinates(rows), coordinates(picked))
        sq_dist = pc.min_element_wise(rows["sq_dist"], sq_dist_to_picks)
        rows = rows.select(columns[:-1]).append_column("sq_dist", sq_dist)
        return rows.filter(pc.invert(pc.is_in(rows["id"], picked["id"])))

    def select_chunk_candidates(rows: pa.Table, picked: pa.Table) -> pa.Table:
        """Return a chunk's farthest points, marking the last as ``fence`` if the quota is met."""
        quota = math.ceil(CANDIDATE_SHARE * len(rows) / rows["n_blocks"][0].as_py()) + 3
        previous_top = []
        for batch in chunks(rows.to_batches(), MEASURED_ROWS):
            top = pa.concat_tables([*previous_top, update_distances(batch, picked)])
            if len(top) >= quota:
                top = top.take(pc.select_k_unstable(top, quota, FARTHEST_FIRST_ORDER))
            previous_top = [top]
        top = top.sort_by(FARTHEST_FIRST_ORDER)
        return top.append_column("fence", pa.array(np.arange(1, len(top) + 1) == quota))

    def merge_candidates(rows: pa.Table) -> pa.Table:
        """Rank candidates and truncate at the first ``fence``, as later ranks may be incomplete."""
        rows = rows.sort_by(FARTHEST_FIRST_ORDER)[:block_size]
        is_cutoff = rows["fence"].to_numpy() | (np.arange(len(rows)) == block_size - 1)
        rows = rows.drop_columns("fence").append_column("fence", pa.array(is_cutoff))
        return rows[: is_cutoff.argmax() + 1] if is_cutoff.any() else rows

    def pick_from_candidates(ranked: pa.Table) -> pa.Table:
        picked = ranked.filter(ranked["pick"].is_valid()).sort_by("pick")
        candidates = ranked.filter(ranked["pick"].is_null())
        rows = picked
        pick_sq_dist = picked["sq_dist"].to_numpy()
        if len(candidates):
            candidates = deduplicate_and_sort_by_id(candidates)
            matrix = coordinates(candidates)
            sq_dist = candidates["sq_dist"].to_numpy()
            order, new_sq_dist = farthest_first_indices(
                matrix, k - len(picked), sq_dist.argmax(), sq_dist
            )

            last = np.flatnonzero(sq_dist == sq_dist.min())[-1]
            is_exact = (new_sq_dist > sq_dist[last]) | (
                (new_sq_dist == sq_dist[last]) & (order <= last)
            )
            n_new = min(is_exact.sum(), (np.sqrt(new_sq_dist) > stop_radius).sum() + 1)

            rows = pa.concat_tables([picked, candidates.take(order[:n_new])])
            pick_sq_dist = np.concatenate([pick_sq_dist, new_sq_dist[:n_new]])

        done = (
            len(rows) == k
            or not len(candidates)
            or math.sqrt(pick_sq_dist[-1]) <= stop_radius
        )
        return (
            _as_picks(rows, pick_sq_dist, by)
            .append_column("n_blocks", pa.repeat(picked["n_blocks"][0], len(rows)))
            .append_column("done", pa.repeat(done, len(rows)))
        )

    def repartition_if_needed(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df
        block = F.pmod(F.xxhash64("id"), "n_blocks")
        partitioned = (
            df.distinct().withColumn("block", block).repartition(*by, "block").persist()
        )
        # Materialize the cache; later query plans cannot reuse its partitioning until then.
        partitioned.count()
        return partitioned

    def map_with_picks(
        df: DataFrame, picked: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each chunk or block of points together with its set's picks."""
        if can_broadcast:
            return map_with_targets(
                df, picked, lambda *tables: [func(*tables)], schema, by, whole_sets=True
            )
        empty = to_arrow_schema(schema).empty_table()
        block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        return (
            df.groupBy(*by, "block")
            .cogroup(picked.withColumn("block", block_ids).groupBy(*by, "block"))
            .applyInArrow(
                lambda a, b: func(a, b).cast(empty.schema) if a and b else empty, schema
            )
        )

    points = repartition_if_needed(points)
    n_checkpointed = 0
    while True:
        unfinished = picks.where(~F.col("done"))
        progress = unfinished.groupBy(*by).agg(F.max("pick").alias("n_picks"))
        (n_picks,) = progress.agg(F.min("n_picks")).first()
        if n_picks is None:
            break
        if n_picks - n_checkpointed > PICKS_PER_CHECKPOINT:
            new_picks = unfinished.where(F.col("pick") > n_checkpointed)
            updated = map_with_picks(
                points, new_picks, update_distances, point_schema
            ).checkpoint()
            if not can_broadcast:
                points.unpersist()
            # Reprocess the latest pick so that every set has at least one to compare against.
            points = repartition_if_needed(updated)
            n_checkpointed = n_picks - 1

        new_picks = unfinished.where(F.col("pick") > n_checkpointed)
        chunk_candidates = map_with_picks(
            points, new_picks, select_chunk_candidates, candidate_schema
        )
        if can_broadcast:
            # Checkpoint the few candidates, or merging them needs a second worker per core.
            chunk_candidates = chunk_candidates.checkpoint()
        # Checkpoints retain their size estimate. A join or cogroup here would square it on every
        # pass, until query planning spends minutes on huge integers. A union only adds to it.
        picks = (
            picks.unionByName(
                summarize_sets(chunk_candidates, merge_candidates, by),
                allowMissingColumns=True,
            )
            .groupBy(*by)
            .applyInArrow(pick_from_candidates, pick_schema)
            .checkpoint()
        )
    if not can_broadcast:
        points.unpersist()
    return picks.drop("n_blocks", "done")


def _as_picks(rows: pa.Table, sq_dist: np.ndarray, by: Sequence[str]) -> pa.Table:
    """Build the numbered picks table for one set from rows in selection order."""
    return pa.table(
        {
            **{name: rows[name] for name in [*by, "id"]},
            "vec": to_vector_column(coordinates(rows)),
            "sq_dist": sq_dist,
            "pick": np.arange(1, len(rows) + 1),
        }
    )


def grid_summary(points: DataFrame, max_cells: int) -> DataFrame:
    """Downsample 2D points to one per cell on the finest grid with at most ``max_cells`` occupied.

    Returns ``(id, vec, weight, level)``: the point with the smallest id in each cell, the number of
    rows it represents, and the grid level, where cells have side ``2 ** level``. If there are few
    enough distinct positions, each gets its own cell.

    The grids are nested, so merging summaries adds no error, and the result is independent of input
    order and partitioning. The input may include previous summaries; a null or missing ``level``
    indicates a raw point.
    """
    if max_cells < 4:
        raise ValueError(f"points around the origin need 4 cells, got {max_cells}")
    finest_level = -1074
    if "level" not in points.columns:
        points = points.withColumns({"weight": F.lit(None), "level": F.lit(None)})
    cells = points.select(
        "id",
        "vec",
        F.coalesce("weight", F.lit(1)).cast("long").alias("weight"),
        F.coalesce("level", F.lit(finest_level)).cast("long").alias("level"),
    )

    def coarsen(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        xy = coordinates(rows)

        def bin_points(level: int) -> tuple[np.ndarray, np.ndarray]:
            return distinct_positions(np.floor(np.ldexp(xy, -level)))

        # Cell indices must not overflow. At level ``magnitude``, at most four cells are occupied.
        magnitude = math.frexp(np.abs(xy).max())[1]
        level = max(pc.max(rows["level"]).as_py(), magnitude - 1000)
        first_idx, cell_idx = bin_points(level)
        if len(first_idx) > max_cells:
            levels = range(level + 1, magnitude + 1)
            idx = bisect_left(
                levels, True, key=lambda lvl: len(bin_points(lvl)[0]) <= max_cells
            )
            level = levels[idx]
            first_idx, cell_idx = bin_points(level)
        weight = np.bincount(cell_idx, rows["weight"].to_numpy()).astype(np.int64)
        summary = (
            rows.select(["id", "vec"])
            .take(first_idx)
            .append_column("weight", pa.array(weight))
        )
        return summary.append_column("level", pa.repeat(level, len(summary)))

    return summarize_sets(cells, coarsen)
