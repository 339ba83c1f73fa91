"""Process arbitrarily large point sets with NumPy in blocks of bounded size.

Sets may be heavily skewed, so a task cannot assume that a whole set fits in memory. These functions
split large sets into blocks, co-locate points with the targets they are compared against, and merge
per-task summaries. A single setting, ``spark.tallyspan.blockRows``, limits both block and broadcast
size. It controls how work is partitioned and never changes the result of an exact operator.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.sources.folders import require_checkpoint_dir

BLOCK_ROWS_SETTING = "spark.tallyspan.blockRows"
DEFAULT_BLOCK_ROWS = 65_536

# Above this many sets, a chunk has so few points per set that a shuffle is faster than a broadcast.
MAX_BROADCAST_SETS = 2048

# Even a few high-dimensional targets can be large, so broadcasts also have a byte limit.
MAX_BROADCAST_BYTES = 128 << 20

# Maximum number of summaries that one task merges per set.
FAN_IN = 32

MeasureFn = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


def block_rows(spark: SparkSession) -> int:
    """Return the block size in points. A task holds at most a few blocks, and a broadcast one."""
    block_size = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if block_size < 1:
        raise ValueError(f"{BLOCK_ROWS_SETTING} must be at least 1, got {block_size}")
    return block_size


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions than that."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def with_partition_no(df: DataFrame, n_partitions: int, exact_count: bool) -> DataFrame:
    """Add ``partition_no``, first repartitioning to ``n_partitions`` if the input has fewer.

    If it has more, the partition ids are kept, or taken modulo ``n_partitions`` when
    ``exact_count`` is set. Partitions are never coalesced, so a small ``n_partitions`` does not
    limit parallelism on a large table.
    """
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    if df.rdd.getNumPartitions() < n_partitions:
        df = df.repartition(n_partitions)
    part_id = F.spark_partition_id()
    return df.withColumn(
        "partition_no", part_id % n_partitions if exact_count else part_id
    )


class BlockCounts(NamedTuple):
    """Number of blocks per set. ``table`` and ``total`` cover only sets with multiple blocks."""

    by: Sequence[str]
    table: DataFrame
    largest: int
    total: int

    def attach(self, df: DataFrame, col_name: str = "n_blocks") -> DataFrame:
        """Add a column with the block count of each row's set."""
        if self.largest == 1 or not self.by:
            return df.withColumn(col_name, F.lit(self.largest))
        counts = self.table.toDF("set_hash", col_name)
        joined = df.join(
            counts, F.xxhash64(F.lit(0), *self.by) == F.col("set_hash"), "left"
        )
        return joined.drop("set_hash").fillna(1, col_name)


def count_blocks(
    df: DataFrame, by: Sequence[str], block_size: int, points_per_row: Column | int = 1
) -> BlockCounts:
    """Count how many blocks of about ``block_size`` points each set needs."""
    spark = df.sparkSession
    large_sets = (
        df.groupBy(F.xxhash64(F.lit(0), *by).alias("set_hash"))
        .agg(F.ceil(F.sum(F.lit(points_per_row)) / block_size).alias("n_blocks"))
        .where(F.col("n_blocks") > 1)
    )
    head = large_sets.limit(block_rows(spark) + 1).toArrow()
    if not len(head):
        return BlockCounts(by, large_sets, 1, 0)
    if len(head) <= block_rows(spark):
        counts = head["n_blocks"].to_pylist()
        return BlockCounts(
            by, F.broadcast(spark.createDataFrame(head)), max(counts), sum(counts)
        )
    require_checkpoint_dir(spark)
    counts_df = large_sets.checkpoint()
    return BlockCounts(
        by, counts_df, *counts_df.agg(F.max("n_blocks"), F.sum("n_blocks")).first()
    )


def set_numbers(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Return the set id of each row of an Arrow table, assigned in order of first appearance."""
    set_ids = np.zeros(len(table), np.int64)
    for name in by:
        encoded = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        )
        composite_keys = set_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        set_ids = (
            pc.dictionary_encode(composite_keys).indices.to_numpy().astype(np.int64)
        )
    return set_ids


def split_sets(table: pa.Table, by: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key, rows)`` for each set in an Arrow table, preserving row order within a set."""
    set_ids = set_numbers(table, by)
    if by:
        table = table.take(np.argsort(set_ids, kind="stable"))
    for start, stop in pairwise([0, *np.bincount(set_ids).cumsum()]):
        yield tuple(table[name][start].as_py() for name in by), table[start:stop]


def chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``chunk_size`` rows. The last one may be shorter."""
    buffered, n_buffered = [], 0
    for batch in batches:
        while n_buffered + len(batch) >= chunk_size:
            yield pa.Table.from_batches([*buffered, batch[: chunk_size - n_buffered]])
            batch = batch[chunk_size - n_buffered :]
            buffered = []
            n_buffered = 0
        buffered.append(batch)
        n_buffered += len(batch)
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def map_with_targets(
    points: DataFrame,
    targets: DataFrame,
    measure_fn: MeasureFn,
    schema: StructType | str,
    by: Sequence[str] = (),
    combine: Callable[[DataFrame], DataFrame] | None = None,
    whole_sets: bool = False,
    instead_of_tiles: Callable[[], DataFrame | None] = lambda: None,
    points_per_row: int = 1,
) -> DataFrame:
    """Apply ``measure_fn(points, targets)``, covering each point-target pair in a set exactly once.

    Targets that fit in one block are broadcast, which avoids shuffling the points. Otherwise both
    sides are split into blocks, and each point block is paired with each target block of its set to
    form a tile. A point may then appear in several calls, and ``combine`` merges the partial
    results. ``whole_sets`` keeps a set's targets in one block; use it only when every target set is
    known to be small, such as k centers. Callers that can prune most block pairs may pass an
    alternative strategy as ``instead_of_tiles``, which returns None to fall back to tiling. If each
    row packs up to ``points_per_row`` points, the rows per block are reduced by that factor.

    Both sides must have an ``id`` column. Rows are not deduplicated. The tables passed to
    ``measure_fn`` are never empty, and the targets are sorted by id.
    """
    spark = points.sparkSession
    block_size = block_rows(spark)

    head = targets.limit(block_size + 1).toArrow()
    target_rows = min(
        block_size, max(MAX_BROADCAST_BYTES * len(head) // max(head.nbytes, 1), 1)
    )
    if (
        len(head) <= target_rows
        and set_numbers(head, by).max(initial=0) < MAX_BROADCAST_SETS
    ):
        broadcast_targets = spark.sparkContext.broadcast(head.sort_by("id"))

        def measure_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            targets_by_key = dict(split_sets(broadcast_targets.value, by))
            for chunk in chunks(batches, max(block_size // points_per_row, 1)):
                for key, rows in split_sets(chunk, by):
                    if key in targets_by_key:
                        for result in measure_fn(rows, targets_by_key[key]):
                            yield from result.to_batches()

        return points.mapInArrow(measure_partition, schema)
    if (results := instead_of_tiles()) is not None:
        return results

    # Checkpoint so that all tiles see the same rows, even after a retry. Points are assigned to
    # blocks by a unique row id (``place``), since using ``id`` would put all duplicates in one.
    require_checkpoint_dir(spark)
    points_df = points.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    target_rows = None if whole_sets else target_rows
    targets_df = targets.checkpoint()
    per_row = min(points_per_row, block_size)
    results = map_tiles(
        points_df,
        targets_df,
        measure_fn,
        schema,
        by,
        target_rows,
        points_per_row=per_row,
    )
    return combine(results) if combine else results


def map_tiles(
    points: DataFrame,
    targets: DataFrame,
    measure_fn: MeasureFn,
    schema: StructType | str,
    by: Sequence[str],
    target_rows: int | None = None,
    first_task: Column | None = None,
    points_per_row: Column | int = 1,
) -> DataFrame:
    """Apply ``measure_fn`` to each tile: a point block paired with a target block of the same set.

    Points are hashed into blocks by their ``place`` column and are scanned twice. Targets are split
    into blocks of ``target_rows``, if given. A set's tiles are assigned to consecutive tasks
    starting at ``first_task``, which defaults to a hash of the set's key. Each row of ``points``
    counts as ``points_per_row`` points toward the block size.
    """
    spark = points.sparkSession
    point_blocks = count_blocks(points, by, block_rows(spark), points_per_row)
    sides = [point_blocks.attach(side) for side in (points, targets)]
    if target_rows is None:
        sides = [side.withColumn("n_target_blocks", F.lit(1)) for side in sides]
    else:
        target_blocks = count_blocks(targets, by, target_rows)
        sides = [target_blocks.attach(side, "n_target_blocks") for side in sides]

    # Tiles with many targets are expensive, so split those sets further if it improves parallelism.
    n_target_blocks = F.col("n_target_blocks")
    n_fine_blocks = F.least(
        8 * F.col("n_blocks"), F.lit(2 * spark.sparkContext.defaultParallelism)
    )
    n_point_blocks = F.greatest("n_blocks", F.when(n_target_blocks > 1, n_fine_blocks))

    # Spark's Arrow writer takes quadratic time on consecutive null arrays. Arrays present on both
    # sides therefore share a top-level column, outside the struct that is null for the other side.
    names = {"point": points.drop("place").columns, "target": targets.columns}
    common_fields = [field for field in points.dtypes if field in targets.dtypes]
    shared = {
        name: f"shared_{name}"
        for name, dtype in common_fields
        if dtype.startswith("array")
    }

    def pack_side(side: str) -> list[Column]:
        nested = F.struct(*(name for name in names[side] if name not in shared))
        return [
            nested.alias(side),
            *(F.col(name).alias(alias) for name, alias in shared.items()),
        ]

    def unpack_side(tile: pa.Table, side: str) -> pa.Table:
        rows = tile.select([side, *shared.values()]).filter(tile[side].is_valid())
        nested = pa.Table.from_struct_array(rows[side])
        columns = [
            rows[shared[name]] if name in shared else nested[name]
            for name in names[side]
        ]
        return pa.table(columns, names[side])

    point_side = sides[0].select(
        *by,
        n_target_blocks,
        F.pmod(F.xxhash64("place"), n_point_blocks).alias("point_block"),
        F.explode(F.sequence(F.lit(0), n_target_blocks - 1)).alias("target_block"),
        *pack_side("point"),
    )
    target_side = sides[1].select(
        *by,
        n_target_blocks,
        F.explode(F.sequence(F.lit(0), n_point_blocks - 1)).alias("point_block"),
        F.pmod(F.xxhash64("id"), n_target_blocks).alias("target_block"),
        *pack_side("target"),
    )
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def measure_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        if 0 < tile["point"].null_count < len(tile):
            for result in measure_fn(
                unpack_side(tile, "point"), unpack_side(tile, "target").sort_by("id")
            ):
                yield from result.cast(arrow_schema).to_batches()

    # Assign tiles to partitions round-robin; hash partitioning would distribute them unevenly.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tile_idx = F.col("point_block") * n_target_blocks + F.col("target_block")
    first_task = F.hash(F.lit(0), *by) if first_task is None else first_task
    return (
        point_side.unionByName(target_side, allowMissingColumns=True)
        .withColumn("task", F.pmod(first_task + tile_idx, n_partitions).cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy(*by, "point_block", "target_block", "task")
        .applyInArrow(measure_tile, schema)
    )


def summarize_sets(
    df: DataFrame,
    reduce_fn: Callable[[pa.Table], pa.Table],
    by: Sequence[str] = (),
    most_rows: float = math.inf,
) -> DataFrame:
    """Reduce each set to a bounded-size summary in one pass, shuffling only the summaries.

    ``reduce_fn`` takes rows from one set and returns a bounded number of rows with the same schema.
    Like a combiner, it is reapplied to unions of its own output: first within each task, then in a
    tree reduction whose depth depends on the number of tasks. A task reads one block at a time,
    capped at ``most_rows`` rows; use that cap for rows much wider than a point.
    """
    spark = df.sparkSession
    chunk_size = min(block_rows(spark), most_rows)
    schema = df.schema.toNullable()

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for chunk in chunks(batches, chunk_size):
            for key, rows in split_sets(chunk, by):
                previous = [summaries[key]] if key in summaries else []
                summaries[key] = reduce_fn(pa.concat_tables([*previous, rows])).cast(
                    rows.schema
                )
        for summary in summaries.values():
            yield from summary.to_batches()

    require_checkpoint_dir(spark)
    summaries = df.mapInArrow(reduce_partition, schema).checkpoint()
    tasks_per_set = summaries.rdd.getNumPartitions()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) if by else 1
    while tasks_per_set > 1:
        # A set's summaries occupy consecutive partitions, starting at its ``first_task``.
        n_tasks = max(tasks_per_set, n_partitions)
        tasks_per_set = math.ceil(tasks_per_set / FAN_IN)
        first_task = F.pmod(F.xxhash64(F.lit(0), *by), F.lit(n_partitions))
        task_offset = (
            F.pmod(F.spark_partition_id() - first_task, F.lit(n_tasks)) % tasks_per_set
        )
        summaries = (
            summaries.withColumn("task", (first_task + task_offset).cast("int"))
            .repartitionById(max(tasks_per_set, n_partitions), "task")
            .drop("task")
            .mapInArrow(reduce_partition, schema)
        )
    return summaries
