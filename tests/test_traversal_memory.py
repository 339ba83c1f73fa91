"""Tests for Python worker memory use in farthest-first traversal. All points are synthetic."""

import re

import numpy as np
from pyspark.sql import functions as F

from tallyspan.functions.arrays import farthest_first_indices
from tallyspan.operators import traversal
from tests.test_neighbors import to_points_table


def test_traversal_uses_one_worker_per_task_and_bounded_batches(
    spark, blocks_of, all_plans_of, monkeypatch
):
    nearest = traversal.nearest

    def nearest_with_row_limit(points, targets):
        if len(points) > 50:
            raise MemoryError(f"{len(points)} points were measured at once")
        return nearest(points, targets)

    monkeypatch.setattr(traversal, "MEASURED_ROWS", 50)
    monkeypatch.setattr(traversal, "nearest", nearest_with_row_limit)
    matrix = np.random.default_rng(0).integers(0, 9, (1500, 3)).astype(float)
    blocks_of(400)
    points = spark.createDataFrame(to_points_table(matrix)).coalesce(2)
    centers = traversal.farthest_first(points, 6, start_order=F.col("id"))
    stages = re.split("Exchange|== Physical Plan ==", all_plans_of(centers))
    assert any("measure_partition" in stage for stage in stages)
    assert not any(
        "measure_partition" in stage and "shrink_partition" in stage for stage in stages
    )
    assert [
        row.id for row in centers.orderBy("pick").collect()
    ] == farthest_first_indices(matrix, 6)[0].tolist()
