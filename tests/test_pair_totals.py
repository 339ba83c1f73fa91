"""Test that per-tile distance aggregation is exact, memory-bounded and computes each pair once."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyspan.functions.arrays import sq_distances, to_vector_column
from tallyspan.operators import distances
from tests.comparing import approx_or_none


def block(points: np.ndarray) -> pa.Table:
    return pa.table({"id": np.arange(len(points)), "vec": to_vector_column(points)})


def make_point_cloud(n_points: int, shape: str = "plain") -> np.ndarray:
    points = np.random.default_rng(n_points).normal(size=(n_points, 32))
    if shape == "stray":
        points[7] = 1e7
    elif shape == "far clumps":
        points[::2] += 1e6
    elif shape == "copies":
        points[::3] = points[1]
    elif shape == "near copies":
        points[-50:] = points[:50] + 1e-9
    return points


def test_outlier_does_not_trigger_distance_recomputation(monkeypatch):
    pair_counts = []

    def sq_distances_spy(a, b):
        pair_counts.append(len(a))
        return sq_distances(a, b)

    monkeypatch.setattr(distances, "sq_distances", sq_distances_spy)
    distances._distance_totals(
        block(make_point_cloud(200)), block(make_point_cloud(1000, "stray"))
    )
    assert sum(pair_counts) == 0


def test_peak_memory_is_bounded_with_many_short_distances():
    left = block(make_point_cloud(64, "far clumps"))
    right = block(make_point_cloud(16_384, "far clumps"))
    tracemalloc.start()
    try:
        distances._distance_totals(left, right)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * right.nbytes


def test_block_self_join_skips_symmetric_pairs(monkeypatch):
    original_sqrt, sqrt_counts = np.sqrt, []

    def sqrt_spy(values, **kwargs):
        sqrt_counts.append(values.size)
        return original_sqrt(values, **kwargs)

    points = block(make_point_cloud(4000))
    monkeypatch.setattr(np, "sqrt", sqrt_spy)
    distances._distance_totals(points, points)
    assert math.comb(4000, 2) <= sum(sqrt_counts) < 1.2 * math.comb(4000, 2)


def test_rejects_blocks_with_mismatched_dimensions():
    with pytest.raises(ValueError, match="differ in dimension"):
        distances._distance_totals(
            block(make_point_cloud(10)[:, :1]), block(make_point_cloud(20))
        )


@pytest.mark.parametrize(
    "rows_per_block", [2000, 500], ids=["one block", "three blocks"]
)
@pytest.mark.parametrize(
    "shape", ["plain", "stray", "far clumps", "copies", "near copies"]
)
def test_pair_statistics_match_brute_force_across_batches(
    spark, blocks_of, shape, rows_per_block
):
    blocks_of(rows_per_block)
    points = make_point_cloud(1400, shape)
    dist = np.concatenate(
        [np.linalg.norm(points[:i] - points[i], axis=1) for i in range(1400)]
    )
    row = distances.pair_statistics(spark.createDataFrame(block(points))).first()
    assert (row.n_points, row.n_pairs) == (1400, len(dist))
    assert row.avg_dist == approx_or_none(dist.mean(), 1e-12)
    assert row.min_dist == approx_or_none(dist.min(), 1e-12)
    assert row.diameter == approx_or_none(dist.max(), 1e-12)
