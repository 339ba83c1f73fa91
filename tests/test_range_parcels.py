"""Test range counts with batched queries on multi-block tables of synthetic points."""

import numpy as np

from tallyspan.operators import ranges
from tallyspan.operators.cells import map_in_cells
from tests.test_density import compute_expected_counts, compute_actual_counts
from tests.test_neighbors import to_points_table


def count_cell_rows_and_queries(
    spark, monkeypatch, points, targets, radii
) -> tuple[int, int]:
    """Verify the range counts, then return the number of rows sent to cells and queries in them."""
    captured = []

    def map_in_cells_spy(queries, *args):
        captured.append(queries.toArrow())
        return map_in_cells(queries, *args)

    monkeypatch.setattr(ranges, "map_in_cells", map_in_cells_spy)
    assert compute_actual_counts(
        spark, points, targets, radii
    ) == compute_expected_counts(points, targets, radii)
    (batches,) = captured
    return len(batches), batches["n_rows"].to_numpy().sum()


def test_queries_spanning_many_cells_are_batched(spark, blocks_of, monkeypatch):
    targets = np.random.default_rng(0).normal(size=(4000, 4))
    blocks_of(100)
    monkeypatch.setattr(ranges, "FEWEST_TILES", 8)
    n_rows, n_queries_sent = count_cell_rows_and_queries(
        spark, monkeypatch, targets[:1800], targets, [0.5, 2.0]
    )
    assert n_rows <= 6 * 16 and n_queries_sent > 5 * 1800


def test_batches_contain_only_queries_partially_overlapping_the_cell(
    spark, blocks_of, monkeypatch
):
    targets = np.random.default_rng(3).uniform(size=(6400, 2))
    points, n_cells = 0.45 + 0.1 * targets[:200], 128
    blocks_of(100)
    _, n_queries_sent = count_cell_rows_and_queries(
        spark, monkeypatch, points, targets, [0.65]
    )
    assert 0 < n_queries_sent < 0.1 * len(points) * n_cells


def test_range_counts_handle_large_null_and_duplicate_ids(spark, blocks_of):
    targets = spark.createDataFrame(to_points_table(np.arange(200.0)[:, None]))
    rows = [
        (2**62 + 1, [0.0]),
        (None, [1.0]),
        (-5, [50.0]),
        (-5, [199.0]),
        (3, [900.0]),
    ]
    blocks_of(50)
    queries = spark.createDataFrame(rows, "id long, vec array<double>")
    actual = (
        ranges.count_within(queries, targets, [2.0]).select("id", "n_within").collect()
    )
    assert len(actual) == 4 and dict(actual) == {2**62 + 1: 3, None: 4, -5: 8, 3: 0}
