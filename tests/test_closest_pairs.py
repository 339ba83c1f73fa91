"""Tests for closest pairs between tags in multi-block tables. All points are synthetic."""

import numpy as np

from tallyspan.functions.arrays import sq_distances
from tallyspan.operators import neighbors
from tallyspan.operators.cells import map_in_cells


def test_distant_points_are_pruned_before_cell_search(spark, blocks_of, monkeypatch):
    blocks_of(256)
    points = np.array(
        [[x + 50.0 * (x >= 1000), y] for x in range(2000) for y in (0.0, 1.0)]
    )
    rows = [(i, i // 2000, point) for i, point in enumerate(points.tolist())]
    query_counts = []

    def map_in_cells_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return map_in_cells(queries_df, *args)

    monkeypatch.setattr(neighbors, "map_in_cells", map_in_cells_spy)
    points_df = spark.createDataFrame(rows, "id long, tag long, vec array<double>")
    actual = sorted(map(tuple, neighbors.closest_pairs(points_df).collect()))
    min_sq_dist = sq_distances(points[:2000, None], points[2000:]).min()
    assert actual == [(0, 1, min_sq_dist, 1998, 2000), (1, 0, min_sq_dist, 1998, 2000)]
    assert sum(query_counts) < len(points) / 4
