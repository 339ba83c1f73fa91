"""Test neighbor joins, components and clustering against brute force on synthetic points."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspan.functions import boxes
from tallyspan.functions.arrays import sq_distances, to_vector_column
from tallyspan.operators import matching, neighbors
from tallyspan.operators.cells import partition_into_cells, map_in_cells
from tallyspan.operators.components import components_by_stars, connected_components
from tallyspan.operators.distances import with_nearest_center
from tallyspan.operators.joins import join_lookup_table
from tests.brute_force import PointSet, components


def to_points_table(matrix: np.ndarray, tags=None) -> pa.Table:
    ids = np.arange(len(matrix))
    return pa.table(
        {
            "id": ids,
            "tag": ids if tags is None else tags,
            "vec": to_vector_column(matrix),
        }
    )


def compute_expected_neighbors(
    matrix, tags, k, among, radius=math.inf, sign=1
) -> list[tuple]:
    expected = []
    for i, point in enumerate(matrix):
        sq_dist = sq_distances(matrix, point)
        tag_masks = {
            "all": tags == tags,
            "other": tags != tags[i],
            "earlier": tags < tags[i],
        }
        is_eligible = (tag_masks | {"same": tags == tags[i]})[among]
        ranked = np.argsort(sign * sq_dist, kind="stable")
        ranked = ranked[is_eligible[ranked] & (np.sqrt(sq_dist[ranked]) <= radius)][:k]
        expected += [(i, pos, j, sq_dist[j]) for pos, j in enumerate(ranked, 1)]
    return expected


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*table.select(["id", "pos", "neighbor_id", "sq_dist"]).to_pydict().values())
    )


def make_clustered_points(
    seed: int, n_points: int, dimension: int, cluster_std: float = 0.02
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(24, dimension))
    return centers[rng.integers(0, 24, n_points)] + rng.normal(
        0, cluster_std, (n_points, dimension)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from([1, 3, 12]),
    st.integers(1, 11),
    st.sampled_from(list(neighbors.TAG_PREDICATES)),
    st.sampled_from([0.0, 0.3, math.inf]),
)
def test_local_nearest_search_matches_brute_force(
    seed, n_points, dimension, k, among, radius
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, rng.integers(1, 9), (n_points, dimension)) * 0.1
    tags = rng.integers(0, rng.integers(1, 99), n_points)
    points = to_points_table(matrix, tags)
    queries = points.append_column(
        "bound", pa.repeat(neighbors.sq_radius(radius), n_points)
    )
    actual, _, _ = neighbors._NeighborSearch(k, among, per_tag=False).run(
        queries, points
    )
    assert to_sorted_tuples(actual) == compute_expected_neighbors(
        matrix, tags, k, among, radius
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from([1, 3, 12]),
    st.integers(1, 11),
    st.sampled_from(list(neighbors.TAG_PREDICATES)),
)
def test_local_farthest_search_matches_brute_force(seed, n_points, dimension, k, among):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, rng.integers(1, 9), (n_points, dimension)) * 0.1
    tags = rng.integers(0, rng.integers(1, 99), n_points)
    points = to_points_table(matrix, tags)
    queries = points.append_column("bound", pa.repeat(math.inf, n_points))
    actual, _, _ = neighbors._NeighborSearch(
        k, among, per_tag=False, farthest=True
    ).run(queries, points)
    expected = compute_expected_neighbors(matrix, tags, k, among, sign=-1)
    assert [
        (*pair, -sq_dist) for *pair, sq_dist in to_sorted_tuples(actual)
    ] == expected


def test_thinning_keeps_first_k_duplicates_per_tag():
    points = to_points_table(np.zeros((900, 2)), np.arange(900) % 30)
    thinned = neighbors._NeighborSearch(2, "same", per_tag=False).thin(points)
    assert thinned["id"].to_pylist() == list(range(60))


@pytest.mark.parametrize("among", ["all", "other", "earlier"])
def test_thinning_large_block_keeps_distinct_points_and_limits_duplicates(among):
    matrix = np.minimum(np.arange(2.0**17), 99_999)[:, None]
    for tags in (None, np.zeros(len(matrix), np.int64)):
        thinned = neighbors._NeighborSearch(1, among, per_tag=False).thin(
            to_points_table(matrix, tags)
        )
        assert 100_000 <= len(thinned) <= 100_001


def test_tree_traversal_without_pruning_yields_bounded_batches(monkeypatch):
    monkeypatch.setattr(boxes, "MOST_BRANCHES", 100)
    corners = np.zeros((64, 1))
    tags = np.zeros(64, np.int64)
    tree = boxes.BoundingBoxTree(corners, corners, tags, tags)
    batches = [
        list(zip(*batch))
        for batch in tree.walk(500, lambda q, _: 0.0 * q, np.zeros_like)
    ]
    assert max(map(len, batches)) <= 100
    assert sorted(pair for batch in batches for pair in batch) == list(
        np.ndindex(500, 64)
    )


def test_local_search_prunes_most_distance_computations(monkeypatch):
    pair_counts = []

    def sq_distances_spy(a, b):
        pair_counts.append(np.broadcast(a, b).size // a.shape[-1])
        return sq_distances(a, b)

    monkeypatch.setattr(neighbors, "sq_distances", sq_distances_spy)
    points = to_points_table(make_clustered_points(1, 20_000, 4))
    queries = points.append_column("bound", pa.repeat(math.inf, len(points)))
    neighbors._NeighborSearch(5, "other", per_tag=False).run(queries, points)
    assert sum(pair_counts) < 0.01 * len(points) ** 2


@pytest.mark.parametrize(
    ("among", "k", "dimension", "radius"),
    [("other", 5, 4, math.inf), ("earlier", 2, 2, math.inf), ("all", 40, 12, 0.5)],
)
def test_partitioned_nearest_neighbors_handle_ties_duplicates_and_outliers(
    spark, blocks_of, among, k, dimension, radius
):
    matrix = np.round(make_clustered_points(2, 900, dimension, 0.1), 1)
    matrix[::3], matrix[1:9:3] = matrix[0], [[1e6], [-1e9], [1e100]]
    tags = (
        np.arange(900) if among == "other" else (np.argsort(matrix[:, 0]) % 90 + 1) // 2
    )
    blocks_of(40)
    points = spark.createDataFrame(to_points_table(matrix, tags)).repartition(5)
    actual = neighbors.nearest_neighbors(points, points, k, among, radius).toArrow()
    assert to_sorted_tuples(actual) == compute_expected_neighbors(
        matrix, tags, k, among, radius
    )


@pytest.mark.parametrize(
    ("among", "k", "dimension"), [("other", 3, 2), ("same", 40, 12)]
)
def test_partitioned_farthest_neighbors_match_brute_force(
    spark, blocks_of, among, k, dimension
):
    matrix = np.round(make_clustered_points(2, 900, dimension, 0.1), 1)
    matrix[::3], matrix[1:9:3] = matrix[0], [[1e6], [-1e9], [1e100]]
    tags = np.arange(900) if among == "other" else np.minimum(np.arange(900) // 30, 4)
    blocks_of(40)
    points = spark.createDataFrame(to_points_table(matrix, tags)).repartition(5)
    actual = neighbors.farthest_neighbors(points, points, k, among).toArrow()
    assert to_sorted_tuples(actual) == compute_expected_neighbors(
        matrix, tags, k, among, sign=-1
    )


def test_overlapping_groups_are_partitioned_into_separate_cells(spark, blocks_of):
    tags = np.repeat([7, -2, 2**62], [5400, 2600, 1000])
    blocks_of(400)
    points = spark.createDataFrame(
        to_points_table(make_clustered_points(3, 9000, 3), tags)
    )
    _, cells = partition_into_cells(points, tags_apart=True)
    leaves = slice(cells.boxes.n_leaves, None)
    n_mixed = (cells.boxes.least[leaves] < cells.boxes.greatest[leaves]).sum()
    assert cells.n_slices.max() == 1 and n_mixed <= 0.2 * cells.boxes.n_leaves


def test_cell_slice_size_is_bounded_with_many_duplicate_points(spark, blocks_of):
    matrix = make_clustered_points(3, 9000, 3)
    matrix[::3] = 0.0
    blocks_of(400)
    partitioned, cells = partition_into_cells(
        spark.createDataFrame(to_points_table(matrix))
    )
    sizes = [
        row["count"] for row in partitioned.groupBy("cell", "slice").count().collect()
    ]
    assert sum(sizes) == 9000 and max(sizes) < 500 and cells.n_slices.max() >= 8


@pytest.fixture
def rows_sent(monkeypatch):
    """Record how many rows each pass sends to cells."""
    counts = []

    def map_in_cells_spy(queries, *args):
        counts.append(queries.count())
        return map_in_cells(queries, *args)

    for module in (neighbors, matching):
        monkeypatch.setattr(module, "map_in_cells", map_in_cells_spy)
    return counts


@pytest.mark.parametrize("dimension", [3, 32])
def test_center_assignment_prunes_most_blocks(spark, blocks_of, rows_sent, dimension):
    matrix = make_clustered_points(4, 9000, dimension)
    points = spark.createDataFrame(to_points_table(matrix[:3000])).withColumn(
        "id", F.lit(7)
    )
    centers = spark.createDataFrame(to_points_table(matrix[3000:]))
    blocks_of(250)
    named_centers = centers.union(centers).withColumn("name", -F.col("id"))
    assigned = (
        with_nearest_center(points, named_centers, carry=["name"])
        .orderBy("tag")
        .collect()
    )

    sq_dist = sq_distances(matrix[:3000, None], matrix[3000:])
    assert [row.center_id for row in assigned] == sq_dist.argmin(axis=1).tolist()
    assert [row.sq_dist for row in assigned] == sq_dist.min(axis=1).tolist()
    assert all(row.name == -row.center_id and row.id == 7 for row in assigned)
    assert 0 < sum(rows_sent) < 0.25 * len(assigned) * 6000 / 250


@pytest.mark.parametrize(("farthest", "dimension"), [(False, 32), (True, 3)])
def test_grouped_center_assignment_prunes_most_blocks(
    spark, blocks_of, rows_sent, farthest, dimension
):
    # Two large groups with colliding key hashes, one small group, and one without centers.
    # IDs are not unique.
    keys = [(None, 1), (1, None), (2, 2), (3, 3)]
    n_centers = [4000, 3000, 20, 0]
    matrix = make_clustered_points(9, 9000, dimension)
    centers_by_group = np.split(matrix[1980:], np.cumsum(n_centers)[:-1])
    points = [(*keys[i % 4], i, matrix[i].tolist()) for i in range(1980)]
    centers = [
        (*key, i, vec.tolist(), 10 * i + group_idx)
        for group_idx, key in enumerate(keys)
        for i, vec in enumerate(centers_by_group[group_idx])
    ]
    schema = "a int, b int, id long, vec array<double>"
    points = spark.createDataFrame(points, schema)
    centers = spark.createDataFrame(centers * 2, f"{schema}, name long")
    blocks_of(125)
    assigned = with_nearest_center(
        points, centers, ["a", "b"], farthest, ["name"]
    ).collect()

    assert sorted(row.id for row in assigned) == [i for i in range(1980) if i % 4 < 3]
    for row in assigned:
        sq_dist = sq_distances(centers_by_group[row.id % 4], matrix[row.id])
        best = sq_dist.argmax() if farthest else sq_dist.argmin()
        assert (row.center_id, row.sq_dist) == (best, sq_dist[best])
        assert (row.a, row.b, row.name) == (*keys[row.id % 4], 10 * best + row.id % 4)
    assert 0 < sum(rows_sent) < 0.25 * 495 * 7000 / 125


def test_grouped_matching_prunes_most_cells(spark, blocks_of, rows_sent):
    matrix = np.random.default_rng(10).normal(size=(2440, 2))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    groups = {
        None: matrix[:1400],
        "large": matrix[1400:2400] * 3,
        "small": matrix[2400:],
    }
    rows = [
        (key, i, vec.tolist()) for key in groups for i, vec in enumerate(groups[key])
    ]
    blocks_of(64)
    points = spark.createDataFrame(rows, "tag string, id long, vec array<double>")
    selected = matching.greedy_matching(points, 5, ["tag"]).orderBy("pick").collect()
    for key, members in groups.items():
        expected = PointSet(range(len(members)), members).matching(5)
        assert [row.id for row in selected if row.tag == key] == expected
    assert 0 < sum(rows_sent) < 0.25 * (1400**2 + 1000**2) / 64


@pytest.mark.parametrize("shape", ["circle", "clusters"])
def test_matching_prunes_most_cells_for_unit_vectors(
    spark, blocks_of, rows_sent, shape
):
    if shape == "circle":
        matrix = np.random.default_rng(5).normal(size=(1600, 2))
    else:
        matrix = make_clustered_points(5, 1600, 16)
        matrix[::2] *= -1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    blocks_of(64)
    selected = matching.greedy_matching(
        spark.createDataFrame(to_points_table(matrix)), 6
    ).orderBy("pick")
    assert [row.id for row in selected.collect()] == PointSet(
        range(1600), matrix
    ).matching(6)
    assert 0 < sum(rows_sent) < 0.25 * 1600 * 1600 / 64


@pytest.mark.parametrize("find", [connected_components, components_by_stars])
def test_components_handle_long_path_star_and_self_loop(spark, blocks_of, find):
    path = np.random.default_rng(6).permutation(400).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
    ]
    blocks_of(10)
    edges_df = spark.createDataFrame([*edges, *edges[:9], (None, 3)], "a long, b long")
    expected = {node: root for node, root in components(edges).items() if node != root}
    assert dict(find(edges_df).collect()) == expected


@pytest.mark.parametrize("block", [5, 1000])
def test_lookup_join_spreads_skewed_key_across_partitions(spark, blocks_of, block):
    skewed_df = spark.range(0, 6000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") - 5900, F.lit(0))
    )
    lookup_df = spark.range(90).select(
        F.col("id").alias("key"), (2 * F.col("id")).alias("value")
    )
    blocks_of(block)
    joined = join_lookup_table(
        skewed_df, lookup_df.hint("merge") if block == 5 else lookup_df, ["key"], "left"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert all(row.value == (2 * row.key if row.key < 90 else None) for row in joined)
    assert (
        len(joined) == 6000 and max(Counter(row.task for row in joined).values()) < 1500
    )


def make_edge_case_2d_points() -> np.ndarray:
    """Generate a long spiral, duplicates, diagonals near the distance threshold, and outliers."""
    angles = np.sqrt(np.arange(1, 700)) * 0.55
    diagonal = np.linspace(0, 3, 150)[:, None] * [1, 1] + [60, 0]
    return np.vstack(
        [
            2 * angles[:, None] * np.column_stack([np.cos(angles), np.sin(angles)]),
            np.tile([50.0, 50.0], (600, 1)),
            [[50.0, 51.0], [50.0, 52.0], [51.0 + 1e-9, 50.0]],
            diagonal,
            diagonal + [0.7, -0.7],
            diagonal + [1.42, -1.42],
            np.random.default_rng(7).uniform(-60, -45, (330, 2)),
            np.arange(12)[:, None] * [0.25, 0] + [2.0**40 / 1.5 - 1.5, 0],
            [[1e15, 0.0], [1e15 + 1, 0.0], [1e15 + 1, 0.5], [1e140, 0.0], [-1e140, 0.0]]
            * 2,
        ]
    )
