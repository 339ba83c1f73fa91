"""Verify the guarantees of jobs with multiple valid outputs against brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspan.plans import (
    centers,
    classes,
    counting_sql,
    diameters,
    diversity,
    estimates,
    learning,
    vocabulary,
    words,
)
from tallyspan.sources.folders import VersionedFolder
from tallyspan.sources.sql import CLASS_LINE_PARSE_RESULTS
from tests.brute_force import PointSet
from tests.comparing import approx_or_none, run_sql
from tests.odd_tables import START_TIME, write_tables

parametrize_without_blocks = pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "single", "empty"], indirect=True
)


def compute_exact_word_counts(data_dir):
    return {
        row["word"]: row
        for row in run_sql(counting_sql.WORD_COUNTS, data_dir).to_pylist()
    }


def get_validated_ids(rows, id_col):
    """Return the result's IDs, asserting they are unique and sorted and that slots cover 1..n."""
    ids = [row[id_col] for row in sorted(rows)]
    assert ids == sorted(set(ids))
    assert sorted(row.slot for row in rows) == list(range(1, len(rows) + 1))
    return ids


def group_points_by_label(data_dir):
    groups = PointSet.of_vectors(data_dir).by_class()
    return {label: group for label, group in groups.items() if label is not None}


def to_pickup_rows(positions):
    return [
        (i, 1, "basic", START_TIME, START_TIME, *xy)
        for i, xy in enumerate(positions.tolist())
    ]


@parametrize_without_blocks
def test_two_stage_word_counts(spark, data_dir):
    exact = compute_exact_word_counts(data_dir)
    by_bucket = words.word_counts_random_buckets(spark, data_dir).collect()
    by_partition = words.word_counts_by_partition(spark, data_dir).collect()
    for rows in (by_bucket, by_partition):
        assert {row.word: row.cnt for row in rows} == {
            w: row["cnt"] for w, row in exact.items()
        }
        for _, cnt, n_partials, max_partial in rows:
            assert cnt / n_partials <= max_partial <= cnt - n_partials + 1
    for row in by_bucket:
        n_docs = exact[row.word]["n_docs"]
        assert row.n_buckets == 7 if n_docs >= 200 else row.n_buckets <= min(7, n_docs)


@parametrize_without_blocks
def test_vocabulary_size_estimate(spark, data_dir):
    exact = compute_exact_word_counts(data_dir)
    expected = {("all", None): (sum(row["cnt"] for row in exact.values()), len(exact))}
    for row in run_sql(counting_sql.FEED_VOCABULARY, data_dir).to_pylist():
        expected["feed", row["feed"]] = row["n_tokens"], row["n_words"]
    rows = vocabulary.approx_vocabulary_size(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        n_tokens, n_words = expected[row.tier, row.feed]
        assert (row.n_tokens, row.approx_words) == (
            n_tokens,
            pytest.approx(n_words, rel=0.03),
        )


@parametrize_without_blocks
@pytest.mark.parametrize("share", [0.001, 0.02])
def test_frequent_words(spark, data_dir, share):
    exact = {
        word: row["cnt"] for word, row in compute_exact_word_counts(data_dir).items()
    }
    threshold = share * sum(exact.values())
    rows = vocabulary.approx_frequent_words(spark, data_dir, share).collect()
    assert {row.word for row in rows} >= {
        word for word, cnt in exact.items() if cnt >= threshold
    }
    for row in rows:
        assert exact[row.word] >= 0.8 * threshold
        assert abs(row.approx_cnt - exact[row.word]) <= 0.1 * threshold
        assert row.n_tokens == sum(exact.values())


@parametrize_without_blocks
def test_class_report(spark, data_dir):
    labels = run_sql(CLASS_LINE_PARSE_RESULTS, data_dir)["label"].to_pylist()
    counts = Counter(label for label in labels if label is not None)
    sorted_labels = sorted(counts, key=lambda label: label.encode("utf-16-be"))
    top_label = max(sorted_labels, key=counts.get, default=None)
    expected = [
        (label, counts[label], pos, label == top_label, labels.count(None))
        for pos, label in enumerate(sorted_labels, 1)
    ]
    rows = classes.class_report_job(spark, data_dir).orderBy("pos").collect()
    assert [row[:5] for row in rows] == expected
    mean_size = counts.total() / 7
    assert all(
        mean_size <= row.max_partition_size <= 1.1 * mean_size + 50 for row in rows
    )

    by_partition = classes.class_counts_by_partition(spark, data_dir).collect()
    assert {row.label: row.cnt for row in by_partition} == counts
    assert all(row.max_partition_size <= mean_size + 3 for row in by_partition)


def test_counts_by_partition_report_skew(spark):
    rows = (
        [(0, "a")] * 5
        + [(0, "b")] * 2
        + [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (2, "c")]
    )
    items = spark.createDataFrame(rows, "part int, label string").repartitionById(
        3, "part"
    )
    expected = [("a", 6, 2, 5, 7), ("b", 5, 2, 3, 7), ("c", 1, 1, 1, 7)]
    assert sorted(classes.count_classes_by_partition(items, 3).collect()) == expected
    by_word = words.count_words_by_partition(
        items.select(F.col("label").alias("line")), 2
    )
    assert sorted(by_word.collect()) == [row[:4] for row in expected]
    rebalanced = classes.count_classes_by_partition(items.coalesce(1), 4).collect()
    assert all(3 <= row.max_partition_size <= 4 for row in rebalanced)


def test_counts_use_exact_number_of_requested_partitions(spark):
    rows = (
        [(0, "a")] * 5
        + [(0, "b")] * 2
        + [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (2, "c")]
    )
    items = spark.createDataFrame(rows, "part int, label string").repartitionById(
        3, "part"
    )
    expected = [("a", 6, 2, 5, 11), ("b", 5, 1, 5, 11), ("c", 1, 1, 1, 11)]
    assert (
        sorted(classes.count_classes_by_partition(items, 2, exactly=True).collect())
        == expected
    )
    lines = items.select(F.col("label").alias("line"))
    by_word = words.count_words_by_partition(lines, 2, exactly=True)
    assert sorted(by_word.collect()) == [row[:4] for row in expected]
    for n_input_partitions in (1, 5, 12):
        single_label_df = spark.range(0, 60, 1, n_input_partitions).select(
            F.lit("a").alias("label")
        )
        assert (
            classes.count_classes_by_partition(single_label_df, 5, exactly=True)
            .first()
            .n_partitions
            == 5
        )


@parametrize_without_blocks
def test_rebalancing_keeps_every_row(spark, data_dir, tmp_path):
    sizes = classes.rebalance_pickups(spark, data_dir, str(tmp_path)).collect()
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet")
    total = pickups.count()
    assert sorted(row.partition_no for row in sizes) == list(range(16))
    assert sum(row.n_rows for row in sizes) == total
    assert all(
        row.total_rows == total and abs(row.n_rows - total / 16) <= 3 for row in sizes
    )

    version = VersionedFolder(spark, tmp_path).current()
    stored = (
        spark.read.schema(pickups.schema)
        .parquet(f"{version}/pickups")
        .select(pickups.columns)
    )
    assert pickups.exceptAll(stored).isEmpty()


@parametrize_without_blocks
def test_sample(spark, data_dir):
    points = PointSet.of_pickups(data_dir)
    rows = estimates.sample_k_points(spark, data_dir).collect()
    ids = get_validated_ids(rows, "pickup_id")
    assert len(ids) == min(1000, len(points))
    assert [[row.lat, row.lon] for row in sorted(rows)] == points.subset(
        ids
    ).matrix.tolist()
    if len(points) >= 1000:
        decile_counts = Counter(points.index[i] * 10 // len(points) for i in ids)
        assert all(55 <= decile_counts[decile] <= 145 for decile in range(10))


def test_sample_is_independent_of_layout_and_duplicates(spark, tmp_path):
    rows = to_pickup_rows(np.random.default_rng(0).random((300, 2)))
    baseline_dir = write_tables(tmp_path / "plain", pickups=rows)
    duplicates_dir = write_tables(
        tmp_path / "flooded", 4, pickups=rows[::-1] + rows[:1] * 5000
    )
    samples = [
        estimates.sample_k_points(spark, data_dir, k=20)
        for data_dir in (baseline_dir, duplicates_dir)
    ]
    assert sorted(samples[0].collect()) == sorted(samples[1].collect())


def test_sampled_diameter(spark, data_dir):
    points = PointSet.of_vectors(data_dir)
    rows = diameters.diameter_sampled(spark, data_dir).collect()
    assert len(get_validated_ids(rows, "sample_id")) == min(8, len(points))
    for row in rows:
        distances = points.distances_to(row.sample_id)
        assert (row.farthest_id, row.dist) == (
            points.ids[distances.argmax()],
            distances.max(),
        )
        assert row.estimate == max(other.dist for other in rows)


def test_average_distance_estimate(spark, data_dir):
    services = PointSet.of_pickups(data_dir, by="service").by_class()
    rows = estimates.approx_average_distance(spark, data_dir).collect()
    assert {row.service: row[1:] for row in rows} == {
        service: (len(group), approx_or_none(group.mean_distance(), 0.025))
        for service, group in services.items()
    }


def test_average_distance_estimate_accounts_for_single_outlier(spark, tmp_path):
    positions = np.vstack(
        [np.random.default_rng(0).normal(50, 1e-3, (3000, 2)), [[900, -40]]]
    )
    data_dir = write_tables(tmp_path, pickups=to_pickup_rows(positions))
    estimate = (
        estimates.approx_average_distance(spark, data_dir).first().approx_avg_dist
    )
    assert estimate == pytest.approx(
        PointSet.of_pickups(data_dir).mean_distance(), rel=0.025
    )


def check_quantiles(spark, data_dir):
    points = PointSet.of_vectors(data_dir)
    distances = [points.distances_to(i)[idx + 1 :] for idx, i in enumerate(points.ids)]
    distances = np.concatenate([[], *distances])
    rows = estimates.approx_distance_quantiles(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        (pct, len(distances)) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for row in rows:
        if not len(distances):
            assert row.approx_dist is None
            continue
        assert 100 * np.mean(distances < row.approx_dist) <= row.pct + 0.5
        assert 100 * np.mean(distances <= row.approx_dist) >= row.pct - 0.5


@parametrize_without_blocks
def test_distance_quantiles(spark, data_dir):
    check_quantiles(spark, data_dir)


@pytest.mark.parametrize("ring_size", [500, 16_384])
def test_distance_quantiles_from_sampled_pairs(spark, tmp_path, monkeypatch, ring_size):
    monkeypatch.setattr(estimates, "POINTS_PER_RING", ring_size)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4200, 32)) * np.sort(
        rng.lognormal(size=(4200, 1)), axis=0
    )
    rows = [(i, None, START_TIME.date(), vec) for i, vec in enumerate(matrix.tolist())]
    check_quantiles(spark, write_tables(tmp_path, feature_vectors=rows))


def test_distance_quantiles_include_every_point_in_a_sampled_pair(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimates, "SAMPLED_PAIRS", 10)
    monkeypatch.setattr(estimates, "POINTS_PER_RING", 20)
    rows = [
        (i, None, START_TIME.date(), [float(i == 777)] + [0.0] * 31)
        for i in range(1000)
    ]
    data_dir = write_tables(tmp_path, feature_vectors=rows)
    assert (
        estimates.approx_distance_quantiles(spark, data_dir, [100]).first().approx_dist
        == 1.0
    )


def check_silhouette(spark, data_dir, abs_tol, **options):
    points = PointSet.of_vectors(data_dir)
    groups = group_points_by_label(data_dir)
    labels = np.array(points.classes)

    def score(point_id, own_label):
        if len(groups) == 1 or len(groups[own_label]) == 1:
            return 0.0
        distances = points.distances_to(point_id)
        a = distances[labels == own_label].sum() / (len(groups[own_label]) - 1)
        b = min(
            distances[labels == other].mean() for other in groups if other != own_label
        )
        return (b - a) / max(a, b)

    rows = estimates.approx_label_silhouette(spark, data_dir, **options).collect()
    assert {row.label: row[1:] for row in rows} == {
        label: (
            len(group),
            pytest.approx(np.mean([score(i, label) for i in group.ids]), abs=abs_tol),
        )
        for label, group in groups.items()
    }


def test_silhouette(spark, data_dir):
    check_silhouette(spark, data_dir, 0.01)


@pytest.fixture
def rings_dir(tmp_path, monkeypatch):
    """Write one circle of points per label, so coarse summaries fit poorly and scores nearly tie."""
    monkeypatch.setattr(estimates, "FIRST_PIVOTS", 1)
    angles = np.random.default_rng(0).uniform(0, 2 * math.pi, 600).tolist()
    vectors = [
        [i % 2 + math.cos(a), math.sin(a)] + [0.0] * 30 for i, a in enumerate(angles)
    ]
    rows = [(i, str(i % 2), START_TIME.date(), vec) for i, vec in enumerate(vectors)]
    return write_tables(tmp_path, feature_vectors=rows)


def test_silhouette_meets_requested_error_bound(spark, rings_dir):
    check_silhouette(spark, rings_dir, 0.0002, max_error=0.0002)


def test_silhouette_is_zero_for_identical_points(spark, tmp_path):
    rows = [
        (i, "few" if i < 3 else "many", START_TIME.date(), [0.1] * 32)
        for i in range(50)
    ]
    result = estimates.approx_label_silhouette(
        spark, write_tables(tmp_path, feature_vectors=rows)
    )
    assert sorted(result.collect()) == [("few", 3, 0.0), ("many", 47, 0.0)]


def check_medoids(spark, data_dir, approx_factor, **options):
    groups = group_points_by_label(data_dir)
    rows = estimates.approx_label_medoids(spark, data_dir, **options).collect()
    assert {row.label: row.n_points for row in rows} == {
        label: len(members) for label, members in groups.items()
    }
    for row in rows:
        group = groups[row.label]
        assert row.avg_dist == pytest.approx(
            group.distances_to(row.vec_id).mean(), rel=1e-12
        )
        assert row.avg_dist <= approx_factor * min(
            group.distances_to(i).mean() for i in group.ids
        )


def test_medoids(spark, data_dir):
    check_medoids(spark, data_dir, 1.02)


def test_medoids_are_exact_with_zero_tolerance(spark, rings_dir):
    check_medoids(spark, rings_dir, 1 + 1e-6, tolerance=0.0)


def check_no_improving_swap(points, rows, get_candidates):
    ids = [row.vec_id for row in rows]
    avg_dist = points.subset(ids).mean_distance()
    assert all(row.avg_dist == approx_or_none(avg_dist, 1e-10) for row in rows)
    if len(ids) < 2:
        return
    for removed_id in ids:
        dist_sums = sum(points.distances_to(i) for i in ids if i != removed_id)
        candidate_indices = [
            points.index[i] for i in get_candidates(removed_id) if i not in ids
        ]
        gain = (
            dist_sums[candidate_indices].max(initial=0)
            - dist_sums[points.index[removed_id]]
        )
        assert gain / math.comb(len(ids), 2) <= 0.001 * avg_dist


def test_swap_optimum(spark, data_dir):
    points = PointSet.of_vectors(data_dir)
    rows = diversity.diversity_swap_optimum(spark, data_dir).collect()
    assert len(get_validated_ids(rows, "vec_id")) == min(12, len(points))
    check_no_improving_swap(points, rows, lambda removed_id: points.ids)


def check_one_per_label(spark, data_dir):
    points = PointSet.of_vectors(data_dir)
    groups = group_points_by_label(data_dir)
    rows = diversity.diversity_one_per_label(spark, data_dir).collect()
    assert sorted(row.label for row in rows) == sorted(groups)
    assert all(row.vec_id in groups[row.label].ids for row in rows)
    check_no_improving_swap(
        points,
        rows,
        lambda removed_id: groups[points.classes[points.index[removed_id]]].ids,
    )


def test_one_per_label(spark, data_dir):
    check_one_per_label(spark, data_dir)


def test_one_per_label_when_labels_exceed_block_size(spark, tmp_path, small_blocks):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 32)) * rng.lognormal(size=(200, 1))
    rows = [
        (i, f"label {i % 40}", START_TIME.date(), vec)
        for i, vec in enumerate(matrix.tolist())
    ]
    check_one_per_label(spark, write_tables(tmp_path, feature_vectors=rows))


@parametrize_without_blocks
def test_k_center_with_large_k(spark, data_dir):
    points = PointSet.of_pickups(data_dir)
    rows = centers.k_center_large(spark, data_dir).collect()
    ids = get_validated_ids(rows, "pickup_id")
    assert len(ids) == min(500, len(points))
    if ids:
        assert {row.radius for row in rows} == {points.radius(ids)}
        assert rows[0].radius <= 3 * points.radius(
            points.farthest_first(500, points.ids[0])
        )


def test_k_center_with_outliers(spark, data_dir):
    points = PointSet.of_pickups(data_dir)
    rows = centers.k_center_with_outliers(spark, data_dir).collect()
    ids = get_validated_ids(rows, "pickup_id")
    n_outliers = len(points) // 1000
    assert len(ids) == min(16, len(points))
    if ids:
        assert {row[2:] for row in rows} == {
            (n_outliers, points.radius(ids, n_outliers))
        }
        assert rows[0].radius <= points.radius(
            points.farthest_first(16, points.ids[0]), n_outliers
        )


@pytest.mark.parametrize("block", [300, 65_536])
def test_greedy_cover_matches_reference_for_any_candidate_pool_size(
    spark, monkeypatch, block
):
    # Synthetic points, with a few at each position of a grid that is coarser than the cells.
    rng = np.random.default_rng(1)
    positions = np.unique(rng.normal(0, 6, (500, 2)).round(), axis=0)
    weights = rng.integers(1, 4, len(positions))
    rows = [
        (i, position.tolist())
        for i, position in enumerate(positions.repeat(weights, axis=0))
    ]
    ids = np.cumsum(weights) - weights
    trial_radius = 2.5
    k = 5
    disks = centers._build_disks(
        spark.createDataFrame(rows, "id long, vec array<double>"), trial_radius, 4
    )
    monkeypatch.setattr(centers, "block_rows", lambda _: block)
    covers, n_uncovered = centers._cover_greedily(disks, trial_radius, k)

    distances = np.sqrt(np.square(positions[:, None] - positions).sum(axis=2))
    for fraction, actual in zip([*centers.TRIAL_SHARES, 1], covers, strict=True):
        cover_radius = 3 * trial_radius * fraction
        uncovered_weights = weights.copy()
        expected = []
        for _ in range(k):
            gains = (
                distances <= min(trial_radius, cover_radius / 1.5)
            ) @ uncovered_weights
            best = max(range(len(positions)), key=lambda i: (gains[i], i))
            if gains[best]:
                expected.append(ids[best])
                uncovered_weights[distances[best] <= cover_radius] = 0
        assert actual == expected
    assert n_uncovered == uncovered_weights.sum()


@pytest.mark.parametrize("n_outliers", [0, 31, 32])
def test_radii_of_multiple_center_sets_in_one_pass(spark, small_blocks, n_outliers):
    # Synthetic points, with too many centers to broadcast.
    matrix = np.random.default_rng(2).normal(size=(3000, 2)).round(2)
    points_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "id long, vec array<double>"
    )
    center_sets = [range(30), range(20, 45)]
    points = PointSet(range(3000), matrix)
    radii = centers._radii_without_outliers(points_df, center_sets, 3000, n_outliers)
    assert radii == [
        points.radius(center_ids, n_outliers) for center_ids in center_sets
    ]


def test_outliers_are_not_selected_as_centers(spark, tmp_path, small_blocks):
    rng = np.random.default_rng(0)
    true_centers = rng.uniform(-50, 50, (16, 2))
    inliers = true_centers.repeat(np.arange(1, 17) * 36, axis=0)
    inliers = inliers + rng.uniform(-0.01, 0.01, inliers.shape)
    positions = np.vstack([true_centers, inliers, rng.uniform(-5000, 5000, (49, 2))])
    data_dir = write_tables(tmp_path, pickups=to_pickup_rows(positions))

    rows = centers.k_center_with_outliers(
        spark, data_dir, points_per_outlier=100
    ).collect()
    points = PointSet.of_pickups(data_dir)
    assert rows[0][2:] == (49, points.radius([row.pickup_id for row in rows], 49))
    assert rows[0].radius <= 3 * points.radius(range(16), 49)


def test_k_center_prefers_dense_cluster_over_larger_sparse_cluster(spark, tmp_path):
    rng = np.random.default_rng(0)
    clusters = [
        ((0, 0), 50, 2100),
        ((10.3, 20.3), 0.1, 100),
        ((-10.7, -20.7), 0.001, 90),
    ]
    clusters += [((6 * i - 44.7, 0.3), 0.001, 146_514) for i in range(15)]
    xy = np.vstack(
        [center + rng.uniform(-r, r, (n, 2)) for center, r, n in clusters]
    ).round(4)
    pickups = pa.table(
        {"pickup_id": np.arange(len(xy)), "lat": xy[:, 0], "lon": xy[:, 1]}
    )
    pq.write_table(pickups, tmp_path / "pickups.parquet", row_group_size=200_000)

    def compute_radius(ids):
        return np.sort(np.min([np.hypot(*(xy - xy[i]).T) for i in ids], axis=0))[-2201]

    rows = centers.k_center_with_outliers(spark, str(tmp_path)).collect()
    assert rows[0][2:] == (
        2200,
        pytest.approx(compute_radius(row.pickup_id for row in rows)),
    )
    assert rows[0].radius <= 3 * compute_radius(
        np.cumsum([n for *_, n in clusters])[1:-1]
    )


def compute_nearest_centroid_accuracy(points):
    training = {
        label: group.subset([i for i in group.ids if i % 7])
        for label, group in points.by_class().items()
    }
    centroids = {
        label: group.matrix.mean(axis=0)
        for label, group in training.items()
        if group and label is not None
    }
    return sum(
        label
        == min(
            centroids,
            key=lambda name: np.linalg.norm(centroids[name] - vec),
            default=None,
        )
        for i, vec, label in zip(points.ids, points.matrix, points.classes)
        if i % 7 == 0 and label is not None
    )


def test_label_classifier(spark, data_dir, tmp_path):
    points = PointSet.of_vectors(data_dir)
    true_labels = dict(zip(points.ids, points.classes))
    train_labels = {
        label for i, label in true_labels.items() if i % 7 and label is not None
    }
    rows = learning.vector_label_classifier(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, label) for i, label in true_labels.items() if i % 7 == 0 or label is None
    ]
    assert {row.predicted_label for row in rows} <= (train_labels or {None})
    n_correct = sum(
        row.label == row.predicted_label for row in rows if row.label is not None
    )
    assert n_correct >= compute_nearest_centroid_accuracy(points) - 2

    stored = spark.read.parquet(f"{VersionedFolder(spark, tmp_path).current()}/centers")
    center_counts = Counter(row.label for row in stored.collect())
    assert (
        set(center_counts) == train_labels
        and max(center_counts.values(), default=1) <= 8
    )


def test_label_classifier_separates_multimodal_classes(spark, tmp_path):
    rng = np.random.default_rng(0)
    corners = rng.choice([-5.0, 5.0], (1400, 2))
    matrix = np.pad(corners, [(0, 0), (0, 30)]) + rng.normal(size=(1400, 32))
    labels = np.where(corners[:, 0] == corners[:, 1], "alike", "unlike").tolist()

    def fit_predict(name, labels):
        rows = list(
            zip(range(1400), labels, [date(2025, 2, 3)] * 1400, matrix.tolist())
        )
        data_dir = write_tables(tmp_path / name, feature_vectors=rows)
        result = learning.vector_label_classifier(
            spark, data_dir, str(tmp_path / name / "model")
        )
        return {row.vec_id: row.predicted_label for row in result.collect()}

    predicted = fit_predict("true", labels)
    assert predicted == {i: labels[i] for i in range(0, 1400, 7)}
    version = VersionedFolder(spark, tmp_path / "true" / "model").current()
    assert tuple(spark.read.parquet(f"{version}/accuracy").first()) == (200, 1.0)
    assert (
        fit_predict(
            "hidden", [label if i % 7 else "x" for i, label in enumerate(labels)]
        )
        == predicted
    )


def test_feed_classifier(spark, data_dir):
    sql = f"WITH {counting_sql.TOKENS} SELECT doc_id, feed, words FROM docs"
    n_docs = Counter()
    counts = defaultdict(Counter)
    test_docs = {}
    for doc in run_sql(sql, data_dir).to_pylist():
        if doc["feed"] is not None and doc["doc_id"] % 7:
            n_docs[doc["feed"]] += 1
            counts[doc["feed"]].update(doc["words"])
        else:
            test_docs[doc["doc_id"]] = doc
    train_vocab = set().union(*counts.values())
    totals = {feed: counts[feed].total() + len(train_vocab) for feed in n_docs}

    rows = learning.document_feed_classifier(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (i, doc["feed"]) for i, doc in test_docs.items()
    )
    for row in rows:
        known_words = [
            word for word in test_docs[row.doc_id]["words"] if word in train_vocab
        ]
        scores = {
            feed: math.log(n / n_docs.total())
            + sum(
                math.log((counts[feed][word] + 1) / totals[feed])
                for word in known_words
            )
            for feed, n in n_docs.items()
        }
        best = pytest.approx(max(scores.values(), default=None), abs=1e-7)
        assert row.best_score == best and scores.get(row.predicted_feed) == best
