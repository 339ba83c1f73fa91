"""Tests for the counting-method and seed comparisons against reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tallyspan.plans import (
    centers,
    coresets,
    count_methods,
    diameters,
    diversity,
    stability,
)
from tallyspan.sources.folders import VersionedFolder
from tests.brute_force import PointSet
from tests.comparing import run_sql

METRIC_COLUMNS = ["n_keys", "total", "n_groups", "n_partials", "max_group"]


def split_words(line: str) -> list[str]:
    return line.rstrip(" ").split(" ") if line.strip(" ") or not line else []


def compute_load_metrics(groups: list[list[str]]) -> tuple:
    keys = [key for group in groups for key in group]
    n_partials = sum(len(set(group)) for group in groups)
    max_group_size = max(map(len, groups), default=0)
    return len(set(keys)), len(keys), sum(map(bool, groups)), n_partials, max_group_size


@pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "single", "empty"], indirect=True
)
def test_reports_load_metrics_per_counting_method(spark, data_dir):
    lines = run_sql("SELECT line FROM doc_lines WHERE line IS NOT NULL", data_dir)[
        "line"
    ]
    events = run_sql("SELECT event_id, event_type FROM events", data_dir).to_pylist()
    labelled = [event for event in events if event["event_type"] is not None]
    documents = [split_words(line) for line in lines.to_pylist()]
    buckets = [
        [e["event_type"] for e in labelled if e["event_id"] % 7 == b] for b in range(7)
    ]

    report_df = count_methods.count_method_comparison(spark, data_dir)
    assert report_df.columns == ["job", "method", *METRIC_COLUMNS]
    actual = {row[:2]: row[2:] for row in report_df.collect()}
    assert actual.pop(("words", "document")) == compute_load_metrics(documents)
    assert actual.pop(("classes", "id_bucket")) == compute_load_metrics(buckets)
    assert len(actual) == 3
    for (job, _), (n_keys, total, n_groups, n_partials, max_group) in actual.items():
        assert (n_keys, total) == compute_load_metrics(
            documents if job == "words" else buckets
        )[:2]
        assert n_keys <= n_partials <= n_groups * n_keys
        assert n_groups == 7 if total > 1000 else n_groups <= 7
        assert (
            total / 7
            <= max_group
            <= (1.1 * total / 7 + 50 if job == "classes" else total)
        )


def test_methods_accept_custom_columns_and_use_exactly_k_partitions(spark):
    rows = [
        (None if n % 9 == 0 else -n, f"w{n % 5} w{n % 3}", "mine") for n in range(300)
    ]
    df = spark.createDataFrame(
        rows, "number long, body string, key string"
    ).repartition(20)
    by_word = count_methods.compare_word_methods(df, 3, "body")
    by_class = count_methods.compare_class_methods(df, 3, "number", "body")
    for comparison, expected in [
        (by_word, Counter(word for _, body, _ in rows for word in body.split())),
        (by_class, Counter(body for _, body, _ in rows)),
    ]:
        assert all(
            dict(counts_df.collect()) == expected
            for counts_df in comparison.counts.values()
        )
        assert comparison.load.filter("method = 'partition'").first().n_groups == 3


@pytest.mark.parametrize("other", [[(0, "a", 2), (0, "b", 2)], [(0, "a", 2)]])
def test_count_mismatch_between_methods_raises(spark, other):
    rows_by_method = {"one": [(0, "a", 1), (1, "a", 1), (1, "b", 1)], "other": other}
    schema = "group int, key string, cnt long"
    partials = {
        name: spark.createDataFrame(rows, schema)
        for name, rows in rows_by_method.items()
    }
    with pytest.raises(count_methods.CountMismatchError, match="'b'"):
        count_methods.compare_partials(partials)


@pytest.mark.parametrize(("kind", "expected"), [("words", (6, 7)), ("classes", (2, 3))])
def test_methods_are_compared_on_text_files(spark, tmp_path, kind, expected):
    (tmp_path / "a.txt").write_text("1 x\n2 y\n")
    (tmp_path / "b.txt").write_text("3 x\nbad\n")
    metrics_df = count_methods.compare_methods_on_files(
        spark, f"{tmp_path}/*.txt", kind, 2
    )
    assert {(row.n_keys, row.total) for row in metrics_df.collect()} == {expected}


def test_seed_stability_matches_brute_force(spark, data_dir, tmp_path):
    report = stability.cluster_seed_stability(
        spark, data_dir, str(tmp_path), n_groups=3
    ).collect()
    points = PointSet.of_vectors(data_dir)
    center_ids = {}
    radii = {}
    same_cluster = {}
    assert sorted(row.seed for row in report) == list(range(1211142, 1211150)) * bool(
        len(points)
    )
    for row in report:
        groups = filter(
            None, ([i for i in points.ids if i % 3 == group] for group in range(3))
        )
        coreset_ids = [
            i
            for ids in groups
            for i in points.subset(ids).farthest_first(12, seed=row.seed)
        ]
        center_ids[row.seed] = points.subset(coreset_ids).farthest_first(
            12, seed=row.seed
        )
        radii[row.seed] = points.radius(center_ids[row.seed])
        cluster = np.argmin(
            [points.sq_distances_to(i) for i in center_ids[row.seed]], axis=0
        )
        same_cluster[row.seed] = (cluster[:, None] == cluster)[
            np.triu_indices(len(points), 1)
        ]

    best_seed = min(radii, key=lambda seed: (radii[seed], seed), default=None)
    for row in report:
        pair_matches = same_cluster[row.seed] == same_cluster[best_seed]
        assert (row.radius, row.is_best) == (radii[row.seed], row.seed == best_seed)
        assert row.agreement == (
            pytest.approx(pair_matches.mean()) if len(pair_matches) else None
        )
    stored_centers = spark.read.parquet(
        f"{VersionedFolder(spark, tmp_path).current()}/centers"
    )
    stored_centers = [
        (row.seed, row.vec_id) for row in stored_centers.orderBy("pick").collect()
    ]
    assert stored_centers == [(best_seed, i) for i in center_ids.get(best_seed, [])]


@pytest.mark.parametrize(
    "job",
    [
        diversity.diverse_embeddings,
        diversity.diverse_pickups,
        diversity.diversity_per_label,
        diameters.diameter_k_center,
        centers.k_center_per_depot,
        centers.center_count_curve,
        coresets.weighted_coreset,
    ],
)
def test_center_job_output_depends_on_seed(spark, sample_dir, job):
    options = {"max_k": 2} if job is centers.center_count_curve else {"k": 2}
    if "divers" in job.__name__:
        options = {"k": 3, "n_groups": 1}
    first_run, second_run = (
        set(job(spark, sample_dir, seed=seed, **options).collect()) for seed in (1, 2)
    )
    assert first_run != second_run
