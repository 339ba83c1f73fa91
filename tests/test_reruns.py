"""Incremental and streaming results are consistent across batching, reruns and crash recovery."""

import os
from contextlib import contextmanager
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyspan.plans import (
    centers,
    classes,
    coresets,
    counting_sql,
    geometry_sql,
    learning,
    words,
)
from tallyspan.sources.folders import VersionedFolder
from tallyspan.sources.sql import CLASS_LINE_PARSE_RESULTS
from tallyspan.streaming import counts as count_streams
from tallyspan.streaming import points as point_streams
from tallyspan.streaming import sql as stream_sql
from tests.brute_force import PointSet
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import (
    SCHEMAS,
    START_TIME,
    add_file,
    make_edge_case_rows,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping(before_commit: bool):
    """Simulate a crash just before or just after a run commits its first new version."""
    new_version = VersionedFolder.new_version

    @contextmanager
    def crashing_new_version(folder):
        with new_version(folder) as version:
            yield version
            if before_commit:
                raise SimulatedCrash
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(VersionedFolder, "new_version", crashing_new_version)
        yield


def test_versioned_folder_removes_only_its_own_old_versions(spark, tmp_path):
    with VersionedFolder(spark, tmp_path).new_version():
        pass
    folder = VersionedFolder(spark, tmp_path)
    for _ in range(4):
        with folder.new_version() as version:
            assert folder.current() != version
        assert folder.current() == version
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"v0000000{n}" for n in (1, 4, 5)
    ]


def test_output_tables_match_reports(spark, odd_dir, tmp_path):
    def run_job(job, table):
        report = job(spark, odd_dir, f"{tmp_path}/{table}").collect()
        version = VersionedFolder(spark, tmp_path / table).current()
        return report, spark.read.parquet(f"{version}/{table}").collect()

    vectors = PointSet.of_vectors(odd_dir)
    pickups = PointSet.of_pickups(odd_dir)

    _, assignments = run_job(centers.k_center_clusters, "assignments")
    assert sorted(row.vec_id for row in assignments) == vectors.ids
    for row in assignments:
        assert (
            row.dist == vectors.distances_to(row.center_id)[vectors.index[row.vec_id]]
        )

    _, coreset = run_job(coresets.weighted_coreset, "coreset")
    assert sum(row.weight for row in coreset) == len(pickups)
    for row in coreset:
        assert [row.lat, row.lon] == pickups.matrix[
            pickups.index[row.pickup_id]
        ].tolist()

    report, centroids = run_job(learning.k_means_from_centers, "centers")
    sq_dist = np.min(
        [np.square(vectors.matrix - row.vec).sum(axis=1) for row in centroids], axis=0
    )
    assert sum(row.sum_sq_dist for row in report) == pytest.approx(sq_dist.sum())


def test_word_count_merge_is_idempotent(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/doc_lines.parquet")
    words.merge_word_counts(docs.filter(F.day("landed_on") % 2 == 0), str(tmp_path))
    with stopping(before_commit=True):
        words.merge_word_counts(docs, str(tmp_path))
    for _ in range(2):
        counts = words.merge_word_counts(docs, str(tmp_path))
        assert_same_rows(counts, run_sql(counting_sql.FEED_WORD_COUNTS, odd_dir))


def test_label_changes_apply_in_any_order(spark, odd_dir, tmp_path):
    changes = spark.read.parquet(f"{odd_dir}/label_changes.parquet")
    is_newer = F.day("changed_at") > 4
    classes.apply_label_changes(changes.filter(is_newer), str(tmp_path))
    with stopping(before_commit=False):
        classes.apply_label_changes(changes.filter(~is_newer), str(tmp_path))
    counts = classes.apply_label_changes(changes.filter(~is_newer), str(tmp_path))
    assert_same_rows(counts, run_sql(counting_sql.CURRENT_CLASS_COUNTS, odd_dir))


def test_small_batch_rewrites_only_affected_partitions(spark, odd_dir, tmp_path):
    def count_partitions_per_version(table: str) -> list[int]:
        versions = sorted((tmp_path / table).iterdir())
        return [len(list(version.glob(f"{table}/bucket=*"))) for version in versions]

    docs = spark.read.parquet(f"{odd_dir}/doc_lines.parquet")
    in_last_batch = F.col("doc_id") == 9003
    docs = docs.withColumn(
        "landed_on", F.date_add("landed_on", in_last_batch.cast("int") * 99)
    )
    words.merge_word_counts(
        docs.filter(~in_last_batch), f"{tmp_path}/counts", n_buckets=8
    )
    counts = words.merge_word_counts(docs, f"{tmp_path}/counts")
    expected = run_sql(
        f"SELECT feed, word, cnt FROM ({counting_sql.FEED_WORD_COUNTS})", odd_dir
    )
    assert_same_rows(counts.select("feed", "word", "cnt"), expected)
    assert count_partitions_per_version("counts") == [8, 1]

    changes = spark.read.parquet(f"{odd_dir}/label_changes.parquet")
    in_last_batch = F.col("item_id").eqNullSafe(0) & (F.col("change_id") % 2 == 0)
    classes.apply_label_changes(
        changes.filter(~in_last_batch), f"{tmp_path}/items", n_buckets=8
    )
    counts = classes.apply_label_changes(
        changes.filter(in_last_batch), f"{tmp_path}/items"
    )
    assert_same_rows(counts, run_sql(counting_sql.CURRENT_CLASS_COUNTS, odd_dir))
    assert count_partitions_per_version("items") == [8, 1]


def test_late_points_refresh_only_their_day(spark, odd_dir, tmp_path):
    pickups = spark.read.parquet(f"{odd_dir}/pickups.parquet")
    is_target_day = F.to_date("picked_at").eqNullSafe(date(2025, 2, 5))
    is_late = is_target_day & (F.col("pickup_id") % 2 == 0)
    coresets.refresh_coresets(
        pickups.filter(~is_late), pickups.filter(~is_late), str(tmp_path)
    )
    # The other days are filtered out, so their coresets can only come from the stored table.
    stored = coresets.refresh_coresets(
        pickups.filter(is_target_day), pickups.filter(is_late), str(tmp_path)
    )
    actual = stored.drop("vec").withColumnRenamed("id", "pickup_id")
    assert_same_rows(actual, run_sql(geometry_sql.TIERED_CORESETS, odd_dir))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            classes.upsert_class_counts,
            "label_changes",
            counting_sql.CURRENT_CLASS_COUNTS,
        ),
        (coresets.merge_daily_coresets, "pickups", geometry_sql.TIERED_CORESETS),
    ],
    ids=["classes", "coresets"],
)
def test_incremental_run_processes_new_rows(
    spark, tmp_path, monkeypatch, job, table, sql
):
    monkeypatch.setattr(classes, "MAX_BROADCAST_CHANGES", 0)
    received_at_idx = list(SCHEMAS[table]).index("received_at")
    rows = sorted(make_edge_case_rows()[table], key=lambda row: row[received_at_idx])
    data_dir = write_tables(tmp_path / "in", **{table: rows[:100]})
    job(spark, data_dir, f"{tmp_path}/out")
    add_file(data_dir, table, rows[100:])
    assert_same_rows(job(spark, data_dir, f"{tmp_path}/out"), run_sql(sql, data_dir))


def test_cover_resumes_from_its_stored_centers(spark, odd_dir, tmp_path, monkeypatch):
    farthest_first = centers.farthest_first

    def crash_after_first_stage(*args, **kwargs):
        if kwargs["centers"] is not None:
            raise SimulatedCrash
        return farthest_first(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(centers, "farthest_first", crash_after_first_stage)
        centers.cover_within_radius(spark, odd_dir, str(tmp_path), picks_per_stage=5)
    assert spark.read.parquet(f"{tmp_path}/centers").count() == 5

    cover = centers.cover_within_radius(
        spark, odd_dir, str(tmp_path), picks_per_stage=7
    )
    assert_same_rows(cover, run_sql(geometry_sql.COVER_WITHIN_RADIUS, odd_dir))


def run_stream_with_restart(spark, job, table, rows, base_dir):
    """Run a stream over two files, then restart it with two more, replaying one micro-batch."""
    data_dir = write_tables(
        base_dir / "in", 2, depots=make_edge_case_rows()["depots"], **{table: rows[::2]}
    )
    output_dir = str(base_dir / "out")
    job(spark, data_dir, output_dir, files_per_batch=1)
    # Delete the last batch's checkpoint commit to simulate a crash right after its write.
    for commit in (base_dir / "out").glob("checkpoint/**/commits/*1*"):
        commit.unlink()
    add_file(data_dir, table, rows[1::4])
    add_file(data_dir, table, rows[3::4])
    return job(spark, data_dir, output_dir, files_per_batch=1), data_dir


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (count_streams.stream_word_counts, "doc_lines", stream_sql.RUNNING_WORD_COUNTS),
        (
            count_streams.stream_hourly_service_counts,
            "pickups",
            stream_sql.HOURLY_SERVICE_COUNTS,
        ),
        (point_streams.stream_coverage_alerts, "pickups", stream_sql.COVERAGE_ALERTS),
    ],
    ids=["words", "services", "alerts"],
)
def test_exact_streams_resume(spark, tmp_path, monkeypatch, job, table, sql):
    monkeypatch.setattr(count_streams, "COMPACT_EVERY", 2)
    result, data_dir = run_stream_with_restart(
        spark, job, table, make_edge_case_rows()[table], tmp_path
    )
    assert_same_rows(result, run_sql(sql, data_dir))


def test_class_stream_resumes_and_quarantines_once(spark, tmp_path):
    job = count_streams.stream_class_report
    rows = make_edge_case_rows()["class_lines"]
    report, data_dir = run_stream_with_restart(
        spark, job, "class_lines", rows, tmp_path
    )
    assert_same_rows(report, run_sql(stream_sql.DAILY_CLASS_REPORT, data_dir))
    malformed_sql = (
        f"SELECT line_id, status FROM ({CLASS_LINE_PARSE_RESULTS}) WHERE status <> 'ok'"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_id", "status"
    )
    assert_same_rows(quarantine, run_sql(malformed_sql, data_dir))


def test_late_pickup_writes_only_affected_hour(spark, tmp_path):
    hours = [START_TIME + timedelta(hours=n) for n in range(50)]
    rows = [(n, 1, "basic", hour, hour, 0.0, 0.0) for n, hour in enumerate(hours)]
    data_dir = write_tables(tmp_path / "in", pickups=rows)
    output_dir = str(tmp_path / "out")
    count_streams.stream_hourly_service_counts(spark, data_dir, output_dir)
    add_file(
        data_dir, "pickups", [rows[7], (99, 1, "basic", hours[0], hours[49], 0.0, 0.0)]
    )
    count_streams.stream_hourly_service_counts(spark, data_dir, output_dir)

    counts = sorted(count_streams.read_service_counts(spark, output_dir).collect())
    assert [(row.cnt, row.n_late) for row in counts] == [(2, 1)] + [(1, 0)] * 49
    version = VersionedFolder(spark, output_dir).current()
    assert spark.read.parquet(f"{version}/counts").count() == 51


@pytest.mark.parametrize("before_commit", [True, False])
def test_class_report_preserves_days_not_in_batch(spark, tmp_path, before_commit):
    days = [START_TIME.date() + timedelta(days=n) for n in range(3)]
    rows = [(n, "first.txt", day, f"{n} a") for n, day in enumerate(days)]
    data_dir = write_tables(tmp_path / "in", class_lines=rows)
    output_dir = str(tmp_path / "out")
    count_streams.stream_class_report(spark, data_dir, output_dir)
    add_file(
        data_dir, "class_lines", [(n, "late.txt", days[1], f"{n} b") for n in (8, 9)]
    )
    with stopping(before_commit):
        count_streams.stream_class_report(spark, data_dir, output_dir)

    assert sorted(
        count_streams.stream_class_report(spark, data_dir, output_dir).collect()
    ) == [
        (days[0], 1, 0, 1, "a", 1),
        (days[1], 3, 0, 2, "b", 2),
        (days[2], 1, 0, 1, "a", 1),
    ]


def test_alert_stream_prunes_unaffected_week_partitions(spark, tmp_path):
    def make_distant_pickup(pickup_id, picked_at):
        return pickup_id, 1, "basic", picked_at, START_TIME, 500.0, 500.0

    rows = [make_distant_pickup(1, START_TIME), make_distant_pickup(2, None)]
    data_dir = write_tables(
        tmp_path / "in", depots=make_edge_case_rows()["depots"], pickups=rows
    )
    point_streams.stream_coverage_alerts(spark, data_dir, str(tmp_path / "out"))

    # Corrupt the first week's file so that the batch fails if it reads that partition.
    (old_file,) = tmp_path.glob("out/alerts/week=[1-9]*/*.parquet")
    content = old_file.read_bytes()
    old_file.write_bytes(bytes(len(content)))
    add_file(
        data_dir,
        "pickups",
        [rows[1], make_distant_pickup(3, START_TIME + timedelta(days=14))],
    )
    alerts = point_streams.stream_coverage_alerts(
        spark, data_dir, str(tmp_path / "out")
    )
    old_file.write_bytes(content)
    assert sorted(row.pickup_id for row in alerts.collect()) == [1, 2, 3]


def check_daily_diameters(result, data_dir):
    points_by_day = PointSet.of_pickups(data_dir, by="picked_at::DATE").by_class()
    rows = result.collect()
    assert sorted(row.picked_on for row in rows) == sorted(set(points_by_day) - {None})
    for row in rows:
        day_points = points_by_day[row.picked_on]
        if len(day_points) == 1:
            assert row[1:] == (None, None, 0.0)
            continue
        assert row.id_a < row.id_b
        assert row.diameter == day_points.subset([row.id_a, row.id_b]).diameter()
        assert row.diameter >= 0.99 * day_points.diameter()


def check_centers(result, data_dir):
    points = PointSet.of_pickups(data_dir)
    rows = sorted(result.collect())
    ids = [row.pickup_id for row in rows]
    assert min(len(points), 1) <= len(set(ids)) == len(ids) <= 100
    assert [[row.lat, row.lon] for row in rows] == points.subset(ids).matrix.tolist()
    if ids:
        assert points.radius(ids) <= 3 * points.radius(
            points.farthest_first(100, points.ids[0])
        )


def check_diverse_choice(result, data_dir):
    points = PointSet.of_vectors(data_dir)
    rows = sorted(result.collect())
    ids = sorted({row.vec_id for row in rows})
    avg_dist = points.subset(ids).mean_distance()
    assert len(ids) == min(8, len(points))
    assert rows == [(slot, i, pytest.approx(avg_dist)) for slot, i in enumerate(ids, 1)]
    if len(points) > 8:
        assert avg_dist >= 0.9 * points.subset(points.matching(8)).mean_distance()


SUMMARY_STREAMS = [
    pytest.param(
        point_streams.stream_daily_diameter, check_daily_diameters, id="diameter"
    ),
    pytest.param(point_streams.stream_k_center, check_centers, id="centers"),
    pytest.param(
        point_streams.stream_diverse_vectors, check_diverse_choice, id="diversity"
    ),
]


@pytest.mark.parametrize(
    "data_dir", ["sample", "odd", "single", "empty"], indirect=True
)
@pytest.mark.parametrize(("job", "check"), SUMMARY_STREAMS)
def test_summary_streams_meet_approximation_bounds(spark, data_dir, job, check):
    check(job(spark, data_dir), data_dir)


@pytest.mark.parametrize(("job", "check"), SUMMARY_STREAMS)
def test_summary_streams_resume(spark, tmp_path, job, check):
    # All high-variance points arrive in the first run, so the second depends on the saved state.
    rng = np.random.default_rng(0)
    if job is point_streams.stream_diverse_vectors:
        matrix = rng.normal(size=(1100, 32)) * np.resize([50, 1], (1100, 1))
        table = "feature_vectors"
        rows = [
            (i, None, START_TIME.date(), vec) for i, vec in enumerate(matrix.tolist())
        ]
    else:
        matrix = rng.normal(size=(9000, 2)) * np.resize([50, 1], (9000, 1))
        table = "pickups"
        rows = [
            (i, 1, "basic", START_TIME + timedelta(days=i % 7), START_TIME, *xy)
            for i, xy in enumerate(matrix.tolist())
        ]
    check(*run_stream_with_restart(spark, job, table, rows, tmp_path))

    max_summary_rows = {
        point_streams.stream_k_center: 6400,
        point_streams.stream_diverse_vectors: 1024,
    }
    if job in max_summary_rows:
        version = VersionedFolder(spark, tmp_path / "out").current()
        assert (
            spark.read.parquet(f"{version}/summary").count()
            <= max_summary_rows[job]
            < len(rows)
        )


def make_drifting_vectors(kind: str) -> np.ndarray:
    """Generate four batches of 300 synthetic vectors, ordered to stress a streaming summary."""
    rng = np.random.default_rng(0)
    batch_idx = np.arange(1200)[:, None] // 300
    noise = rng.normal(size=(1200, 32))
    return {
        "moving": noise + 9 * batch_idx,
        "growing": noise * 1.5**batch_idx,
        "turning": noise * np.where(np.arange(32) // 8 == batch_idx, 1, 0.05),
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
    }[kind]


@pytest.mark.parametrize("kind", ["moving", "growing", "turning", "sphere"])
def test_diverse_selection_adapts_to_data_drift(spark, tmp_path, monkeypatch, kind):
    matrix = make_drifting_vectors(kind)
    for start in range(0, len(matrix), 300):
        rows = [
            (i, None, START_TIME.date(), matrix[i].tolist())
            for i in range(start, start + 300)
        ]
        add_file(tmp_path / "in", "feature_vectors", rows)
        os.utime(max((tmp_path / "in").glob("*/part-*")), (1e9 + start, 1e9 + start))

    new_version = VersionedFolder.new_version
    selections = []

    @contextmanager
    def spy_new_version(folder):
        with new_version(folder) as version:
            yield version
        selections.append(spark.read.parquet(f"{version}/choice").collect())

    monkeypatch.setattr(VersionedFolder, "new_version", spy_new_version)
    point_streams.stream_diverse_vectors(spark, f"{tmp_path}/in", f"{tmp_path}/out", 1)
    assert len(selections) == 4
    for n_files, selection in enumerate(selections, 1):
        ingested = PointSet(range(300 * n_files), matrix)
        assert len(selection) == 8 and all(
            row.vec_id in ingested.index for row in selection
        )
        baseline_avg_dist = ingested.subset(ingested.matching(8)).mean_distance()
        assert 0.95 * baseline_avg_dist <= selection[0].avg_dist
        assert max(baseline_avg_dist, selection[0].avg_dist) <= selection[0].upper_bound
