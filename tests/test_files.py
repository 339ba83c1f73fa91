"""Tests for text file ingestion, idempotent loads, exports and CLI reports."""

import gzip
import logging
import os

import pytest

from tallyspan.cli import main, discover_table_jobs
from tallyspan.plans import words
from tallyspan.plans.classes import class_counts_without_key, count_classes_in_buckets
from tallyspan.sources import loaders
from tallyspan.sources.folders import VersionedFolder
from tests.odd_tables import START_TIME, write_tables

RECTANGLE_CSV = "0,0\n3,0\n3,4,\nx,y\n0,4\n1.5,2\n"


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    long_file = [f"line {i} " + "x" * (i % 17) if i % 9 else "" for i in range(500)]
    (tmp_path / "a+b c%41.txt").write_text("\n".join(long_file) + "\n")
    (tmp_path / "endings.txt").write_bytes(b'one\r\n\r"two"\\\n  \rlast')
    (tmp_path / "empty.txt").touch()
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
    files = {
        "a+b c%41.txt": long_file,
        "endings.txt": ["one", "", '"two"\\', "  ", "last"],
        "packed.txt.gz": ["zipped"],
    }
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text, 1)
    ]

    for split_bytes in (300, 2**20):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            rows = (
                loaders.read_numbered_lines(spark, tmp_path).drop("file_path").collect()
            )
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(map(tuple, rows)) == [(i, *line) for i, line in enumerate(lines)]


@pytest.fixture
def many_splits(spark, monkeypatch):
    monkeypatch.setattr(loaders, "STORED_TASKS_PER_CORE", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_input_is_numbered_without_materializing(
    spark, tmp_path, many_splits, capsys
):
    files = {
        name: [f"{name} {i}" for i in range(900)]
        for name in ("a.txt", "b.txt", "c.txt")
    }
    pattern = f"{tmp_path}/*.txt"
    output_dir = f"{tmp_path}/out"
    # Each file is older than the previously loaded one, which is rescanned but adds no rows.
    for age, (name, lines) in enumerate(files.items()):
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (1e9 - age, 1e9 - age))
        loaded_df = loaders.load_document_files(spark, pattern, output_dir)
    expected = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    assert sorted(loaded_df.collect()) == expected

    (tmp_path / "new.txt").write_text("new")
    unread_files = loaders.FileManifest(spark, pattern, output_dir).unread
    lines = loaders.read_numbered_lines(spark, pattern, unread_files)
    lines.explain(extended=True)
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and " IN (" not in plan and " INSET " not in plan
    assert [row.line for row in lines.collect()] == ["new"]


def test_detects_split_changes_between_scans(spark, tmp_path, many_splits):
    (tmp_path / "lines.txt").write_text("line\n" * 2000)
    lines_df = loaders.read_numbered_lines(spark, tmp_path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    with pytest.raises(Exception, match="splits changed"):
        lines_df.collect()


def test_interrupted_load_completes_on_retry(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    path = f"{tmp_path}/a.txt"
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InterruptedError), loaders.FileManifest(
        spark, path, output_dir
    ).loading():
        partial_df = (
            loaders.read_numbered_lines(spark, path)
            .drop("line_id")
            .filter("line_no = 1")
        )
        partial_df.write.parquet(f"{output_dir}/documents")
        raise InterruptedError
    loaded_df = loaders.load_document_files(spark, path, output_dir)
    assert sorted(loaded_df.collect()) == [("a.txt", 1, "one"), ("a.txt", 2, "two")]


def test_part_files_are_read_as_one_logical_file(spark, tmp_path):
    partition_dir = tmp_path / "file_name=a%2Fb.txt"
    partition_dir.mkdir()
    (partition_dir / "part-00000.txt").write_text("one\ntwo\n")
    (partition_dir / "part-00001.txt").write_text("three\n")
    rows = loaders.read_numbered_lines(spark, tmp_path).orderBy("line_id").collect()
    assert [row[2:] for row in rows] == [
        ("a/b.txt", 1, "one"),
        ("a/b.txt", 2, "two"),
        ("a/b.txt", 3, "three"),
    ]


def test_incremental_document_load_adds_only_new_files(spark, tmp_path):
    (tmp_path / "b.txt").write_text("same\nsame\n\n")
    pattern = f"{tmp_path}/*.txt"
    output_dir = f"{tmp_path}/out"
    first_run = sorted(
        loaders.load_document_files(spark, pattern, output_dir).collect()
    )
    assert first_run == [("b.txt", 1, "same"), ("b.txt", 2, "same"), ("b.txt", 3, "")]

    (tmp_path / "a.txt").write_text("new")
    second_run = sorted(
        loaders.load_document_files(spark, pattern, output_dir).collect()
    )
    assert second_run == [("a.txt", 1, "new"), *first_run]


def test_skips_already_loaded_file(spark, tmp_path):
    path = tmp_path / "a b+%20.txt.gz"
    path.write_bytes(gzip.compress(b"zipped\n"))
    first_run = loaders.load_document_files(
        spark, f"{tmp_path}/*.gz", f"{tmp_path}/out"
    ).collect()
    # Corrupt the file so that any read would fail, preserving its size and modification time.
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    reloaded_df = loaders.load_document_files(
        spark, f"{tmp_path}/*.gz", f"{tmp_path}/out"
    )
    assert reloaded_df.collect() == first_run == [(path.name, 1, "zipped")]


@pytest.mark.parametrize(
    ("load", "options"),
    [
        (loaders.load_document_files, {}),
        (loaders.load_class_lines, {"text_files": True}),
        (loaders.load_point_lines, {"text_files": True}),
    ],
)
def test_rejects_file_modified_after_load(spark, tmp_path, load, options):
    path = tmp_path / "lines.txt"
    path.write_text("x y\n")
    load(spark, str(path), f"{tmp_path}/out", **options)
    path.write_text("new\nx y\n")
    with pytest.raises(loaders.ChangedFileError, match="lines.txt"):
        load(spark, str(path), f"{tmp_path}/out", **options)


def test_logs_default_output_directory(spark, odd_dir, caplog):
    loaders.validate_vectors(spark, odd_dir)
    (output_dir,) = [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("tallyspan")
    ]
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 7


def test_counting_operators_accept_text_file_input(spark, tmp_path):
    (tmp_path / "items.txt").write_text("1 a\n2 b\n3 a\n1 a\n")
    lines_df = loaders.read_numbered_lines(spark, tmp_path).withColumnRenamed(
        "line_id", "doc_id"
    )
    for counts_df in (
        words.count_words(lines_df),
        words.count_words_in_buckets(lines_df, 3),
        words.count_words_by_partition(lines_df, 3),
    ):
        assert dict(row[:2] for row in counts_df.collect()) == {
            "1": 2,
            "2": 1,
            "3": 1,
            "a": 3,
            "b": 1,
        }
    buckets_df = count_classes_in_buckets(loaders.parse_class_lines(lines_df), 2)
    assert sorted(buckets_df.collect()) == [(0, "b", 1, 1, 1), (1, "a", 3, 3, 3)]


@pytest.mark.parametrize(
    ("command", "line", "printed"),
    [
        ("words 1 {}", "a", "Documents = 2"),
        ("classes 1 {}", "1 a", "(a,2)"),
        ("diameter {} 1 --seed 5", "1,2", "Points = 2"),
        ("diversity {} 1 1 --seed 5", "1,2", "Points = 2"),
    ],
)
def test_all_commands_read_subdirectories(
    spark, tmp_path, capsys, command, line, printed
):
    (tmp_path / "below").mkdir()
    for name in ("top.txt", "below/more.txt"):
        (tmp_path / name).write_text(line)
    main(command.format(tmp_path).split())
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize("load", [loaders.load_class_lines, loaders.load_point_lines])
def test_table_load_is_idempotent(spark, odd_dir, tmp_path, load):
    first_run = sorted(load(spark, odd_dir, str(tmp_path)).collect())
    assert sorted(load(spark, odd_dir, str(tmp_path)).collect()) == first_run


def test_loading_text_files_quarantines_bad_lines(spark, tmp_path):
    (tmp_path / "items.txt").write_text("1 a\noops\n")
    (tmp_path / "points.csv").write_text(RECTANGLE_CSV)
    loaders.load_class_lines(
        spark, f"{tmp_path}/items.txt", f"{tmp_path}/c", text_files=True
    )
    loaders.load_point_lines(
        spark, f"{tmp_path}/points.csv", f"{tmp_path}/p", 2, text_files=True
    )

    def read_rows(table):
        return sorted(
            spark.read.parquet(f"{tmp_path}/{table}").drop("file_path").collect()
        )

    assert read_rows("c/items") == [(1, 1, "a")]
    assert read_rows("c/quarantine") == [(2, "items.txt", "oops", "bad_id")]
    assert [row.vec for row in read_rows("p/points")] == [
        [0, 0],
        [3, 0],
        [3, 4],
        [0, 4],
        [1.5, 2],
    ]
    assert read_rows("p/quarantine") == [(4, "points.csv", "x,y", "bad_number")]


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (loaders.load_class_lines, "malformed line"),
        (loaders.load_point_lines, "malformed line"),
        (loaders.validate_vectors, "vector 2000 is rejected: missing"),
    ],
)
def test_strict_mode_fails_before_writing(spark, odd_dir, tmp_path, job, message):
    with pytest.raises(loaders.MalformedInputError, match=message):
        job(spark, odd_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_rejected_vectors_are_quarantined_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        loaders.validate_vectors(spark, odd_dir, str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(row.vec_id for row in quarantined) == list(range(2000, 2007))


def test_export_round_trips_exactly_and_replaces_previous_version(
    spark, odd_dir, tmp_path
):
    vec = [0.1 + 0.2, 5e-324, -1.7e308, 2e23, 1 / 3, 1e-7, 123456789.125, 0.0] * 4
    input_dir = write_tables(
        tmp_path / "in", feature_vectors=[(1, None, START_TIME.date(), vec)]
    )
    loaders.export_vector_files(spark, odd_dir, f"{tmp_path}/out")
    loaders.export_vector_files(spark, input_dir, f"{tmp_path}/out")

    version_dir = VersionedFolder(spark, tmp_path / "out").current()
    lines = spark.read.text(f"{version_dir}/points").collect()
    assert [[float(x) for x in row.value.split(",")] for row in lines] == [vec]


def test_logs_dropped_key(spark, single_dir, caplog):
    with caplog.at_level(logging.INFO, "tallyspan"):
        class_counts_without_key(spark, single_dir)
    assert "Left out 1 lines of class 'Unsorted'" in caplog.messages


def test_word_report_command(spark, tmp_path, capsys):
    (tmp_path / "corpus.txt").write_text("a a a a bbbb\n   \na\n")
    main(["words", "3", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == "Documents = 3\nDistinct words = 2\nAverage word length = 2\n"
    )


def test_class_report_command(spark, tmp_path, capsys):
    path = tmp_path / "items.txt"
    path.write_text("0 b\n1 b\n2 a\n3 Z\nid class\n4 Z\n")
    main(["classes", "1", str(path), "--quarantine", f"{tmp_path}/bad"])
    assert capsys.readouterr().out.splitlines() == [
        "(Z,2)",
        "(a,1)",
        "(b,2)",
        "Most frequent class = (Z,2)",
        "Largest partition = 5",
        "Malformed lines = 1",
    ]
    assert spark.read.parquet(f"{tmp_path}/bad").collect() == [
        ("items.txt", "id class", "bad_id")
    ]
    with pytest.raises(SystemExit, match="id class"):
        main(["classes", "1", str(path), "--strict"])


def test_point_report_commands(spark, tmp_path, capsys):
    (tmp_path / "points.csv").write_text(RECTANGLE_CSV)
    main(["diameter", str(tmp_path), "5"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("Points = 5\nk = 5\n")
    assert stdout.count("Max distance = 5.0") == stdout.count("Running time") == 3

    main(["diversity", str(tmp_path), "4", "2"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("Points = 5\nk = 4\nL = 2\nTime for loading")
    assert stdout.endswith(
        "Average distance = 4.0\n0.0,0.0\n3.0,4.0\n3.0,0.0\n0.0,4.0\n"
    )


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_table_jobs())
    main(["run", "k_center_traversal", odd_dir, "k=3", "--write", f"{tmp_path}/picks"])
    assert spark.read.parquet(f"{tmp_path}/picks").count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "words 0 x",
        "classes x",
        "diameter x 0",
        "diversity x 2 0",
        "run word_counts x k=1",
        "run stream_word_counts x",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
