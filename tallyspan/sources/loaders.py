"""Read, validate and load the three line formats: documents, labelled items and points.

Parsers assign each line a ``status`` instead of failing. Loaders append valid rows to a typed table
and invalid rows to a quarantine table; in strict mode, an invalid row fails the job before it
writes. Loads are idempotent: missing tables are created empty and existing rows are skipped, so a
rerun resumes an interrupted load. Each text file is loaded once and rejected if it later changes.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.columns import all_finite, is_valid_vector
from tallyspan.operators.blocks import block_rows
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Restrict the characters so a cast accepts only plain decimals: no NaN, hex or type suffix.
DECIMALS_PATTERN = r"\A[0-9eE+\-., ]*\z"

# Spark writes a large file as numbered part files in a partition directory named after it.
MULTIPART_FILE_PATTERN = (
    r"\A(.*/file_name=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*))/[^/]*\z"
)

# Above this many tasks per core, input splits stay at their maximum size if the cluster resizes.
STORED_TASKS_PER_CORE = 4


class MalformedInputError(ValueError):
    """Raised when an input row fails validation in strict mode."""


class ChangedFileError(ValueError):
    """Raised when a file has changed since it was loaded."""


class FileManifest:
    """Track started and completed input files in the ``files`` table of a loader's output.

    Initialization lists ``path`` without reading file contents. ``unread`` is a DataFrame of the
    files not yet fully loaded, and ``is_resuming`` is true if a previous run started any of them.
    Rows are keyed by file and line number, so a started file whose size or modification time has
    changed raises ``ChangedFileError`` to avoid mixing rows from two versions.
    """

    def __init__(self, spark: SparkSession, path: str, output_dir: str):
        require_checkpoint_dir(spark)
        self.table = f"{output_dir}/files"
        part_path = F.col("_metadata.file_path")
        multipart_dir = F.nullif(
            F.regexp_extract(part_path, MULTIPART_FILE_PATTERN, 1), F.lit("")
        )
        input_files = (
            spark.read.load(str(path), format="binaryFile", recursiveFileLookup=True)
            .groupBy(F.coalesce(multipart_dir, part_path).alias("file_path"))
            .agg(
                F.struct(
                    F.sum("length").alias("size"),
                    F.max("modificationTime").alias("modified_at"),
                ).alias("stamp"),
                F.collect_list(F.struct(part_path, "modificationTime")).alias("parts"),
            )
            .checkpoint()
        )
        entries = input_files.select(
            "file_path", "stamp", F.lit(False).alias("is_complete")
        )
        entries.limit(0).write.mode("ignore").parquet(self.table)
        known = spark.read.parquet(self.table).withColumnRenamed("stamp", "known_stamp")

        changed = input_files.join(known, "file_path").filter(
            F.col("stamp") != F.col("known_stamp")
        )
        if changed_file := changed.first():
            raise ChangedFileError(
                f"{changed_file.file_path} has changed since it was loaded"
            )
        completed = known.filter(F.col("is_complete"))
        self._pending = input_files.join(
            completed, "file_path", "left_anti"
        ).checkpoint()
        self.unread = self._pending.select(F.inline("parts")).toDF(
            "part_path", "modified_at"
        )
        self.is_resuming = not self._pending.join(
            known, "file_path", "left_semi"
        ).isEmpty()

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Mark pending files as started on entry and as completed on successful exit."""
        files = self._pending.drop("parts")
        files.withColumn("is_complete", F.lit(False)).write.mode("append").parquet(
            self.table
        )
        yield
        files.withColumn("is_complete", F.lit(True)).write.mode("append").parquet(
            self.table
        )


def read_numbered_lines(
    spark: SparkSession, path: str, only: DataFrame | None = None
) -> DataFrame:
    """Read a text file, directory or glob as ``(line_id, file_path, file_name, line_no, line)``.

    Lines may end in LF, CR or CRLF. ``line_no`` is 1-based within each file; ``line_id`` is 0-based
    across all files in path order. Neither depends on how the input is split across tasks. Part
    files in a ``file_name=<name>`` directory are read as one file with that name. ``only``
    optionally selects files by ``(part_path, modified_at)``; files older than the oldest selected
    file are not opened.

    Two scans avoid sorting or copying the text: the first counts the lines in each split, and the
    second numbers them within the split and adds the offset of the preceding splits. Both scans
    must see the same splits. Small inputs are checkpointed instead, because their splits depend on
    the number of available cores.
    """
    require_checkpoint_dir(spark)
    text = spark.read.text(str(path), recursiveFileLookup=True)
    if only is not None:
        (min_modified_at,) = only.agg(F.unix_micros(F.min("modified_at"))).first()
        modified_at = F.unix_micros("_metadata.file_modification_time")
        text = text.filter(modified_at >= F.lit(min_modified_at).cast("long"))
    scanned = text.select(
        F.col("_metadata.file_path").alias("part_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )
    n_cores = spark.sparkContext.defaultParallelism
    if scanned.rdd.getNumPartitions() <= STORED_TASKS_PER_CORE * n_cores:
        scanned = scanned.checkpoint()

    split_key = ["part_path", "split_start", "split_length"]
    splits = scanned.groupBy(split_key).agg(
        F.count("*").alias("n"), F.min("place").alias("origin")
    )
    if only is None:
        splits = splits.withColumn("is_wanted", F.lit(True))
    else:
        selected_files = only.select("part_path", F.lit(True).alias("is_wanted"))
        splits = splits.join(selected_files, "part_path", "left").fillna(
            False, "is_wanted"
        )
    splits = with_running_total(splits.checkpoint(), split_key, "n")

    # Paths are URIs, so a plus sign is literal and must not decode to a space. Multipart directory
    # names are URL-encoded twice and use a placeholder for the empty name.
    uri = F.replace("part_path", F.lit("+"), F.lit("%2B"))
    base_name = F.url_decode(F.substring_index(uri, "/", -1))
    encoded_name = F.url_decode(F.regexp_extract(uri, MULTIPART_FILE_PATTERN, 2))
    multipart_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    multipart_dir = F.regexp_extract("part_path", MULTIPART_FILE_PATTERN, 1)
    file_name = F.when(multipart_dir != "", multipart_name).otherwise(base_name)
    file_path = F.when(multipart_dir != "", multipart_dir).otherwise(F.col("part_path"))

    first_line_id = F.col("running_total") - F.col("n")
    offsets = splits.select(
        *split_key,
        "origin",
        "n",
        "is_wanted",
        file_path.alias("file_path"),
        file_name.alias("file_name"),
        (first_line_id - F.col("origin")).alias("shift"),
        F.min(first_line_id).over(Window.partitionBy(file_path)).alias("first_in_file"),
    )
    if splits.count() <= block_rows(spark):
        offsets = F.broadcast(offsets)

    is_within_split = (F.col("place") - F.col("origin")).between(0, F.col("n") - 1)
    error = F.raise_error(
        "the splits changed between scans; set spark.sql.files.minPartitionNum"
    )
    is_selected = F.when(is_within_split, F.col("is_wanted")).otherwise(error)
    line_id = F.col("place") + F.col("shift")
    lines = scanned.join(offsets, split_key, "left").filter(is_selected)
    return lines.select(
        line_id.alias("line_id"),
        "file_path",
        "file_name",
        (line_id - F.col("first_in_file") + 1).alias("line_no"),
        "line",
    )


def parse_class_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse batch or streaming ``<id> <class>`` lines into ``status``, ``item_id`` and ``label``.

    Fields are delimited by single spaces; fields after the second are ignored. The status is
    ``blank``, ``bad_id`` (not a 64-bit integer), ``no_class`` or ``ok``. The id and label are null
    for invalid lines. Input columns are preserved.
    """
    id_text = F.get("fields", 0)
    label = F.get("fields", 1)
    parsed_id = F.when(id_text.rlike(INTEGER_PATTERN), id_text.try_cast("long"))
    status = (
        F.when(id_text.isNull() | ((id_text == "") & label.isNull()), "blank")
        .when(F.col("number").isNull(), "bad_id")
        .when(label.isNull(), "no_class")
        .otherwise("ok")
    )
    # Catalyst inlines a column's expression into every filter that references it. Exploding a
    # single-element array acts as an optimization barrier, so each line is parsed only once.
    parsed = (
        lines.withColumn("fields", F.explode(F.array(F.split(F.rtrim("line"), " ", 3))))
        .withColumn("number", F.explode(F.array(parsed_id)))
        .select(
            *lines.columns,
            status.alias("status"),
            F.when(label.isNotNull(), F.col("number")).alias("item_id"),
            F.when(F.col("number").isNotNull(), label).alias("label"),
        )
    )
    if strict and (bad_row := parsed.filter(F.col("status") != "ok").first()):
        raise MalformedInputError(
            f"malformed line ({bad_row.status}): {bad_row.line!r:.200}"
        )
    return parsed


def parse_point_lines(
    lines: DataFrame, dimension: int | None = None, strict: bool = False
) -> DataFrame:
    """Parse lines of comma-separated decimals, adding ``status`` and ``vec`` columns.

    Trailing commas and spaces around numbers are ignored. The status is ``blank``, ``bad_number``
    (a field is not a finite decimal), ``wrong_dimension`` or ``ok``. The vector is null for invalid
    lines. If ``dimension`` is omitted, an extra pass infers it from the most common vector length.
    """
    text = F.rtrim("line", F.lit(","))
    numbers = F.when(
        text.rlike(DECIMALS_PATTERN), F.split(text, ",").try_cast("array<double>")
    )
    # Explode a single-element array so downstream filters do not re-parse the line.
    numeric_df = lines.withColumn("numbers", F.explode(F.array(numbers)))

    if dimension is None:
        by_size = numeric_df.filter(all_finite("numbers")).groupBy(
            F.size("numbers").alias("size")
        )
        most_common = by_size.count().orderBy(F.desc("count"), "size").first()
        dimension = most_common["size"] if most_common else 1
    elif dimension < 1:
        raise ValueError(f"dimension must be at least 1, got {dimension}")

    status = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(~all_finite("numbers"), "bad_number")
        .when(F.size("numbers") != dimension, "wrong_dimension")
        .otherwise("ok")
    )
    parsed = numeric_df.withColumn("status", F.explode(F.array(status))).select(
        *lines.columns,
        "status",
        F.when(F.col("status") == "ok", F.col("numbers")).alias("vec"),
    )
    if strict and (bad_row := parsed.filter(F.col("status") != "ok").first()):
        raise MalformedInputError(
            f"malformed line ({bad_row.status}): {bad_row.line!r:.200}"
        )
    return parsed


def load_document_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load text files, one document per line, into the ``documents`` table and return the table.

    Documents are keyed by file and line number. Blank and duplicate lines are preserved. The text
    is written once, and shuffled only when resuming an interrupted run.
    """
    manifest = FileManifest(spark, path, output_dir)
    documents = read_numbered_lines(spark, path, manifest.unread).drop("line_id")
    table_path = f"{output_dir}/documents"
    documents.limit(0).write.mode("ignore").parquet(table_path)
    if manifest.is_resuming:
        existing = spark.read.schema(documents.schema).parquet(table_path)
        documents = documents.join(existing, ["file_path", "line_no"], "left_anti")
    with manifest.loading():
        documents.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select("file_name", "line_no", "line")


def load_class_lines(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    text_files: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load ``<id> <class>`` lines into ``items`` and ``quarantine``; return per-line parse results.

    ``path`` is the directory containing the ``class_lines`` table or, if ``text_files`` is set, a
    text file, directory or glob. Text input is keyed by file and line number, and table input by
    ``line_id``.
    """
    output_dir = output_dir or create_output_dir(spark, "class-lines")
    if text_files:
        manifest = FileManifest(spark, path, output_dir)
        keys = ["file_path", "line_no"]
        lines = read_numbered_lines(spark, path, manifest.unread).drop("line_id")
    else:
        lines = spark.read.parquet(f"{path}/class_lines.parquet")
        keys = ["line_id"]
    parsed = parse_class_lines(lines, strict)

    items = parsed.filter(F.col("status") == "ok").select(*keys, "item_id", "label")
    rejects = parsed.filter(F.col("status") != "ok").select(
        *keys, "file_name", "line", "status"
    )
    with manifest.loading() if text_files else nullcontext():
        for df, table_name in [(items, "items"), (rejects, "quarantine")]:
            table_path = f"{output_dir}/{table_name}"
            df.limit(0).write.mode("ignore").parquet(table_path)
            existing = spark.read.schema(df.schema).parquet(table_path)
            df.join(existing, keys, "left_anti").write.mode("append").parquet(
                table_path
            )

    stored_items = spark.read.parquet(f"{output_dir}/items")
    stored_rejects = spark.read.parquet(f"{output_dir}/quarantine")
    return stored_items.select(
        *keys, F.lit("ok").alias("status"), "item_id", "label"
    ).unionByName(stored_rejects.select(*keys, "status"), allowMissingColumns=True)


def load_point_lines(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    dimension: int = 4,
    text_files: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load CSV lines into ``points`` and ``quarantine``; return per-line parse results.

    ``path`` is the directory containing the ``point_lines`` table or, if ``text_files`` is set, a
    text file, directory or glob. Coordinates are returned as columns ``x1``, ``x2`` and so on.
    """
    output_dir = output_dir or create_output_dir(spark, "point-lines")
    if text_files:
        manifest = FileManifest(spark, path, output_dir)
        keys = ["file_path", "line_no"]
        lines = read_numbered_lines(spark, path, manifest.unread).drop("line_id")
    else:
        lines = spark.read.parquet(f"{path}/point_lines.parquet")
        keys = ["line_id"]
    parsed = parse_point_lines(lines, dimension, strict)

    points = parsed.filter(F.col("status") == "ok").select(*keys, "vec")
    rejects = parsed.filter(F.col("status") != "ok").select(
        *keys, "file_name", "line", "status"
    )
    with manifest.loading() if text_files else nullcontext():
        for df, table_name in [(points, "points"), (rejects, "quarantine")]:
            table_path = f"{output_dir}/{table_name}"
            df.limit(0).write.mode("ignore").parquet(table_path)
            existing = spark.read.schema(df.schema).parquet(table_path)
            df.join(existing, keys, "left_anti").write.mode("append").parquet(
                table_path
            )

    stored_points = spark.read.parquet(f"{output_dir}/points")
    stored_rejects = spark.read.parquet(f"{output_dir}/quarantine")
    coord_cols = [F.col("vec")[axis].alias(f"x{axis + 1}") for axis in range(dimension)]
    return stored_points.select(
        *keys, F.lit("ok").alias("status"), *coord_cols
    ).unionByName(stored_rejects.select(*keys, "status"), allowMissingColumns=True)


def validate_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = 32,
    strict: bool = False,
) -> DataFrame:
    """Quarantine null, wrong-dimension and non-finite vectors; return daily counts by status.

    A single NaN propagates through max and mean aggregations, so run this before the distance jobs.
    """
    output_dir = output_dir or create_output_dir(spark, "vector-checks")
    status = (
        F.when(F.col("vec").isNull(), "missing")
        .when(F.size("vec") != dimension, "wrong_dimension")
        .when(all_finite("vec"), "ok")
        .when(F.exists("vec", lambda x: x.isNull()), "null_coordinate")
        .otherwise("not_finite")
    )
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet").withColumn(
        "status", status
    )

    rejects = vectors.filter(F.col("status") != "ok")
    if strict and (bad_row := rejects.orderBy("vec_id").first()):
        raise MalformedInputError(
            f"vector {bad_row.vec_id} is rejected: {bad_row.status}"
        )
    quarantine_path = f"{output_dir}/quarantine"
    rejects.limit(0).write.mode("ignore").parquet(quarantine_path)
    existing = spark.read.schema(rejects.schema).parquet(quarantine_path)
    rejects.join(existing, "vec_id", "left_anti").write.mode("append").parquet(
        quarantine_path
    )

    return vectors.groupBy("added_on", "status").agg(
        F.count("*").alias("n_rows"), F.min("vec_id").alias("first_vec_id")
    )


def export_vector_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimension: int = 32,
) -> DataFrame:
    """Export valid vectors as headerless CSV, read them back and return per-dimension statistics.

    Files are written to ``points`` in the current output version, which a rerun replaces. Doubles
    are formatted with enough digits to round-trip exactly.
    """
    output_dir = output_dir or create_output_dir(spark, "vector-export")
    output = VersionedFolder(spark, output_dir)
    lines = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(F.array_join(F.col("vec").cast("array<string>"), ","))
    )
    with output.new_version() as version:
        lines.write.text(f"{version}/points")

    exported = spark.read.text(f"{version}/points").withColumnRenamed("value", "line")
    return (
        parse_point_lines(exported, dimension)
        .select(F.posexplode("vec").alias("axis", "x"))
        .groupBy((F.col("axis") + 1).cast("long").alias("dim"))
        .agg(
            F.count("*").alias("n_points"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            F.avg("x").alias("mean_x"),
        )
    )
