"""Class count jobs, and skew metrics for a table's buckets and partitions.

Labels are matched exactly, and no label is reserved. Duplicate lines are all counted; duplicate
pickups and changes are counted once. Ties between labels are broken by ascending UTF-16 order.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.columns import most_frequent
from tallyspan.operators.blocks import block_rows, with_partition_no
from tallyspan.operators.ranking import with_running_total
from tallyspan.sources.buckets import DEFAULT_BUCKETS, HashBuckets
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)
from tallyspan.sources.loaders import parse_class_lines

log = logging.getLogger(__name__)

MAX_BROADCAST_CHANGES = 5_000_000


def class_report(parsed: DataFrame, n_partitions: int) -> DataFrame:
    """Return sorted class counts for parsed lines, with the top class and largest partition size.

    Each label has one row with ``cnt``, its rank ``pos`` in label order and ``is_top``. Every row
    also has ``n_malformed`` and ``max_partition_size``. Lines are assigned to partitions by a hash
    of ``line_id``. Only partial counts are shuffled, so ``n_partitions`` does not cap parallelism.
    """
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    require_checkpoint_dir(parsed.sparkSession)
    partition_no = F.pmod(F.xxhash64("line_id"), n_partitions).alias("partition_no")
    # Compute all metrics from a single scan. Malformed lines have a null label.
    partials = (
        parsed.groupBy(partition_no, "label")
        .agg(F.count("*").alias("cnt"))
        .checkpoint()
    )

    has_label = F.col("label").isNotNull()
    partition_stats = partials.groupBy("partition_no").agg(
        F.sum(F.when(has_label, F.col("cnt")).otherwise(0)).alias("n_items"),
        F.sum(F.when(has_label, 0).otherwise(F.col("cnt"))).alias("n_malformed"),
    )
    n_malformed, max_size = partition_stats.agg(
        F.sum("n_malformed"), F.max("n_items")
    ).first()

    counts = partials.filter(has_label).groupBy("label").agg(F.sum("cnt").alias("cnt"))
    counts = counts.withColumn("units", F.encode("label", "UTF-16BE"))
    (top_label,) = counts.agg(most_frequent("label", "cnt")).first()
    return with_running_total(counts, ["units"], "cnt").select(
        "label",
        "cnt",
        "pos",
        (F.col("label") == F.lit(top_label)).alias("is_top"),
        F.lit(n_malformed).cast("long").alias("n_malformed"),
        F.lit(max_size).cast("long").alias("max_partition_size"),
    )


def class_report_job(
    spark: SparkSession, data_dir: str, n_partitions: int = 7, strict: bool = False
) -> DataFrame:
    """Build the class report for ``class_lines``; ``tallyspan classes`` prints it for files."""
    lines = spark.read.parquet(f"{data_dir}/class_lines.parquet")
    return class_report(parse_class_lines(lines, strict), n_partitions)


def count_classes_without_key(items: DataFrame, key: str) -> DataFrame:
    """Return the count and share of each ``label`` except ``key``, and log the excluded count."""
    require_checkpoint_dir(items.sparkSession)
    counts = items.groupBy("label").agg(F.count("*").alias("cnt")).checkpoint()
    is_key = F.col("label") == key
    n_excluded, n_included = counts.agg(
        F.sum(F.when(is_key, F.col("cnt"))), F.sum(F.when(~is_key, F.col("cnt")))
    ).first()
    log.info("Left out %d lines of class %r", n_excluded or 0, key)
    return counts.filter(~is_key).withColumn(
        "share", F.col("cnt") / F.lit(n_included).cast("long")
    )


def class_counts_without_key(
    spark: SparkSession, data_dir: str, key: str = "Unsorted"
) -> DataFrame:
    """Return the count and share of each class, excluding the catch-all class ``key``."""
    parsed = parse_class_lines(spark.read.parquet(f"{data_dir}/class_lines.parquet"))
    return count_classes_without_key(parsed.filter(F.col("status") == "ok"), key)


def count_classes_in_buckets(items: DataFrame, n_buckets: int) -> DataFrame:
    """Count each ``label`` per bucket (``item_id mod n_buckets``) and overall."""
    if n_buckets < 1:
        raise ValueError(f"n_buckets must be at least 1, got {n_buckets}")
    spark = items.sparkSession
    require_checkpoint_dir(spark)
    counts = (
        items.groupBy(F.pmod("item_id", n_buckets).alias("bucket"), "label")
        .agg(F.count("*").alias("cnt"))
        .checkpoint()
    )
    # Bucket sizes use a join because the number of labels per bucket is unbounded. Label totals
    # can use a window because each label has at most one row per bucket.
    bucket_sizes = counts.groupBy("bucket").agg(F.sum("cnt").alias("bucket_size"))
    if n_buckets <= block_rows(spark):
        bucket_sizes = F.broadcast(bucket_sizes)
    label_total = F.sum("cnt").over(Window.partitionBy("label"))
    return counts.join(bucket_sizes, "bucket").withColumn("label_total", label_total)


def class_counts_by_id_bucket(
    spark: SparkSession, data_dir: str, n_buckets: int = 16
) -> DataFrame:
    """Count each class per item id bucket and overall."""
    parsed = parse_class_lines(spark.read.parquet(f"{data_dir}/class_lines.parquet"))
    return count_classes_in_buckets(parsed.filter(F.col("status") == "ok"), n_buckets)


def count_classes_by_partition(
    items: DataFrame, n_partitions: int, exactly: bool = False
) -> DataFrame:
    """Count each ``label`` per partition and overall.

    Uses at least ``n_partitions`` partitions, or exactly that many if ``exactly`` is set.

    In the result, ``n_partitions`` and ``max_partial`` show whether a class is concentrated in a
    few partitions, and ``max_partition_size`` is the item count of the largest partition. These
    depend on the physical partitioning; ``cnt`` does not.
    """
    require_checkpoint_dir(items.sparkSession)
    partials = (
        with_partition_no(items.select("label"), n_partitions, exactly)
        .groupBy("partition_no", "label")
        .agg(F.count("*").alias("partial"))
        .checkpoint()
    )
    partition_sizes = partials.groupBy("partition_no").agg(
        F.sum("partial").alias("size")
    )
    (max_size,) = partition_sizes.agg(F.max("size")).first()
    return partials.groupBy("label").agg(
        F.sum("partial").alias("cnt"),
        F.count("*").alias("n_partitions"),
        F.max("partial").alias("max_partial"),
        F.lit(max_size).cast("long").alias("max_partition_size"),
    )


def class_counts_by_partition(
    spark: SparkSession, data_dir: str, n_partitions: int = 7, exactly: bool = False
) -> DataFrame:
    """Count each class per partition and then overall, and report the largest partition size."""
    parsed = parse_class_lines(spark.read.parquet(f"{data_dir}/class_lines.parquet"))
    return count_classes_by_partition(
        parsed.filter(F.col("status") == "ok"), n_partitions, exactly
    )


def conflicting_item_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with more than one class, each with its most frequent class."""
    return (
        parse_class_lines(spark.read.parquet(f"{data_dir}/class_lines.parquet"))
        .filter(F.col("status") == "ok")
        .groupBy("item_id", "label")
        .agg(F.count("*").alias("cnt"))
        .groupBy("item_id")
        .agg(
            F.sum("cnt").alias("n_lines"),
            F.count("*").alias("n_labels"),
            most_frequent("label", "cnt").alias("top_label"),
            F.max("cnt").alias("top_cnt"),
        )
        .filter(F.col("n_labels") > 1)
    )


def top_class_per_depot_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent service per depot and day. A null ``depot_id`` is its own group."""
    return (
        spark.read.parquet(f"{data_dir}/pickups.parquet")
        .filter(F.col("service").isNotNull() & F.col("picked_at").isNotNull())
        .groupBy("depot_id", F.to_date("picked_at").alias("picked_on"), "service")
        .agg(F.count_distinct("pickup_id").alias("cnt"))
        .groupBy("depot_id", "picked_on")
        .agg(
            most_frequent("service", "cnt").alias("top_service"),
            F.max("cnt").alias("top_cnt"),
            F.sum("cnt").alias("n_pickups"),
            F.count("*").alias("n_services"),
        )
    )


def apply_label_changes(
    changes: DataFrame, output_dir: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert label changes into the stored ``items`` and ``class_counts``; return the counts.

    Each item keeps its latest change by ``changed_at``, then ``change_id``, so the upsert is
    idempotent and handles out-of-order changes. A deleted item is kept as a tombstone (null label)
    so that a late-arriving older change cannot restore it. All tables are committed together.

    Items are hash-partitioned by id, and each partition has its own ``partial_counts``, so a run
    reads and rewrites only the partitions that contain changed items.
    """
    spark = changes.sparkSession
    output = VersionedFolder(spark, output_dir)
    buckets = HashBuckets(output, ["item_id"], n_buckets)
    updates = changes.filter(
        F.col("item_id").isNotNull() & F.col("changed_at").isNotNull()
    ).select("item_id", "changed_at", "change_id", "label", "received_at")
    affected_buckets = buckets.touched_by(updates)
    existing = buckets.read("items", updates, affected_buckets)
    unchanged = updates.limit(0)
    # For a small batch, broadcast the changed ids so that unchanged items skip the aggregation.
    if output.current() and updates.count() <= MAX_BROADCAST_CHANGES:
        changed_ids = F.broadcast(updates.select("item_id").distinct())
        unchanged = existing.join(changed_ids, "item_id", "left_anti")
        existing = existing.join(changed_ids, "item_id", "left_semi")
    items = (
        updates.unionByName(existing)
        .groupBy("item_id")
        .agg(
            F.max(F.struct("changed_at", "change_id", "label", "received_at")).alias(
                "latest"
            )
        )
        .select("item_id", "latest.*")
        .unionByName(unchanged)
    )

    with output.new_version() as version:
        buckets.write(items, "items", version)
        buckets.move_to(version, affected_buckets)
        partials = buckets.read("items", items, affected_buckets).groupBy(
            buckets.number, "label"
        )
        partials = partials.agg(
            F.count("*").alias("cnt"),
            F.max("changed_at").alias("changed_at"),
            F.max("received_at").alias("received_at"),
        )
        buckets.write(partials, "partial_counts", version)
        partials = buckets.read("partial_counts", partials.drop("bucket"))
        counts = (
            partials.filter(F.col("label").isNotNull())
            .groupBy("label")
            .agg(
                F.sum("cnt").alias("cnt"), F.max("changed_at").alias("last_changed_at")
            )
        )
        counts.write.parquet(f"{version}/class_counts")
        progress = partials.agg(F.to_date(F.max("received_at")).alias("last_day"))
        progress.write.parquet(f"{version}/progress")
    return spark.read.parquet(f"{version}/class_counts")


def upsert_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_days: int = 7,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update the stored items and class counts from ``label_changes``.

    If the output is empty, a separate run first backfills all but the last ``recent_days``.
    The incremental run then applies the changes received on or after the stored watermark date.
    """
    output_dir = output_dir or create_output_dir(spark, "class-counts")
    output = VersionedFolder(spark, output_dir)
    changes = spark.read.parquet(f"{data_dir}/label_changes.parquet")
    received_at = F.col("received_at")

    if not output.current():
        (cutoff,) = changes.agg(
            F.date_sub(F.to_date(F.max(received_at)), recent_days)
        ).first()
        backfill = changes.filter(received_at < F.lit(cutoff).cast("timestamp_ntz"))
        apply_label_changes(backfill, output_dir, n_buckets)

    (watermark,) = spark.read.parquet(f"{output.current()}/progress").first()
    if watermark:
        changes = changes.filter(received_at >= F.lit(watermark).cast("timestamp_ntz"))
    return apply_label_changes(changes, output_dir)


def rebalance_pickups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int = 16,
) -> DataFrame:
    """Write ``pickups`` to evenly sized partition directories and return their row counts.

    Each task assigns its rows round-robin from its own offset. No key is used, so key skew has no
    effect, and unlike ``repartition`` there is no shuffle into a few large tasks.
    """
    if n_partitions < 1:
        raise ValueError(f"n_partitions must be at least 1, got {n_partitions}")
    output_dir = output_dir or create_output_dir(spark, "rebalanced")
    output = VersionedFolder(spark, output_dir)
    round_robin_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").withColumn(
        "partition_no", F.pmod(round_robin_index, n_partitions)
    )
    with output.new_version() as version:
        pickups.write.partitionBy("partition_no").parquet(f"{version}/pickups")

    sizes = (
        spark.read.schema(pickups.schema)
        .parquet(f"{version}/pickups")
        .groupBy("partition_no")
    )
    return (
        spark.range(n_partitions)
        .withColumnRenamed("id", "partition_no")
        .join(sizes.count(), "partition_no", "left")
        .select("partition_no", F.coalesce("count", F.lit(0)).alias("n_rows"))
        .withColumn("total_rows", F.sum("n_rows").over(Window.partitionBy()))
    )


def bucket_skew_report(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("pickup_id", "depot_id"),
    bucket_counts: Sequence[int] = (4, 7, 64, 1000),
) -> DataFrame:
    """Report the largest ``pickups`` bucket for each candidate key and bucket count, in one scan.

    ``skew`` is the ratio of the largest to the mean bucket size, so 1 means no skew.
    """
    bucket_assignments = [
        F.struct(
            F.lit(key).alias("key_name"),
            F.lit(n_buckets).cast("long").alias("n_buckets"),
            F.pmod(key, n_buckets).alias("bucket"),
        )
        for key in keys
        for n_buckets in bucket_counts
    ]
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").select(*keys)
    # Null keys get no bucket. An all-null row ensures every candidate appears, even on empty input.
    null_row = spark.range(1, numPartitions=1).select(
        *[F.lit(None).alias(key) for key in keys]
    )
    bucket_sizes = (
        pickups.union(null_row)
        .select(F.inline(F.array(*bucket_assignments)))
        .groupBy("key_name", "n_buckets", "bucket")
        .agg(F.count("bucket").alias("size"))
    )
    return (
        bucket_sizes.groupBy("key_name", "n_buckets")
        .agg(
            F.sum("size").alias("n_rows"),
            F.count("bucket").alias("n_used"),
            F.max("size").alias("max_size"),
            F.min_by("bucket", F.struct(-F.col("size"), "bucket")).alias("max_bucket"),
        )
        .withColumn(
            "skew", F.try_divide(F.col("max_size") * F.col("n_buckets"), "n_rows")
        )
    )
