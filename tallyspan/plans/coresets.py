"""Coreset jobs that summarise a large point set with a few farthest-first centers per group.

The union of the per-group coresets is a coreset of the full set, so they can be built independently
and merged, in one job or incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.columns import (
    DEFAULT_SEED,
    random_sort_key,
    has_finite_coordinates,
    is_valid_vector,
)
from tallyspan.operators.distances import with_nearest_center
from tallyspan.operators.traversal import farthest_first
from tallyspan.sources.folders import (
    VersionedFolder,
    create_output_dir,
    require_checkpoint_dir,
)


def coreset_by_group(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    n_groups: int = 32,
    dimension: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reduce the feature vectors to ``k`` centers per group (``vec_id mod n_groups``)."""
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, got {n_groups}")
    points = (
        spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
        .filter(is_valid_vector("vec", dimension))
        .select(
            F.pmod("vec_id", n_groups).alias("group_no"),
            F.col("vec_id").alias("id"),
            "vec",
        )
    )
    centers = farthest_first(
        points, k, by=["group_no"], start_order=random_sort_key("id", seed)
    )
    return centers.select("group_no", "pick", F.col("id").alias("vec_id"))


def weighted_coreset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 16,
    n_groups: int = 64,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write ``k`` centers per group of pickups, each with its weight and covering radius.

    Each pickup is assigned to the nearest center in its group, with ties broken by selection order.
    The weight is the number of assigned pickups. The ``coreset`` table also stores the coordinates
    of the centers.
    """
    if n_groups < 1:
        raise ValueError(f"n_groups must be at least 1, got {n_groups}")
    require_checkpoint_dir(spark)
    output_dir = output_dir or create_output_dir(spark, "weighted-coreset")
    output = VersionedFolder(spark, output_dir)
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet").filter(
        has_finite_coordinates()
    )
    point_cols = [
        F.pmod("pickup_id", n_groups).alias("group_no"),
        F.col("pickup_id").alias("id"),
        F.array("lat", "lon").alias("vec"),
    ]
    start_order = random_sort_key("id", seed)
    selected = farthest_first(
        pickups.select(point_cols), k, ["group_no"], start_order=start_order
    )
    selected = selected.checkpoint()

    points = pickups.dropDuplicates(["pickup_id"]).select(point_cols)
    centers = selected.select("group_no", F.col("pick").alias("id"), "vec")
    weights = (
        with_nearest_center(points, centers, by=["group_no"])
        .groupBy("group_no", F.col("center_id").alias("pick"))
        .agg(F.count("*").alias("weight"), F.sqrt(F.max("sq_dist")).alias("radius"))
    )
    coreset = selected.join(weights, ["group_no", "pick"], "left").select(
        "group_no",
        "pick",
        F.col("id").alias("pickup_id"),
        F.col("vec")[0].alias("lat"),
        F.col("vec")[1].alias("lon"),
        F.coalesce("weight", F.lit(0)).alias("weight"),
        F.coalesce("radius", F.lit(0.0)).alias("radius"),
    )
    with output.new_version() as version:
        coreset.write.parquet(f"{version}/coreset")
    return spark.read.parquet(f"{version}/coreset").drop("lat", "lon")


def refresh_coresets(
    pickups: DataFrame, new_pickups: DataFrame, output_dir: str, k: int = 12
) -> DataFrame:
    """Update the stored daily, weekly and overall ``coresets`` and return all of them.

    ``pickups`` holds the full history, including ``new_pickups``. One late-arriving point can
    change every center for its day, so each affected day is recomputed; no other day is read.
    Affected weeks are then rebuilt from the daily coresets, and the overall coreset from the weekly
    ones. The ``progress`` table stores the latest received date as a watermark.
    """
    spark = pickups.sparkSession
    require_checkpoint_dir(spark)
    output = VersionedFolder(spark, output_dir)
    schema = "tier string, starts_on date, pick long, id long, vec array<double>"
    if previous_version := output.current():
        existing = spark.read.schema(schema).parquet(f"{previous_version}/coresets")
    else:
        existing = spark.createDataFrame([], schema).limit(0)

    # Dates are represented as epoch days; at most one row per day is collected.
    day = F.to_date("picked_at")
    week_start = F.trunc("picked_at", "week")
    affected = (
        new_pickups.filter(has_finite_coordinates() & F.col("picked_at").isNotNull())
        .select(F.unix_date(day).alias("day"), F.unix_date(week_start).alias("monday"))
        .distinct()
        .collect()
    )
    days = [row.day for row in affected]
    week_starts = list({row.monday for row in affected})
    # A lower bound on the raw column lets predicate pushdown skip old files.
    since = F.date_from_unix_date(F.lit(min(days, default=0))).cast("timestamp_ntz")
    points = (
        pickups.filter(
            has_finite_coordinates()
            & (F.col("picked_at") >= since)
            & F.unix_date(day).isin(days)
        )
        .withColumn("starts_on", day)
        .select(
            "starts_on",
            F.col("pickup_id").alias("id"),
            F.array("lat", "lon").alias("vec"),
        )
    )

    tier = F.col("tier")
    start_day = F.unix_date("starts_on")
    daily = (
        farthest_first(points, k, by=["starts_on"])
        .select(F.lit("day").alias("tier"), "starts_on", "pick", "id", "vec")
        .union(existing.filter((tier == "day") & ~start_day.isin(days)))
        .checkpoint()
    )
    daily_by_week = daily.withColumn("starts_on", F.trunc("starts_on", "week"))
    weekly = (
        farthest_first(
            daily_by_week.filter(start_day.isin(week_starts)), k, by=["starts_on"]
        )
        .select(F.lit("week").alias("tier"), "starts_on", "pick", "id", "vec")
        .union(existing.filter((tier == "week") & ~start_day.isin(week_starts)))
        .checkpoint()
    )
    overall = farthest_first(weekly, k).select(
        F.lit("all"), F.lit(None), "pick", "id", "vec"
    )
    progress = new_pickups.agg(
        F.to_date(F.max("received_at")).alias("last_received_on")
    )

    with output.new_version() as version:
        daily.union(weekly).union(overall).write.parquet(f"{version}/coresets")
        progress.write.parquet(f"{version}/progress")
    return spark.read.schema(schema).parquet(f"{version}/coresets")


def merge_daily_coresets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 12,
    recent_days: int = 7,
) -> DataFrame:
    """Incrementally update the stored daily, weekly and overall coresets from ``pickups``.

    If the output is empty, a separate run first backfills all but the last ``recent_days``.
    The incremental run then adds the pickups received on or after the stored watermark date,
    including late-arriving data for days already summarised.
    """
    output_dir = output_dir or create_output_dir(spark, "daily-coresets")
    output = VersionedFolder(spark, output_dir)
    pickups = spark.read.parquet(f"{data_dir}/pickups.parquet")
    received_at = F.col("received_at")

    if not output.current():
        (cutoff,) = pickups.agg(
            F.date_sub(F.to_date(F.max(received_at)), recent_days)
        ).first()
        backfill = pickups.filter(received_at < F.lit(cutoff).cast("timestamp_ntz"))
        refresh_coresets(backfill, backfill, output_dir, k)

    (watermark,) = spark.read.parquet(f"{output.current()}/progress").first()
    is_new = received_at >= F.lit(watermark).cast("timestamp_ntz")
    new_pickups = pickups.filter(is_new) if watermark else pickups
    coresets = refresh_coresets(pickups, new_pickups, output_dir, k)
    return coresets.select("tier", "starts_on", "pick", F.col("id").alias("pickup_id"))
