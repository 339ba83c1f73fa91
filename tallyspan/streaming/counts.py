"""Streaming word and class counts.

Late data is always accepted, so there are no watermarks. Running counts are kept in Spark's state
store, and each micro-batch writes only the counts it changed. Writing totals rather than deltas
makes batch replay after a failure idempotent. Use the RocksDB state store for large state.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.columns import most_frequent, words
from tallyspan.sources.folders import VersionedFolder, create_output_dir
from tallyspan.sources.loaders import parse_class_lines

WORD_COUNTS_SCHEMA = "word string, cnt long, last_written_at timestamp_ntz"
LABEL_COUNTS_SCHEMA = "landed_on date, label string, cnt long"
SERVICE_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, service string, cnt long, n_late long"
)
CLASS_REPORT_SCHEMA = "landed_on date, n_items long, n_malformed long, n_labels long, top_label string, top_cnt long"

# Number of batches between compactions, which rewrite the stored totals as one row per key.
COMPACT_EVERY = 16


class MonotonicCountStore:
    """A ``counts`` table of non-decreasing metrics, where the maximum per key is the current value.

    Each batch appends only the keys it changed, so its cost is independent of the other keys. The
    table is periodically compacted into a new version. Files are sorted by key, so a filter on the
    first key column skips most row groups.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.output = VersionedFolder(spark, folder)

    def read(self) -> DataFrame:
        """Return the current totals, one row per key. Empty before the first batch."""
        return self._largest(self._stored(self.spark))

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from a streaming aggregation in update mode."""
        if batch_id % COMPACT_EVERY:
            table_path = f"{self.output.current()}/counts"
            updates.sortWithinPartitions(*self.keys).write.mode("append").parquet(
                table_path
            )
            return
        compacted = self._largest(
            updates.unionByName(self._stored(updates.sparkSession))
        )
        with self.output.new_version() as version:
            compacted.sortWithinPartitions(*self.keys).write.parquet(
                f"{version}/counts"
            )

    def _stored(self, spark: SparkSession) -> DataFrame:
        if version := self.output.current():
            return spark.read.schema(self.schema).parquet(f"{version}/counts")
        return spark.createDataFrame([], self.schema).limit(0)

    def _largest(self, df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*max_exprs)


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain each word's running count and latest ``written_at`` over a stream of documents.

    Each batch appends only the words it changed to the ``counts`` table, so its cost does not grow
    with the vocabulary size. Use ``read_word_counts`` to read the table.
    """
    output_dir = output_dir or create_output_dir(spark, "word-stream")
    store = MonotonicCountStore(spark, output_dir, WORD_COUNTS_SCHEMA, ["word"])
    counts = (
        spark.readStream.schema("written_at timestamp_ntz, line string")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{doc_lines.parquet}}")
        .select("written_at", F.explode(words("line")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("cnt"), F.max("written_at").alias("last_written_at"))
    )
    (
        counts.writeStream.outputMode("update")
        .foreachBatch(store.update)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read()


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of ``stream_word_counts`` without running the stream."""
    return MonotonicCountStore(spark, output_dir, WORD_COUNTS_SCHEMA, ["word"]).read()


def stream_class_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Parse a stream of ``<id> <class>`` lines and incrementally update the daily ``report``.

    Each batch writes its changed counts to ``labels`` and recomputes the report only for the
    affected date range. A second query appends malformed lines to ``quarantine``; the file sink
    commits each batch exactly once.
    """
    output_dir = output_dir or create_output_dir(spark, "class-stream")
    output = VersionedFolder(spark, output_dir)
    keys = ["landed_on", "label"]
    store = MonotonicCountStore(
        spark, f"{output_dir}/labels", LABEL_COUNTS_SCHEMA, keys
    )
    parsed = parse_class_lines(
        spark.readStream.schema(
            "line_id long, file_name string, landed_on date, line string"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{class_lines.parquet}}")
    )

    def update_report(updates: DataFrame, batch_id: int) -> None:
        updates.persist()
        try:
            store.update(updates, batch_id)
            min_date, max_date = updates.agg(
                F.min("landed_on"), F.max("landed_on")
            ).first()
        finally:
            updates.unpersist()
        if min_date is None:
            return

        in_date_range = F.col("landed_on").between(min_date, max_date)
        n_items = F.when(F.col("label").isNotNull(), F.col("cnt")).otherwise(0)
        report = (
            store.read()
            .filter(in_date_range)
            .groupBy("landed_on")
            .agg(
                F.sum(n_items).alias("n_items"),
                F.sum(F.col("cnt") - n_items).alias("n_malformed"),
                F.count("label").alias("n_labels"),
                most_frequent("label", "cnt").alias("top_label"),
                F.max(n_items).alias("top_cnt"),
            )
        )
        if prev_version := output.current():
            existing = spark.read.schema(CLASS_REPORT_SCHEMA).parquet(
                f"{prev_version}/report"
            )
            report = report.unionByName(existing.filter(~in_date_range))
        with output.new_version() as version:
            report.write.parquet(f"{version}/report")

    quarantine_query = (
        parsed.filter(F.col("status") != "ok")
        .select("line_id", "file_name", "landed_on", "line", "status")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/checkpoint/quarantine")
        .trigger(availableNow=True)
        .start(f"{output_dir}/quarantine")
    )
    try:
        (
            parsed.groupBy(*keys)
            .agg(F.count("*").alias("cnt"))
            .writeStream.outputMode("update")
            .foreachBatch(update_report)
            .option("checkpointLocation", f"{output_dir}/checkpoint/report")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        quarantine_query.awaitTermination()
    finally:
        quarantine_query.stop()

    if version := output.current():
        return spark.read.schema(CLASS_REPORT_SCHEMA).parquet(f"{version}/report")
    return spark.createDataFrame([], CLASS_REPORT_SCHEMA)


def stream_hourly_service_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 1000,
    late_minutes: int = 10,
) -> DataFrame:
    """Count total and late-arriving pickups by service and ``picked_at`` hour.

    Each batch writes only the hours it changed; use ``read_service_counts`` to read the table.
    Duplicates can arrive at any time, so the deduplication state retains every pickup id. If the
    source guarantees a maximum delay, ``dropDuplicatesWithinWatermark`` would bound the state.
    """
    output_dir = output_dir or create_output_dir(spark, "service-stream")
    store = MonotonicCountStore(
        spark, output_dir, SERVICE_COUNTS_SCHEMA, ["hour_start", "service"]
    )
    picked_at = F.col("picked_at")
    # Avoid date_trunc: it converts through the session time zone, where DST can skip an hour.
    hour_start = F.to_date(picked_at).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(picked_at)
    )
    is_late = F.col("received_at") > picked_at + F.make_dt_interval(
        mins=F.lit(late_minutes)
    )
    pickups = (
        spark.readStream.schema(
            "pickup_id long, service string, picked_at timestamp_ntz, received_at timestamp_ntz"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{pickups.parquet}}")
        .filter(picked_at.isNotNull())
        .select(
            "pickup_id",
            hour_start.alias("hour_start"),
            "service",
            is_late.alias("is_late"),
        )
    )

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first to avoid
    # skew. Otherwise, every copy of a heavily duplicated pickup would be shuffled to one task.
    counts = (
        pickups.mapInArrow(deduplicate_within_batches, pickups.schema)
        .dropDuplicates(["pickup_id"])
        .groupBy("hour_start", "service")
        .agg(F.count("*").alias("cnt"), F.count_if("is_late").alias("n_late"))
    )
    (
        counts.writeStream.outputMode("update")
        .foreachBatch(store.update)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return store.read()


def read_service_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of ``stream_hourly_service_counts`` without running the stream."""
    return MonotonicCountStore(
        spark, output_dir, SERVICE_COUNTS_SCHEMA, ["hour_start", "service"]
    ).read()
