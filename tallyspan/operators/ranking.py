"""Compute global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.sources.folders import require_checkpoint_dir


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``pos``, and the ``running_total`` and ``grand_total`` of ``value_col``.

    ``order_by`` must have no ties. Rows are range-partitioned, numbered within each partition, and
    offset by the sizes of the preceding partitions. The partition bounds come from a sample, so the
    partitions are checkpointed before the offsets are computed.
    """
    require_checkpoint_dir(df.sparkSession)
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = partitioned.checkpoint()

    # One row per shuffle partition, regardless of table size.
    partition_stats = partitioned.groupBy("range_no").agg(
        F.count("*").alias("n"), F.sum(value_col).alias("total")
    )
    offset_window = Window.orderBy("range_no")
    offsets = partition_stats.select(
        "range_no",
        (F.sum("n").over(offset_window) - F.col("n")).alias("rows_before"),
        (F.sum("total").over(offset_window) - F.col("total")).alias("total_before"),
        F.sum("total").over(Window.partitionBy()).alias("grand_total"),
    )

    partition_window = Window.partitionBy("range_no").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(F.broadcast(offsets), "range_no").select(
        *df.columns,
        (F.row_number().over(partition_window) + F.col("rows_before")).alias("pos"),
        (F.sum(value_col).over(running_window) + F.col("total_before")).alias(
            "running_total"
        ),
        "grand_total",
    )
