"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_RANGE_BITS = 12


def with_offset(
    df: DataFrame,
    output_col: str,
    amount: Column,
    sort_key: str,
    by: Sequence[str] = (),
    tiers: Sequence[str] = (),
    ties: Sequence[str] = (),
    key_bits: int = 64,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``by`` group.

    Rows are ordered by ``tiers``, then ``sort_key``, then ``ties``. ``sort_key`` is an integer
    uniformly distributed over ``key_bits`` bits, such as a hash. A plain window would sort an
    entire group in one task, so the key's leading bits are used to split each group into at least
    4,096 ranges, with several per shuffle partition. A row's offset is the start of its range plus
    its offset within that range. ``df`` is scanned twice, so it should be cheap to read.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(MIN_RANGE_BITS, (4 * n_partitions).bit_length())
    leading_bits = F.shiftright(sort_key, max(key_bits - range_bits, 0)).alias(
        "leading_bits"
    )
    bucketed_rows = df.withColumn("key_range", F.struct(*by, *tiers, leading_bits))

    group_window = Window.partitionBy(*[F.col("key_range")[column] for column in by])
    range_end = F.sum("range_total").over(group_window.orderBy("key_range"))
    range_starts = (
        bucketed_rows.groupBy("key_range")
        .agg(F.sum(amount).alias("range_total"))
        .select("key_range", (range_end - F.col("range_total")).alias("range_start"))
    )

    cumulative_window = (
        Window.partitionBy("key_range")
        .orderBy(sort_key, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("range_start") + F.sum(amount).over(cumulative_window) - amount
    return bucketed_rows.join(range_starts, "key_range").select(
        *df.columns, offset.alias(output_col)
    )
