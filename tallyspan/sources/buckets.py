"""Hash-partitioned tables in which each run rewrites only the changed partitions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspan.sources.folders import VersionedFolder

DEFAULT_BUCKETS = 32


class HashBuckets:
    """Hash partitioning by key for the tables in a ``VersionedFolder``.

    Each version contains only the ``bucket=<n>`` partitions changed by its run. Its ``buckets``
    table is a manifest that maps each bucket to the version holding its current rows. The bucket
    count is fixed by the first run; choose it so that each bucket is at most a few gigabytes.
    """

    def __init__(self, output: VersionedFolder, key: Sequence[str], n_buckets: int):
        if n_buckets < 1:
            raise ValueError(f"n_buckets must be at least 1, got {n_buckets}")
        self.output, self.key = output, key
        self.homes: list[str | None] = [None] * n_buckets
        if current_dir := output.current():
            manifest = output.spark.read.parquet(f"{current_dir}/buckets").orderBy(
                "bucket"
            )
            self.homes = [row.version for row in manifest.collect()]

    @property
    def number(self) -> Column:
        """Column expression for a row's bucket ID."""
        return (
            F.pmod(F.xxhash64(*self.key), F.lit(len(self.homes)))
            .cast("int")
            .alias("bucket")
        )

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the rows of ``df`` hash to."""
        return {row.bucket for row in df.select(self.number).distinct().collect()}

    def read(
        self, name: str, template: DataFrame, bucket_ids: set[int] | None = None
    ) -> DataFrame:
        """Read a table's current rows from some or all buckets, with the schema of ``template``."""
        paths = [
            f"{self.output.root}/{version}/{name}/bucket={bucket}"
            for bucket, version in enumerate(self.homes)
            if version and (bucket_ids is None or bucket in bucket_ids)
        ]
        return self.output.spark.read.schema(template.schema).parquet(*paths)

    def write(self, df: DataFrame, name: str, version: str) -> None:
        """Write ``df``, which must hold complete buckets. Spark splits large ones across tasks."""
        if "bucket" not in df.columns:
            df = df.select("*", self.number)
        df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            f"{version}/{name}"
        )

    def move_to(self, version: str, bucket_ids: set[int]) -> None:
        """Map these buckets to ``version`` in the manifest. Each must have rows in every table."""
        for bucket in bucket_ids:
            self.homes[bucket] = version.rpartition("/")[2]
        bucket_versions = pa.array(self.homes, pa.string())
        manifest = pa.table(
            {"bucket": range(len(bucket_versions)), "version": bucket_versions}
        )
        self.output.spark.createDataFrame(manifest).coalesce(1).write.parquet(
            f"{version}/buckets"
        )
