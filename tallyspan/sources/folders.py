"""Checkpoint directories and versioned output directories for atomic table replacement."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMMIT_MARKER = "_COMMITTED"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``, ready for ``checkpoint()``.

    Checkpoints have to outlive executors, so only a local session may leave the setting out. It
    then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyspan-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the state of an iterative job and return it with its row count.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Counting the cached
    rows first replaces the estimate with the actual size and keeps planning time constant.
    """
    require_checkpoint_dir(df.sparkSession)
    try:
        n_rows = df.persist().count()
        return df.select("*").checkpoint(), n_rows
    finally:
        df.unpersist()


def create_output_dir(spark: SparkSession, name: str) -> str:
    """Return a unique shared path for a job with no ``output_dir``, and log it for later reuse."""
    output_dir = f"{require_checkpoint_dir(spark)}/{name}-{uuid4()}"
    log.warning(
        "Writing to %s; pass it as output_dir to continue from there", output_dir
    )
    return output_dir


class VersionedFolder:
    """An output directory whose tables are replaced in a single atomic commit.

    Overwriting Parquet in place deletes the old table before the new one exists, and is not
    possible for a table that the job also reads. Instead, each run writes a new version
    (``v00000001``, ``v00000002``, ...) and adds a commit marker once all writes succeed. Readers
    use the latest committed version, so partial output is never read. Assumes a single writer.

    An instance that writes many versions, as in a streaming job, retains its latest two and deletes
    its older ones. Versions from other runs are left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written_here: list[str] = []

    def current(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        for version_no in sorted(self._numbers(), reverse=True):
            version_dir = f"{self.root}/v{version_no:08d}"
            if self._files.exists(self._path(f"{version_dir}/{COMMIT_MARKER}")):
                return version_dir
        return None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield an empty version directory and commit it if the block exits without an error."""
        version_dir = f"{self.root}/v{max(self._numbers(), default=0) + 1:08d}"
        self._files.mkdirs(self._path(version_dir))
        yield version_dir
        self._files.create(self._path(f"{version_dir}/{COMMIT_MARKER}"), False).close()
        self._written_here.append(version_dir)
        if len(self._written_here) > 2:
            self._files.delete(self._path(self._written_here.pop(0)), True)

    def _numbers(self) -> list[int]:
        root = self._path(self.root)
        if not self._files.exists(root):
            return []
        names = [entry.getPath().getName() for entry in self._files.listStatus(root)]
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{8}", name)]
