"""Compress embeddings to one byte per subvector using product quantization.

Each subvector is replaced by the index of its nearest centroid in that subspace's codebook
(Jégou, Douze and Schmid, 2011). The codebooks are trained on all vectors with Lloyd's algorithm.
All arithmetic is on integers, so the result does not depend on row order or partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspan.functions.arrays import to_vector_column
from tallyspan.functions.columns import all_finite, is_valid_vector
from tallyspan.sources.folders import require_checkpoint_dir

QUANTIZATION_SCALE = 4096
N_LABEL_SALTS = 256

# A subspace's cache is cleared when it exceeds this many flags (one per cell and centroid).
CACHED_FLAGS = 2**20


class Codebooks(NamedTuple):
    """Per-subspace codebooks. ``entries[part, entry]`` is a centroid in units of ``1 / scale``."""

    entries: np.ndarray
    dimension: int
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all components in order, serialized as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per subspace and centroid, for storing alongside the encoded vectors."""
        rows = [
            (
                part,
                entry,
                self.entries[part, entry].tolist(),
                self.dimension,
                self.scale,
            )
            for part, entry in np.ndindex(self.entries.shape[:2])
        ]
        schema = (
            "part int, entry int, components array<long>, dimension int, scale long"
        )
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Codebooks":
        """Load codebooks from ``to_table`` rows in any order. Empty input gives empty codebooks.

        Missing or duplicate entries raise ``ValueError``, since codes would decode incorrectly.
        """
        rows = df.orderBy("part", "entry").collect()
        if not rows:
            return cls(np.empty((1, 0, 0), np.int64), 0, QUANTIZATION_SCALE)
        shape = rows[-1].part + 1, rows[-1].entry + 1
        is_complete = [(row.part, row.entry) for row in rows] == list(np.ndindex(shape))
        if not is_complete or shape[0] * len(rows[0].components) < rows[0].dimension:
            raise ValueError(
                "the table must hold every entry of every part exactly once"
            )
        centroids = np.array([row.components for row in rows], np.int64).reshape(
            *shape, -1
        )
        return cls(centroids, rows[0].dimension, rows[0].scale)


class CellCache:
    """Nearest-centroid search for one codebook, caching the candidate centroids per grid cell.

    A centroid is pruned for a cell if its minimum distance to the cell's bounding box exceeds
    another centroid's maximum distance. Exact distances are computed only for the remaining ones.
    """

    def __init__(self, centroids: np.ndarray):
        self.entries = centroids
        # Cells wider than the spread of the centroids prune very few. Narrower cells get fewer
        # cache hits, and high-dimensional subvectors get hits only if the data is clustered.
        self.cell_bits = max(int(centroids.std(axis=0).mean()).bit_length() - 1, 0)
        self._forget()

    def nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid (lowest index on ties) and squared distance."""
        sq_dist = np.full((len(self.entries), len(subvectors)), np.iinfo(np.int64).max)
        for centroid_idx, is_candidate in enumerate(self.candidates(subvectors).T):
            row_idx = np.flatnonzero(is_candidate)
            diffs = subvectors.take(row_idx, axis=0) - self.entries[centroid_idx]
            sq_dist[centroid_idx, row_idx] = np.einsum("ij,ij->i", diffs, diffs)
        return sq_dist.argmin(axis=0), sq_dist.min(axis=0)

    def candidates(self, subvectors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidate centroids for each subvector's cell."""
        if self.flags.size > CACHED_FLAGS:
            self._forget()
        cells = np.ascontiguousarray(subvectors >> self.cell_bits, np.int32)
        keys = pa.Array.from_buffers(
            self.keys.type, len(cells), [None, pa.py_buffer(cells)]
        )
        # Dictionary encoding assigns ids in order of appearance, so cached cells keep their ids.
        encoded = pa.concat_arrays([self.keys, keys]).dictionary_encode()
        n_cached = len(self.keys)
        cell_ids = encoded.indices.to_numpy()[n_cached:]
        unique_ids, first_idx = np.unique(cell_ids, return_index=True)
        new_cells = cells[first_idx[unique_ids >= n_cached]].astype(np.int64)
        self.keys = encoded.dictionary
        self.flags = np.vstack(
            [self.flags, self._undominated(new_cells << self.cell_bits)]
        )
        return self.flags[cell_ids]

    def _undominated(self, corners: np.ndarray) -> np.ndarray:
        min_sq_dist, max_sq_dist = np.zeros(
            (2, len(corners), len(self.entries)), np.int64
        )
        for lows, components in zip(corners.T, self.entries.T):
            # Cells share few distinct intervals per axis, so compute distances once per interval.
            low, interval = np.unique(lows, return_inverse=True)
            below = low[:, None] - components
            above = -below - (2**self.cell_bits - 1)
            min_sq_dist += np.square(np.maximum(np.maximum(below, above), 0)).take(
                interval, axis=0
            )
            max_sq_dist += np.square(np.minimum(below, above)).take(interval, axis=0)
        return min_sq_dist <= max_sq_dist.min(axis=1, keepdims=True)

    def _forget(self) -> None:
        self.keys = pa.array([], pa.binary(4 * self.entries.shape[1]))
        self.flags = np.empty((0, len(self.entries)), bool)


def quantize_subvectors(vectors: pa.Array, n_parts: int, scale: int) -> np.ndarray:
    """Scale, floor and zero-pad vectors, then split into subvectors indexed by ``[part, row]``."""
    scaled = np.floor(
        vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1) * scale
    )
    if np.abs(scaled).max() > 2**29 / math.sqrt(scaled.shape[1] + n_parts):
        raise ValueError(
            f"components are too large for 64-bit errors at the scale {scale}"
        )
    scaled = np.pad(scaled.astype(np.int64), [(0, 0), (0, -scaled.shape[1] % n_parts)])
    return np.ascontiguousarray(
        scaled.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)
    )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = QUANTIZATION_SCALE,
) -> Codebooks:
    """Train one codebook per subspace on all ``vectors`` (``vec_id, embedding``).

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties
    broken by embedding. Each iteration moves a centroid to the floored mean of its subvectors, or
    leaves it unchanged if its cluster is empty. An iteration scans the input once and shuffles only
    one set of partial sums per task.

    Vectors that are null, empty, non-finite or not of the most common length are ignored. Duplicate
    rows are each counted. The codebooks are shorter if there are fewer than ``n_entries`` vectors,
    and empty if there are none. Raises ``ValueError`` if components are large enough to overflow
    the squared error.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or n_rounds < 0 or scale < 1:
        raise ValueError(
            "need n_parts >= 1, 1 <= n_entries <= 256, n_rounds >= 0 and scale >= 1"
        )
    by_length = vectors.filter(all_finite("embedding")).groupBy(
        F.size("embedding").alias("size")
    )
    most_common = by_length.count().orderBy(F.desc("count"), "size").first()
    if most_common is None:
        return Codebooks(np.empty((n_parts, 0, 0), np.int64), 0, scale)
    valid_df = vectors.filter(is_valid_vector("embedding", most_common["size"]))
    seeds = valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(
        "embedding"
    )
    seeds = seeds.limit(n_entries).toArrow()["embedding"].combine_chunks()
    centroids = quantize_subvectors(seeds, n_parts, scale)
    for _ in range(n_rounds):
        centroids = _update_centroids(valid_df.select("embedding"), centroids, scale)
    return Codebooks(centroids, most_common["size"], scale)


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: int
) -> np.ndarray:
    # Each centroid's accumulator holds the component sums followed by the count.
    shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(codebook) for codebook in centroids]
        sums = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            all_subvectors = quantize_subvectors(
                batch["embedding"], len(centroids), scale
            )
            for cache, subvectors, subspace_sums in zip(caches, all_subvectors, sums):
                with_count = np.pad(subvectors, [(0, 0), (0, 1)], constant_values=1)
                np.add.at(subspace_sums, cache.nearest(subvectors)[0], with_count)
        yield pa.record_batch({"slot": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        vectors.mapInArrow(sum_partition, "slot long, total long")
        .groupBy("slot")
        .sum("total")
    )
    sums = totals.toArrow().sort_by("slot")[1].to_numpy().reshape(shape)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), centroids)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per ``embedding`` subvector) and squared ``error`` without a shuffle.

    Ties go to the lowest centroid index. Rows whose vector is null, non-finite or does not match
    the codebook dimension are dropped; every other row produces one output row. Existing ``code``
    and ``error`` columns are replaced. Empty input returns an empty DataFrame.
    """
    centroids, dimension, scale = codebooks

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caches = None
        for embeddings in batches:
            caches = caches or [CellCache(codebook) for codebook in centroids]
            all_subvectors = quantize_subvectors(embeddings, len(centroids), scale)
            nearest_idx, sq_dist = zip(*map(CellCache.nearest, caches, all_subvectors))
            buffers = [
                None,
                pa.py_buffer(np.column_stack(nearest_idx).astype(np.uint8)),
            ]
            codes = pa.Array.from_buffers(
                pa.binary(len(centroids)), len(embeddings), buffers
            )
            columns = [codes.cast(pa.binary()), pa.array(sum(sq_dist))]
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    valid_df = vectors.drop("code", "error").filter(
        is_valid_vector("embedding", dimension)
    )
    return valid_df.select("*", F.inline(F.array(encode("embedding"))))


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``embedding`` with the vector reconstructed from ``code``.

    Rows with a null code are dropped. A code with the wrong length or an out-of-range centroid
    index belongs to different codebooks and fails the job. Every other row produces one output row.
    Empty input returns an empty DataFrame.
    """
    centroids, dimension, scale = codebooks

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_idx = np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        lengths = pc.binary_length(codes).to_numpy()
        if (lengths != len(centroids)).any() or (
            centroid_idx >= centroids.shape[1]
        ).any():
            raise ValueError("a code does not belong to these codebooks")
        centroid_idx = centroid_idx.reshape(len(codes), -1)
        scaled = centroids[np.arange(len(centroids)), centroid_idx].reshape(
            len(codes), -1
        )
        return to_vector_column(scaled[:, :dimension] / scale)

    return encoded_df.filter(F.col("code").isNotNull()).withColumn(
        "embedding", decode("code")
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and error, its label's total error, and the codebook digest.

    Null labels are treated as a single label.
    """
    require_checkpoint_dir(spark)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = train_codebooks(vectors)
    # Labels may be heavily skewed, so salt the join key and replicate each label's total per salt.
    salt = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(N_LABEL_SALTS)
    )
    encoded_df = (
        encode_vectors(vectors, codebooks)
        .select(
            "vec_id",
            "code",
            "error",
            F.struct("label").alias("key"),
            salt.alias("salt"),
        )
        .checkpoint()
    )
    label_errors = (
        encoded_df.groupBy("key", "salt")
        .agg(F.sum("error").alias("part"))
        .select(
            "key",
            "salt",
            F.sum("part").over(Window.partitionBy("key")).alias("label_error"),
        )
    )
    return encoded_df.join(label_errors, ["key", "salt"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )
