"""Test product quantization against Lloyd's algorithm on integers. All vectors are synthetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyspan.llm import vector_codes
from tests.llm.corpus import read_rows, with_conflicting_columns

EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def compute_expected_codes(rows: list[dict], dimension: int) -> Counter:
    def is_valid(vec) -> bool:
        return len(vec or []) == dimension and all(
            x is not None and math.isfinite(x) for x in vec
        )

    rows = [row for row in rows if is_valid(row["embedding"])]
    if not rows:
        return Counter()
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["embedding"]))
    fixed_point = np.array(
        [[math.floor(4096 * x) for x in row["embedding"]] for row in rows]
    )
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.split(fixed_point, 8, axis=1):
        centroids = subvectors[:16].copy()
        for _ in range(6):
            assignments = (
                np.square(subvectors[:, None] - centroids).sum(axis=2).argmin(axis=1)
            )
            for i in set(assignments):
                centroids[i] = (
                    subvectors[assignments == i].sum(axis=0) // (assignments == i).sum()
                )
        sq_dist = np.square(subvectors[:, None] - centroids).sum(axis=2)
        codes.append(sq_dist.argmin(axis=1))
        errors = errors + sq_dist.min(axis=1)
        codebook_values += centroids.ravel().tolist()

    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    return Counter(
        (
            row["vec_id"],
            bytes(code.tolist()).hex(),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(rows, np.transpose(codes), errors)
    )


def make_edge_case_vectors() -> list[tuple]:
    """Cover ties from coarse values, skew (a third identical), duplicate ids and invalid vectors."""
    coarse = np.random.default_rng(1).integers(-3, 3, (200, 16)) / 4096
    rows = [(i - 50, vec.tolist(), i % 3 or None) for i, vec in enumerate(coarse)]
    rows += [(i, [-1e-9] * 16, 1) for i in range(-60, 40)] + [
        (None, [0.5] * 16, None)
    ] * 2
    invalid = [
        None,
        [],
        [1.0] * 8,
        [None] * 16,
        [math.nan] * 16,
        [0.0] * 15 + [-math.inf],
    ]
    return rows + [(-100, vec, 2) for vec in invalid]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_vectors(),
        make_edge_case_vectors()[:3],
        make_edge_case_vectors()[-6:-4],
        [],
    ],
    ids=["awkward", "three", "broken", "empty"],
)
def test_codes_match_reference_on_edge_cases(spark, tmp_path, rows):
    records = [dict(zip(EMBEDDINGS.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, EMBEDDINGS), tmp_path / "embeddings.parquet"
    )
    actual = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == compute_expected_codes(
        read_rows(tmp_path, "embeddings"), 16
    )


def test_codes_match_reference_on_sample_data(spark, sample_dir):
    actual = vector_codes.compressed_embeddings(spark, sample_dir).collect()
    expected = compute_expected_codes(read_rows(sample_dir, "embeddings"), 64)
    assert Counter(map(tuple, actual)) == expected


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 8), st.sampled_from([2, 50, 5000]))
def test_cache_never_prunes_nearest_centroid(seed, dimension, spread):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-spread, spread, (16, dimension))
    cache = vector_codes.CellCache(centroids)
    for subvectors in rng.integers(-2 * spread, 2 * spread, (3, 200, dimension)):
        sq_dist = np.square(subvectors[:, None] - centroids).sum(axis=2)
        codes, errors = cache.nearest(subvectors)
        assert (codes == sq_dist.argmin(axis=1)).all() and (
            errors == sq_dist.min(axis=1)
        ).all()


def test_cache_prunes_candidates_reuses_cells_and_respects_size_limit(monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (16, 4))
    subvectors = centroids[rng.integers(0, 16, 5000)] + rng.integers(-60, 60, (5000, 4))
    cache = vector_codes.CellCache(centroids)
    assert cache.candidates(subvectors).mean() < 0.5
    n_cells = len(cache.keys)
    cache.nearest(subvectors)
    assert len(cache.keys) == n_cells < 200

    monkeypatch.setattr(vector_codes, "CACHED_FLAGS", 16)
    cache.nearest(subvectors[:1])
    assert len(cache.keys) == 1


def test_round_trip_matches_reported_error_and_preserves_extra_columns(spark):
    vectors = np.random.default_rng(3).integers(-999, 999, (120, 10)) / 4096
    df = spark.createDataFrame(enumerate(vectors.tolist()), ["vec_id", "embedding"])
    df = with_conflicting_columns(df.repartition(5).withColumn("error", df.vec_id))
    codebooks = vector_codes.train_codebooks(df, n_parts=4, n_entries=40)
    encoded_df = vector_codes.encode_vectors(df, codebooks)
    for row in vector_codes.decode_vectors(encoded_df, codebooks).collect():
        assert len(row.code) == 4 and row["a.b"] == row["part"] == "mine"
        assert (
            np.square((vectors[row.vec_id] - row.embedding) * 4096).sum() == row.error
        )


def test_rejects_components_that_would_overflow(spark):
    df = spark.createDataFrame(
        [(1, [1e30] * 8)], "vec_id long, embedding array<double>"
    )
    with pytest.raises(ValueError, match="too large"):
        vector_codes.train_codebooks(df)


@pytest.mark.parametrize("n_vectors", [0, 40])
def test_codebooks_round_trip_through_parquet(spark, tmp_path, n_vectors):
    rows = list(
        enumerate(np.random.default_rng(3).normal(size=(n_vectors, 7)).tolist())
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    trained = vector_codes.train_codebooks(
        df, n_parts=3, n_entries=5, n_rounds=1, scale=100
    )
    trained.to_table(spark).write.parquet(str(tmp_path / "codebooks"))
    saved_df = spark.read.parquet(str(tmp_path / "codebooks"))

    loaded = vector_codes.Codebooks.from_table(saved_df.orderBy("components"))
    codes = [
        vector_codes.encode_vectors(df, codebooks).collect()
        for codebooks in (trained, loaded)
    ]
    assert loaded.digest() == trained.digest()
    assert codes[0] == codes[1] and len(codes[0]) == n_vectors
    for corrupt_df in (
        [saved_df.union(saved_df), saved_df.filter("part < 2")] if n_vectors else []
    ):
        with pytest.raises(ValueError, match="every entry"):
            vector_codes.Codebooks.from_table(corrupt_df)


@pytest.mark.parametrize("codes", [[b"\0", b"\0\1\1"], [b"\0\2"]])
def test_rejects_codes_incompatible_with_codebooks(spark, codes):
    codebooks = vector_codes.Codebooks(np.arange(4).reshape(2, 2, 1), 2, 1)
    df = spark.createDataFrame([(code,) for code in codes], "code binary").coalesce(1)
    with pytest.raises(PythonException, match="does not belong"):
        vector_codes.decode_vectors(df, codebooks).collect()
