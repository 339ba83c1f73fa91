"""Tests that wide label summary rows are processed in small batches. All points are synthetic."""

import numpy as np
import pyarrow as pa

from tallyspan.operators.blocks import summarize_sets
from tallyspan.plans import estimates


def test_summarize_sets_respects_batch_size_limit(spark):
    def summarize_batch(batch):
        max_batch_size = max(len(batch), *batch["most"].to_pylist())
        return pa.table(
            {"id": [sum(batch["id"].to_pylist())], "most": [max_batch_size]}
        )

    df = spark.range(100, numPartitions=1).selectExpr("id", "0L AS most")
    # A batch holds at most ten new rows plus one summary row from the previous batches.
    assert summarize_sets(df, summarize_batch, most_rows=10).collect() == [(4950, 11)]


def test_moments_do_not_depend_on_batch_size(spark, monkeypatch):
    vectors = np.random.default_rng(0).integers(0, 9, (200, 3)).astype(float).tolist()
    rows = [("ab"[i % 2], i, vec) for i, vec in enumerate(vectors)]
    points_df = spark.createDataFrame(rows, "label string, id long, vec array<double>")
    expected = sorted(estimates._summarize_labels(points_df, 4).collect(), key=str)
    monkeypatch.setattr(estimates, "CELLS_PER_BATCH", 3)
    assert (
        sorted(estimates._summarize_labels(points_df, 4).collect(), key=str) == expected
    )
