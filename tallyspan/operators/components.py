"""Connected components for graphs of any size, including long chains and high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspan.operators.blocks import block_rows, chunks
from tallyspan.sources.folders import checkpoint_and_count

N_SALTS = 32

# An edge is much smaller than a point, so a task holds this many times the block size in edges.
EDGES_PER_POINT = 16


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets containing ``left[i]`` and ``right[i]`` in place (vectorized union-find).

    ``roots`` maps each item to the smallest member of its set, both before and after the call. A
    task that merges its edges this way emits at most one edge per item, regardless of input size.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Map BIGINT edges ``(a, b)`` to ``(node, root)``, where root is the component's smallest node.

    Roots get no row of their own. Self-loops and edges with a null endpoint are ignored. Each task
    first contracts its edges into stars. If few edges remain (up to about a million by default), a
    single task does the final merge.
    """
    max_edges = EDGES_PER_POINT * block_rows(links.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_edges):
            nodes, endpoints = np.unique([chunk["a"], chunk["b"]], return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *endpoints.reshape(2, -1))
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})

    links = links.filter(F.col("a") != F.col("b")).select("a", "b")
    stars, n_edges = checkpoint_and_count(
        links.mapInArrow(contract_partition, "a long, b long")
    )
    if n_edges > max_edges:
        return components_by_stars(stars)
    merged = stars.coalesce(1).mapInArrow(contract_partition, "a long, b long")
    return merged.toDF("node", "root").checkpoint()


def components_by_stars(links: DataFrame) -> DataFrame:
    """Compute ``connected_components`` using only joins, for nodes of any orderable type.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star. The edge count never increases, and a chain of n nodes converges in about log n steps.
    """
    edges, _ = checkpoint_and_count(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while True:
        # Check for convergence: in a star, a node with a smaller neighbor has degree 1.
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "node", "neighbor"
        )
        degrees = symmetric_edges.groupBy("node").agg(
            F.count("*").alias("n"), F.min("neighbor")
        )
        if degrees.filter(
            (F.col("n") > 1) & (F.col("min(neighbor)") < F.col("node"))
        ).isEmpty():
            return edges

        # Large-star: connect a node's larger neighbors to the minimum of it and its neighbors.
        large_star = (
            _with_min_neighbor(symmetric_edges)
            .filter(F.col("neighbor") > F.col("node"))
            .select(
                F.col("neighbor").alias("node"),
                F.least("node", "lowest").alias("neighbor"),
            )
            .distinct()
        )
        # Small-star: connect a node and its smaller neighbors to the minimum among them.
        is_min_neighbor = F.col("neighbor") == F.col("lowest")
        child = F.when(is_min_neighbor, F.col("node")).otherwise(F.col("neighbor"))
        small_star = (
            _with_min_neighbor(large_star).select(child, "lowest").toDF("node", "root")
        )
        edges, _ = checkpoint_and_count(small_star.distinct())


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbor as ``lowest``, salting to avoid high-degree node skew."""
    n_salts = max(
        N_SALTS, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8
    )
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("neighbor"), F.lit(n_salts)))
    min_neighbors = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbor").alias("lowest"))
        .withColumn("lowest", F.min("lowest").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbors, ["node", "salt"])
