"""Group near-duplicate embeddings with hierarchical navigable small-world (HNSW) graphs.

Distinct vectors are hash-partitioned into shards, each with its own graph (Malkov and Yashunin,
2018). Every vector then queries every graph for links: pairs that meet the cosine similarity
threshold. Both directions between two shards are searched in one task, so a link is counted once
and is found if either endpoint finds the other. A task loads a band of as many shards as fit in
memory and streams the shards of another band, so a vector is shuffled once per band rather than
once per shard.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.batches import rebatch_by_key
from tallyspan.operators.components import components_by_stars, union_sets
from tallyspan.sources.folders import require_checkpoint_dir

N_SALTS = 256
MIN_COSINE = 0.95
EDGES_PER_INSERT = 16
MAX_EDGES = 32
BUILD_BEAM_WIDTH = 48
SEARCH_BEAM_WIDTHS = (16, 32, 64, 128, 256, 512)
FULL_SCAN = 0
BATCH_SIZE = 512
MAX_SCAN_PAIRS = 1 << 21
RECALL_SAMPLE_SIZE = 256
MAX_BAND_BYTES = 256 << 20

# Memory per loaded vector: each component as float64 and float32, plus the node's edges and id.
BYTES_PER_COMPONENT, BYTES_PER_NODE = 12, 200


class HNSWGraph:
    """An HNSW graph over unit vectors, with batched insertion and search.

    The vectors arrive in random order, so layer n + 1 is simply the first sixteenth of layer n.
    Each layer is a matrix with one adjacency list per node, padded with -1.
    """

    def __init__(
        self, vectors: pa.ChunkedArray, layers: list[np.ndarray] | None = None
    ):
        matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
        # Rescale first to avoid overflow and underflow when computing the norm.
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        self.exact = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        self.units = self.exact.astype(np.float32)
        self.layers = layers
        if layers is None:
            sizes = [len(matrix)]
            while sizes[-1] > MAX_EDGES:
                sizes.append(sizes[-1] // EDGES_PER_INSERT)
            self.layers = [np.full((size, MAX_EDGES), -1, np.int32) for size in sizes]
            start = 1
            while start < len(matrix):
                end = min(start + min(start, BATCH_SIZE), len(matrix))
                self._insert(np.arange(start, end))
                start = end

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.matmul(self.units[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, dot_products, -np.inf)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Return each query's top ``beam_width`` nodes from a best-first search, nearest first."""
        results = np.full((len(queries), beam_width), -1, np.int32)
        results[:, : entry_points.shape[1]] = entry_points[:, :beam_width]
        rows = np.arange(len(queries))
        # The padding value -1 indexes the extra column.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows[:, None], results] = True

        nodes = results.copy()
        scores = self._similarities(queries, results)
        is_open = results >= 0
        while len(rows):
            row_idx = np.arange(len(rows))
            best_open = is_open.argmax(axis=1)
            is_open[row_idx, best_open] = False
            neighbours = layer[nodes[row_idx, best_open]]
            neighbours[visited[rows[:, None], neighbours]] = -1
            visited[rows[:, None], neighbours] = True

            scores = np.hstack([scores, self._similarities(queries[rows], neighbours)])
            top_idx = row_idx[:, None], np.argsort(-scores, axis=1)[:, :beam_width]
            scores = scores[top_idx]
            nodes = np.hstack([nodes, neighbours])[top_idx]
            is_open = np.hstack([is_open, neighbours >= 0])[top_idx]

            active = is_open.any(axis=1)
            results[rows[~active]] = nodes[~active]
            rows = rows[active]
            nodes = nodes[active]
            scores = scores[active]
            is_open = is_open[active]
        return results

    def _choose_edges(
        self, nodes: np.ndarray, candidates: np.ndarray, max_edges: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to one already selected."""
        scores = self._similarities(self.units[nodes], candidates)
        top_idx = (
            np.arange(len(nodes))[:, None],
            np.argsort(-scores, axis=1)[:, :BUILD_BEAM_WIDTH],
        )
        candidates = candidates[top_idx]
        scores = scores[top_idx]
        vectors = self.units[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]

        selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        rank = np.cumsum(selected, axis=1) - 1
        rows, columns = np.nonzero(selected & (rank < max_edges))
        edges = np.full((len(nodes), MAX_EDGES), -1, np.int32)
        edges[rows, rank[rows, columns]] = candidates[rows, columns]
        return edges

    def _insert(self, nodes: np.ndarray) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            members = nodes[nodes < len(layer)]
            beam_width = BUILD_BEAM_WIDTH if len(members) else 1
            nearest = self._search_layer(layer, self.units[nodes], nearest, beam_width)
            if not len(members):
                continue

            # Earlier nodes in this batch are not reachable yet, so add the nearest as candidates.
            batch_scores = self.units[members] @ self.units[members].T
            batch_scores[np.triu_indices(len(members))] = -np.inf
            batch_neighbours = members[
                np.argsort(-batch_scores, axis=1)[:, :EDGES_PER_INSERT]
            ]
            batch_neighbours[batch_neighbours >= members[:, None]] = -1
            candidates = np.hstack([nearest[: len(members)], batch_neighbours])
            layer[members] = edges = self._choose_edges(
                members, candidates, EDGES_PER_INSERT
            )

            # Add the reverse edges, and prune any adjacency list that overflows.
            rows, columns = np.nonzero(edges >= 0)
            order = np.argsort(edges[rows, columns], kind="stable")
            targets, first_idx, target_idx = np.unique(
                edges[rows, columns][order], return_index=True, return_inverse=True
            )
            rank = np.arange(len(order)) - first_idx[target_idx]
            incoming = np.full((len(targets), rank.max() + 1), -1, np.int32)
            incoming[target_idx, rank] = members[rows[order]]
            merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
            layer[targets] = merged[:, :MAX_EDGES]
            overflowing = np.flatnonzero(merged[:, MAX_EDGES] >= 0)
            for start in range(0, len(overflowing), BATCH_SIZE):
                batch = overflowing[start : start + BATCH_SIZE]
                layer[targets[batch]] = self._choose_edges(
                    targets[batch], merged[batch], MAX_EDGES
                )

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return links as (query, node) columns, and the indices of saturated queries.

        Links are verified in double precision. A query is saturated if links fill half its beam, as
        it may have more than the beam can hold. It gets no pairs here and must fall back to
        ``scan``, so its link count is not capped.
        """
        pairs = [np.empty((2, 0), np.int64)]
        needs_scan = np.ones(len(queries), bool)
        for start in range(
            0, 0 if beam_width == FULL_SCAN else len(queries), BATCH_SIZE
        ):
            batch = queries[start : start + BATCH_SIZE]
            batch_f32 = batch.astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers):
                width = beam_width if layer is self.layers[0] else beam_width // 4
                nearest = self._search_layer(layer, batch_f32, nearest, width)
            cosines = np.matmul(self.exact[nearest], batch[:, :, None])[:, :, 0]
            linked = (cosines >= min_cosine) & (nearest >= 0)
            needs_scan[start : start + BATCH_SIZE] = saturated = (
                2 * linked.sum(axis=1) >= beam_width
            )
            rows, columns = np.nonzero(linked & ~saturated[:, None])
            pairs.append([start + rows, nearest[rows, columns]])
        return np.hstack(pairs), np.flatnonzero(needs_scan)

    def scan(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all links as (query, node), using brute-force search in bounded batches."""
        batch_size = max(MAX_SCAN_PAIRS // len(self.exact), 1)
        for start in range(0, len(queries), batch_size):
            rows, nodes = np.nonzero(
                queries[start : start + batch_size] @ self.exact.T >= min_cosine
            )
            yield start + rows, nodes

    def audit(self, min_cosine: float, min_recall: float) -> tuple[int, float]:
        """Return the smallest beam width that reaches ``min_recall``, and its measured recall.

        Real links are too rare to measure on a sample, so sampled vectors are rotated until their
        similarity to the original is just above the threshold, which is the hardest case.
        Brute-force search provides the ground truth.
        """
        rng = np.random.default_rng(0)
        sample = self.exact[rng.permutation(len(self.exact))[:RECALL_SAMPLE_SIZE]]
        orthogonal = rng.standard_normal(sample.shape)
        orthogonal -= sample * (orthogonal * sample).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.99 * np.arccos(min_cosine)
        queries = np.cos(angle) * sample + np.sin(angle) * orthogonal

        ground_truth = self.scan(queries, min_cosine)
        n_true = sum(
            np.bincount(rows, minlength=len(queries)) for rows, _ in ground_truth
        )
        for beam_width in SEARCH_BEAM_WIDTHS:
            (rows, _), saturated = self.search(queries, beam_width, min_cosine)
            query_recalls = np.bincount(rows, minlength=len(queries)) / np.maximum(
                n_true, 1
            )
            query_recalls[saturated] = 1.0
            recall = float(query_recalls.mean())
            if recall >= min_recall:
                return beam_width, recall
        return FULL_SCAN, 1.0


def build_index(
    vectors: DataFrame, shard_size: int, min_cosine: float, min_recall: float
) -> DataFrame:
    """Index rows of ``node, copies, vector``. Vectors must be distinct, finite and non-zero.

    Adds each vector's ``shard``, ``position`` and ``edges`` across all its layers, plus the shard's
    tuned ``beam`` and measured ``recall``. Vectors of each dimension ``dims`` are sharded
    separately, into ``n_shards``.
    """
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = vectors.select("node", "copies", "vector", F.size("vector").alias("dims"))
    # Safe to broadcast: one row per distinct dimension, so the largest dimension bounds the size.
    shard_counts = vectors.groupBy("dims").agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    sharded = (
        vectors.join(F.broadcast(shard_counts), "dims")
        .withColumn("position", F.xxhash64("vector"))
        .withColumn("shard", F.pmod("position", "n_shards"))
        # Assign shards to tasks round-robin; hash partitioning would cause skew.
        .withColumn(
            "task",
            F.pmod(F.col("dims") + F.col("shard"), F.lit(n_partitions)).cast("int"),
        )
        .repartitionById(n_partitions, "task")
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        graph = HNSWGraph(rows["vector"])
        beam_width, recall = graph.audit(min_cosine, min_recall)
        edges = [
            np.concatenate([layer[node] for layer in graph.layers if node < len(layer)])
            for node in range(len(rows))
        ]
        return (
            rows.append_column("edges", pa.array(edges))
            .append_column("beam", pa.repeat(beam_width, len(rows)))
            .append_column("recall", pa.repeat(recall, len(rows)))
        )

    new_cols = {"edges": "array<int>", "beam": "long", "recall": "double"}
    schema = sharded.withColumns(
        {k: F.lit(None).cast(dtype) for k, dtype in new_cols.items()}
    ).schema
    return sharded.groupBy("dims", "shard", "task").applyInArrow(build_shard, schema)


class Shard(NamedTuple):
    """An in-memory index shard, with its arrays in graph node order."""

    nodes: pa.Array
    copies: np.ndarray
    graph: HNSWGraph
    beam: int

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "Shard":
        edges = rows["edges"].combine_chunks()
        adjacency = edges.flatten().to_numpy().reshape(-1, MAX_EDGES)
        n_layers = edges.value_lengths().to_numpy() // MAX_EDGES
        offsets = np.cumsum(n_layers) - n_layers
        layers = [
            adjacency[offsets[n_layers > level] + level] for level in range(n_layers[0])
        ]
        # Copy the arrays so the input batches can be freed.
        nodes = pa.concat_arrays(rows["node"].chunks)
        copies = rows["copies"].to_numpy().copy()
        return cls(
            nodes, copies, HNSWGraph(rows["vector"], layers), rows["beam"][0].as_py()
        )


def link_shards(shards: list[Shard], min_cosine: float) -> pa.RecordBatch:
    """Return ``(node, root, n_links)`` for the links within one shard or between two shards."""
    copies = np.concatenate([shard.copies for shard in shards])
    offsets = np.array([0, len(shards[0].copies)])
    search_pairs = []
    scans = []
    is_scanned = np.zeros(len(copies), bool)
    for source, target in [(0, 0)] if len(shards) == 1 else [(0, 1), (1, 0)]:
        queries = shards[source].graph.exact
        graph = shards[target].graph
        pairs, saturated = graph.search(queries, shards[target].beam, min_cosine)
        search_pairs.append(pairs + offsets[[source, target], None])
        is_scanned[offsets[source] + saturated] = True
        batches = graph.scan(queries[saturated], min_cosine)
        scans.append((offsets[source] + saturated, offsets[target], batches))

    roots = np.arange(len(copies))
    n_links = np.zeros(len(copies), np.int64)

    def add_links(a: np.ndarray, b: np.ndarray, is_new: np.ndarray) -> None:
        a, b = a[is_new], b[is_new]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        union_sets(roots, a, b)

    # Count each link once: in the scan of its first scanned endpoint, or else from the search.
    a, b = np.unique(np.sort(np.hstack(search_pairs), axis=0), axis=1)
    add_links(a, b, (a < b) & ~is_scanned[a] & ~is_scanned[b])
    for query_nodes, offset, batches in scans:
        for queries, nodes in batches:
            a, b = query_nodes[queries], offset + nodes
            add_links(a, b, (a < b) | ~is_scanned[b])

    linked = np.flatnonzero(n_links)
    ids = pa.concat_arrays([shard.nodes for shard in shards])
    return pa.record_batch(
        {
            "node": ids.take(linked),
            "root": ids.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def replicate_to_band_pairs(
    index: DataFrame, shard_size: int, max_band_bytes: int
) -> DataFrame:
    """Replicate each vector to every band pair, ``low <= high``, that includes its own ``band``.

    Uses as few bands as needed to fit each in ``max_band_bytes`` and, given enough shards, to give
    every shuffle partition a pair.
    """
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bytes = shard_size * (
        BYTES_PER_COMPONENT * F.col("dims").cast("long") + BYTES_PER_NODE
    )
    min_bands = F.ceil(
        F.col("n_shards") / F.greatest(F.floor(max_band_bytes / shard_bytes), F.lit(1))
    )
    n_bands = F.greatest(
        min_bands, F.least("n_shards", F.lit(math.isqrt(2 * n_partitions) + 1))
    )
    pair_id = F.shiftright(F.col("high") * (F.col("high") + 1), 1) + F.col("low")
    return (
        index.withColumn("band", F.col("shard") % n_bands)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_bands - 1)))
        .withColumns(
            {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
        )
        .withColumn(
            "task", F.pmod(F.col("dims") + pair_id, F.lit(n_partitions)).cast("int")
        )
        .drop("n_shards", "recall", "other")
        .repartitionById(n_partitions, "task")
    )


def search_index(
    index: DataFrame,
    min_cosine: float,
    shard_size: int,
    max_band_bytes: int = MAX_BAND_BYTES,
) -> DataFrame:
    """Query every shard with every indexed vector and return ``(node, root, n_links)``.

    A vector gets one row per shard pair in which it has links, with its link count (including
    duplicates) and the root of its local connected component. Individual links are never shuffled.
    """
    key_cols = ["dims", "low", "high", "band", "shard"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shards, band_pair = [], None
        for rows in rebatch_by_key(batches, key_cols, 1):
            dims, low, high, band, _ = (rows[name][0].as_py() for name in key_cols)
            if band_pair != (dims, low, high):
                loaded_shards, band_pair = [], (dims, low, high)
            shard = Shard.of_rows(rows)
            if low == high:
                yield link_shards([shard], min_cosine)
            if band == high:
                yield from (
                    link_shards([other, shard], min_cosine) for other in loaded_shards
                )
            if band == low:
                loaded_shards.append(shard)

    template = index.select(
        "node", F.col("node").alias("root"), F.col("copies").alias("n_links")
    )
    replicated = replicate_to_band_pairs(
        index, shard_size, max_band_bytes
    ).sortWithinPartitions(*key_cols, "position")
    return replicated.mapInArrow(search_partition, template.schema)


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_recall: float = 0.97,
    shard_size: int = 32_768,
    max_band_bytes: int = MAX_BAND_BYTES,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Every link has a cosine similarity of at least ``min_cosine``. Each shard's beam is widened
    until one search reaches ``min_recall`` on the weakest links, and every link is searched from
    both endpoints. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags that id.

    Each vector queries every shard, so a larger ``shard_size`` means less work. A task loads up to
    ``max_band_bytes`` of shards (at least one), plus the shard being streamed. A larger
    ``max_band_bytes`` reduces shuffle volume and never changes the result.

    Identical vectors are deduplicated first and always link, as do duplicate rows. Vectors that are
    null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions never link. A row with a null id still links, but ``component_id`` is null only if
    all ids in the component are. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine < 1 or not 0 <= min_recall <= 1 or shard_size < 1:
        raise ValueError(
            "need 0 < min_cosine < 1, 0 <= min_recall <= 1 and shard_size >= 1"
        )
    require_checkpoint_dir(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < np.inf) & F.exists(
        vector, lambda x: x != 0
    )
    row_key = F.struct(
        F.isnull("vec_id").alias("unnamed"), "vec_id", F.xxhash64(vector).alias("hash")
    )
    rows = embeddings.select(
        "vec_id", F.when(is_valid, vector).alias("vector"), row_key.alias("row")
    )
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(N_SALTS)))

    # A vector's node id is its smallest row key, so the root of a component is the row to keep.
    distinct_vectors = (
        rows.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
        .checkpoint()
    )
    index = build_index(
        distinct_vectors, shard_size, min_cosine, min_recall
    ).checkpoint()
    matches = search_index(index, min_cosine, shard_size, max_band_bytes).checkpoint()
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = components_by_stars(
        matches.withColumnsRenamed({"node": "a", "root": "b"})
    )

    # Salt the join key so heavily duplicated vectors do not cause skew.
    assignments = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "vector",
            F.explode("salts").alias("salt"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    root = F.coalesce("root", "row")
    return rows.join(assignments, ["vector", "salt"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        root["vec_id"].alias("component_id"),
        F.coalesce(F.col("vec_id") == root["vec_id"], F.col("row") == root).alias(
            "kept"
        ),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return group_similar_vectors(embeddings)
