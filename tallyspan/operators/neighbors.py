"""Exact k-nearest and k-farthest neighbor search without computing all pairwise distances.

Targets that fit in a block are broadcast. Otherwise they are partitioned into k-d tree cells. Each
query searches its nearest cell to get a search radius, and a second pass searches only the other
cells whose bounding box and ball are within that radius. Within a cell, the search traverses a k-d
tree of the cell's points. Farthest-neighbor search uses the same algorithm with negated distances.

In low dimensions, or with well-separated clusters, a query visits few cells and few points. With
high intrinsic dimensionality no exact index helps, and the cost approaches that of brute force.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.functions.arrays import (
    MATRIX_CELLS,
    coordinates,
    distinct_positions,
    estimate_sq_distances,
    first_n_indices_per_group,
    sq_distances,
)
from tallyspan.functions.batches import group_starts
from tallyspan.functions.boxes import BoundingBoxTree, leaf_members
from tallyspan.operators.blocks import block_rows, chunks, map_with_targets
from tallyspan.operators.cells import CellIndex, partition_into_cells, map_in_cells
from tallyspan.sources.folders import require_checkpoint_dir

# Whether a target with a tag in [min_tag, max_tag] can be eligible for a query with the given tag.
TAG_PREDICATES = {
    "all": lambda tag, min_tag, max_tag: min_tag <= max_tag,
    "other": lambda tag, min_tag, max_tag: (min_tag < tag) | (max_tag > tag),
    "earlier": lambda tag, min_tag, max_tag: min_tag < tag,
    "same": lambda tag, min_tag, max_tag: (min_tag <= tag) & (tag <= max_tag),
}

MIN_LEAF_SIZE = 8

# In higher dimensions, a matrix product over a whole cell is faster than tree traversal.
MAX_TREE_DIMENSIONS = 8

# Each first-pass row holds either a list of neighbors or a request to search another slice.
NEIGHBOR_SCHEMA = (
    "id long, tag long, pos long, neighbor_id long, neighbor_tag long, sq_dist double"
)
REQUEST_SCHEMA = (
    "id long, tag long, vec array<double>, bound double, cell long, slice long"
)

# The first pass is checkpointed and read several times, so pack neighbors to cut per-row overhead.
NEIGHBORS_PER_ROW = 64


def sq_radius(radius: float) -> float:
    """Return the largest squared distance whose square root is at most ``radius``."""
    bound = radius * radius
    while math.sqrt(bound) > radius:
        bound = math.nextafter(bound, 0)
    while bound < math.inf and math.sqrt(math.nextafter(bound, math.inf)) <= radius:
        bound = math.nextafter(bound, math.inf)
    return bound


def nearest_neighbors(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    among: str = "all",
    radius: float = math.inf,
) -> DataFrame:
    """Find the ``k`` nearest targets within ``radius`` of each query.

    Returns ``(id, tag, pos, neighbor_id, neighbor_tag, sq_dist)``. ``pos`` is 1-based, and ties are
    broken by smallest id. Both inputs may have a BIGINT ``tag``, which defaults to the id.
    ``among`` selects the eligible targets: ``"all"``, or those whose tag is different from
    (``"other"``), less than (``"earlier"``) or equal to (``"same"``) the query's. A query with
    fewer than ``k`` eligible targets gets fewer rows. Ids must be unique in each input; for
    ``"same"``, target ids only need to be unique within a tag.

    Both inputs are read more than once, so persist them if they are costly to compute.
    """
    return _search(queries, targets, _NeighborSearch(k, among, per_tag=False), radius)


def farthest_neighbors(
    queries: DataFrame, targets: DataFrame, k: int, among: str = "all"
) -> DataFrame:
    """Find each query's ``k`` farthest targets, farthest first; see ``nearest_neighbors``.

    Only cells on the far boundary of the targets are searched, each by multiple tasks if needed.
    """
    neighbors = _search(
        queries,
        targets,
        _NeighborSearch(k, among, per_tag=False, farthest=True),
        math.inf,
    )
    return neighbors.withColumn("sq_dist", F.abs("sq_dist"))


def closest_pairs(points: DataFrame, radius: float = math.inf) -> DataFrame:
    """Return ``(tag, neighbor_tag, sq_dist, id_a, id_b)``, the closest cross-tag pair for each tag.

    Pairs list the smaller id first, and ties are broken by ``id_a``, then ``id_b``. Points with the
    same tag share a search radius, so interior points are pruned near the root of the tree.
    A tag with no other tag within ``radius`` is omitted.

    If the table spans several blocks, that radius is initialized from the tag's closest pair in a
    sample. This is an upper bound, so no pair is missed, and out-of-range points are never routed.
    """
    search = _NeighborSearch(1, "other", per_tag=True)
    bounds = None
    block_size = block_rows(points.sparkSession)
    n_points = points.count()
    if n_points > block_size:
        require_checkpoint_dir(points.sparkSession)
        sample = points.sample(block_size / (2 * n_points), seed=0).checkpoint()
        sample_neighbors = _search(sample, sample, search, radius)
        bounds = (
            sample_neighbors.groupBy("tag")
            .agg(F.min("sq_dist").alias("tag_bound"))
            .checkpoint()
        )
    neighbors = _search(points, points, search, radius, bounds)
    pair = F.struct(
        "sq_dist",
        F.least("id", "neighbor_id").alias("id_a"),
        F.greatest("id", "neighbor_id").alias("id_b"),
        "neighbor_tag",
    )
    closest = neighbors.groupBy("tag").agg(F.min(pair).alias("pair"))
    return closest.select(
        "tag", "pair.neighbor_tag", "pair.sq_dist", "pair.id_a", "pair.id_b"
    )


class _NeighborSearch(NamedTuple):
    """Search parameters and the local search that each task runs on its own targets.

    If ``farthest`` is set, all squared distances and their bounds are negated.
    """

    k: int
    among: str
    per_tag: bool
    farthest: bool = False

    def signed(self, sq_dist: np.ndarray) -> np.ndarray:
        return -sq_dist if self.farthest else sq_dist

    def best_case(
        self, tree: BoundingBoxTree, points: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        box_distance_fn = tree.sq_to_far_side if self.farthest else tree.sq_to_near_side
        return self.signed(box_distance_fn(points, nodes))

    def thin(self, targets: pa.Table) -> pa.Table:
        """Sort targets by id and drop duplicates of a position that can never be in the top k."""
        targets = targets.sort_by([("id", "ascending"), ("tag", "ascending")])
        targets = targets.take(group_starts(targets["id"], targets["tag"]))
        position = distinct_positions(coordinates(targets))[1].astype(np.int64)
        tag = np.unique(targets["tag"].to_numpy(), return_inverse=True)[1]
        keep_idx = first_n_indices_per_group(position * len(targets) + tag, self.k)
        if self.among == "same":
            return targets.take(keep_idx)
        if self.among != "earlier":
            # A query excludes at most one tag.
            return targets.take(
                keep_idx[first_n_indices_per_group(position[keep_idx], 2 * self.k)]
            )
        # Further duplicates matter only to a query that excludes one of the first k.
        first_k_idx = first_n_indices_per_group(position, self.k)
        max_tag = np.zeros_like(tag)
        np.maximum.at(max_tag, position[first_k_idx], tag[first_k_idx])
        return targets.take(
            np.union1d(
                first_k_idx, keep_idx[tag[keep_idx] < max_tag[position[keep_idx]]]
            )
        )

    def walk(
        self,
        tree: BoundingBoxTree,
        points: np.ndarray,
        tags: np.ndarray,
        get_bound: Callable,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaves that may hold an eligible target within each query's bound, best first."""

        def score_nodes(query: np.ndarray, node: np.ndarray) -> np.ndarray:
            is_eligible = TAG_PREDICATES[self.among](
                tags[query], tree.least[node], tree.greatest[node]
            )
            return np.where(
                is_eligible, self.best_case(tree, points.take(query, 0), node), np.nan
            )

        return tree.walk(len(points), score_nodes, get_bound)

    def run(
        self, queries: pa.Table, targets: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the neighbors, the query index of each neighbor, and each query's final bound."""
        targets = self.thin(targets)
        points = coordinates(queries)
        tags = queries["tag"].to_numpy()
        # Queries in the same group share a bound.
        group_idx = (
            np.unique(tags, return_inverse=True)[1]
            if self.per_tag
            else np.arange(len(tags))
        )
        bounds = np.full(len(tags), np.inf)
        np.minimum.at(bounds, group_idx, queries["bound"].to_numpy())

        def get_bound(query: np.ndarray) -> np.ndarray:
            return bounds[group_idx[query]]

        use_tree = points.shape[1] <= MAX_TREE_DIMENSIONS
        generate_candidates = self._from_leaves if use_tree else self._from_products
        best_sq = np.full((len(tags), self.k), np.inf)
        best_idx = np.full((len(tags), self.k), len(targets))
        for query, target, sq_dist in generate_candidates(
            points, tags, targets, get_bound
        ):
            active_queries = np.unique(query)
            query = np.concatenate([active_queries.repeat(self.k), query])
            target = np.concatenate([best_idx[active_queries].ravel(), target])
            sq_dist = np.concatenate([best_sq[active_queries].ravel(), sq_dist])
            order = _argsort_neighbors(query, sq_dist, target)
            top_k = order[
                np.searchsorted(query[order], active_queries)[:, None]
                + np.arange(self.k)
            ]
            best_idx[active_queries], best_sq[active_queries] = (
                target[top_k],
                sq_dist[top_k],
            )
            np.minimum.at(
                bounds, group_idx[active_queries], best_sq[active_queries, -1]
            )

        query, rank = np.nonzero(
            (best_idx < len(targets)) & (best_sq <= bounds[group_idx, None])
        )
        neighbors = {
            "id": queries["id"].take(query),
            "tag": tags[query],
            "pos": rank + 1,
            "neighbor_id": targets["id"].take(best_idx[query, rank]),
            "neighbor_tag": targets["tag"].take(best_idx[query, rank]),
            "sq_dist": best_sq[query, rank],
        }
        return pa.table(neighbors), query, bounds[group_idx]

    def _from_leaves(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        targets: pa.Table,
        get_bound: Callable,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query, target, sq_dist)`` candidates from the leaves each query must visit."""
        target_coords = coordinates(targets)
        target_tags = targets["tag"].to_numpy()
        partition_keys = target_tags if self.among == "same" else None
        members, is_valid = leaf_members(
            target_coords, max(MIN_LEAF_SIZE, self.k + 1), partition_keys
        )
        leaf_coords = target_coords[members]
        leaf_tags = target_tags[members]
        tree = BoundingBoxTree(
            leaf_coords.min(axis=1),
            leaf_coords.max(axis=1),
            leaf_tags.min(axis=1),
            leaf_tags.max(axis=1),
        )

        batch_size = max(MATRIX_CELLS // members.shape[1], 1)
        for queries, leaves in self.walk(tree, points, tags, get_bound):
            for start in range(0, len(queries), batch_size):
                query = queries[start : start + batch_size]
                leaf = leaves[start : start + batch_size]
                sq_dist = self.signed(
                    sq_distances(points[query, None], leaf_coords.take(leaf, 0))
                )
                is_eligible = TAG_PREDICATES[self.among](
                    tags[query, None], leaf_tags[leaf], leaf_tags[leaf]
                )
                i, j = np.nonzero(
                    (sq_dist <= get_bound(query)[:, None])
                    & is_eligible
                    & is_valid[leaf]
                )
                yield query[i], members[leaf[i], j], sq_dist[i, j]

    def _from_products(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        targets: pa.Table,
        get_bound: Callable,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates whose estimated distance may be in the top k, allowing for rounding."""
        target_coords = coordinates(targets)
        target_tags = targets["tag"].to_numpy()
        segment_starts = np.arange(self.k) * len(target_coords) // self.k
        for query_slice, estimates, tolerance in estimate_sq_distances(
            points, target_coords
        ):
            query = np.arange(query_slice.start, query_slice.stop)
            estimates = self.signed(estimates)
            if self.among != "all":
                estimates[
                    ~TAG_PREDICATES[self.among](
                        tags[query, None], target_tags, target_tags
                    )
                ] = np.inf
            threshold = get_bound(query)
            if len(target_coords) >= self.k:
                # Each of the k segments has a target within this bound, so prune farther ones.
                kth_upper_bound = np.minimum.reduceat(
                    estimates, segment_starts, axis=1
                ).max(axis=1)
                threshold = np.minimum(threshold, kth_upper_bound)
            is_candidate = ~(estimates > (threshold + tolerance)[:, None])
            i, target = np.divmod(np.flatnonzero(is_candidate), len(target_coords))
            is_eligible = TAG_PREDICATES[self.among](
                tags[query[i]], target_tags[target], target_tags[target]
            )
            query = query[i[is_eligible]]
            target = target[is_eligible]
            yield query, target, self.signed(
                sq_distances(points[query], target_coords[target])
            )


def _argsort_neighbors(
    query: np.ndarray, sq_dist: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Argsort by query, distance and target. Single integer keys sort far faster than lexsort."""
    rank = np.unique(sq_dist, return_inverse=True)[1]
    order = np.argsort(rank * (target.max(initial=0) + 1) + target)
    return order[np.argsort(query[order] * len(order) + np.arange(len(order)))]


def _search(
    queries: DataFrame,
    targets: DataFrame,
    search: _NeighborSearch,
    radius: float,
    tag_bounds: DataFrame | None = None,
) -> DataFrame:
    if search.k < 1 or search.among not in TAG_PREDICATES or not radius >= 0:
        raise ValueError(
            f"need k >= 1, radius >= 0 and among in {list(TAG_PREDICATES)}"
        )

    def with_tag(df: DataFrame) -> DataFrame:
        tag = F.col("tag" if "tag" in df.columns else "id").cast("long")
        return df.select("id", tag.alias("tag"), "vec")

    queries = with_tag(queries).withColumn("bound", F.lit(sq_radius(radius)))
    if tag_bounds is not None:
        bounded = queries.join(F.broadcast(tag_bounds), "tag", "left")
        queries = bounded.select(
            "id", "tag", "vec", F.least("bound", "tag_bound").alias("bound")
        )
    targets = with_tag(targets)

    def find_neighbors(
        query_block: pa.Table, target_block: pa.Table
    ) -> Iterator[pa.Table]:
        yield search.run(query_block, target_block)[0]

    def search_in_two_passes() -> DataFrame:
        partitioned_targets, cells = partition_into_cells(
            targets, search.thin, tags_apart=search.among == "same"
        )
        first_pass = _search_nearest_cell(
            queries, partitioned_targets, cells, search
        ).checkpoint()
        requests = first_pass.select(*queries.columns, "cell", "slice").dropna(
            subset="cell"
        )
        second_pass = map_in_cells(
            requests, partitioned_targets, find_neighbors, NEIGHBOR_SCHEMA
        )

        # Most queries are resolved in the first pass, so their neighbors need no further shuffle.
        resolved = first_pass.where(F.col("is_settled")).select(F.inline("found"))
        unresolved = first_pass.where(~F.col("is_settled")).select(F.inline("found"))
        pos = F.row_number().over(
            Window.partitionBy("id").orderBy("sq_dist", "neighbor_id")
        )
        ranked = unresolved.union(second_pass).withColumn("pos", pos)
        return resolved.union(ranked.where(F.col("pos") <= search.k))

    return map_with_targets(
        queries,
        targets,
        find_neighbors,
        NEIGHBOR_SCHEMA,
        instead_of_tiles=search_in_two_passes,
    )


def _search_nearest_cell(
    queries: DataFrame, targets: DataFrame, cells: CellIndex, search: _NeighborSearch
) -> DataFrame:
    """Run the first pass: search one slice per query and emit requests for others in range."""
    block_size = block_rows(queries.sparkSession)
    schema = StructType.fromDDL(
        f"found array<struct<{NEIGHBOR_SCHEMA}>>, is_settled boolean, {REQUEST_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def conform_to_schema(table: pa.Table, **extra_columns: np.ndarray) -> pa.Table:
        columns_by_name = dict(zip(table.column_names, table.columns)) | extra_columns
        columns = [
            columns_by_name.get(field.name, pa.nulls(len(table), field.type))
            for field in arrow_schema
        ]
        return pa.table(columns, arrow_schema.names).cast(arrow_schema)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A box's far corner is usually empty, so farthest search ranks cells by their centers.
        tree = cells.tree_of_middles() if search.farthest else cells.boxes
        for rows in chunks(batches, block_size):
            bounds = rows["bound"].to_numpy().copy()
            best_cell = np.full(len(rows), -1)
            points = coordinates(rows)
            tags = rows["tag"].to_numpy()
            for query, cell in search.walk(tree, points, tags, bounds.take):
                score = search.best_case(tree, points[query], cell + tree.n_leaves)
                # Tighten the bound so that only strictly better cells are visited from here on.
                strict_bound = np.nextafter(score, -np.inf)
                np.minimum.at(bounds, query, strict_bound)
                is_best = strict_bound == bounds[query]
                best_cell[query[is_best]] = cell[is_best]
            rows = rows.append_column("cell", pa.array(best_cell))
            yield from rows.filter(best_cell >= 0).to_batches()

    def search_and_emit_requests(
        query_block: pa.Table, target_block: pa.Table
    ) -> Iterator[pa.Table]:
        neighbors, neighbor_query_idx, bounds = search.run(query_block, target_block)
        points = coordinates(query_block)
        tags = query_block["tag"].to_numpy()
        current_cell = target_block["cell"][0].as_py()
        is_resolved = np.ones(len(query_block), bool)
        for query, cell in search.walk(cells.boxes, points, tags, bounds.take):
            min_dist, max_dist = cells.ball_reach(points[query], cell)
            in_range = (
                -max_dist * max_dist if search.farthest else min_dist * min_dist
            ) <= bounds[query]
            query, cell = query[in_range], cell[in_range]
            for i, slice_no in cells.slices_of(cell):
                is_unvisited = (cell[i] != current_cell) | (slice_no != 0)
                i = i[is_unvisited]
                slice_no = slice_no[is_unvisited]
                is_resolved[query[i]] = False
                requests = query_block.select(["id", "tag", "vec"]).take(query[i])
                yield conform_to_schema(
                    requests, bound=bounds[query[i]], cell=cell[i], slice=slice_no
                )
        for flag in np.unique(is_resolved[neighbor_query_idx]):
            neighbor_structs = (
                neighbors.filter(is_resolved[neighbor_query_idx] == flag)
                .to_struct_array()
                .combine_chunks()
            )
            offsets = np.append(
                np.arange(0, len(neighbor_structs), NEIGHBORS_PER_ROW),
                len(neighbor_structs),
            )
            neighbor_lists = pa.ListArray.from_arrays(offsets, neighbor_structs)
            yield conform_to_schema(
                pa.table({"found": neighbor_lists}),
                is_settled=np.full(len(neighbor_lists), flag),
            )

    routed = queries.mapInArrow(
        route_partition, queries.schema.toNullable().add("cell", "long")
    )
    routed = routed.withColumn("slice", F.lit(0).cast("long"))
    return map_in_cells(routed, targets, search_and_emit_requests, schema)
