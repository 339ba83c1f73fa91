"""Single-machine, brute-force reference implementations of the point algorithms."""

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyspan.plans.geometry_sql import PICKUPS, VECTORS
from tests.comparing import run_sql


class PointSet:
    """Points sorted by id, each with an optional class label."""

    def __init__(self, ids, vectors, classes=None):
        order = np.argsort(ids)
        self.ids = [ids[i] for i in order]
        self.matrix = np.array([vectors[i] for i in order], float)
        self.classes = [classes[i] for i in order] if classes else [None] * len(ids)
        self.index = {point_id: i for i, point_id in enumerate(self.ids)}

    @classmethod
    def of_vectors(cls, data_dir):
        table = run_sql(f"WITH {VECTORS} SELECT id, vec, label FROM vectors", data_dir)
        return cls(*table.to_pydict().values())

    @classmethod
    def of_pickups(cls, data_dir, by="NULL"):
        sql = f"""WITH {PICKUPS} SELECT DISTINCT id, vec, {by}
                  FROM (SELECT id, vec FROM rides) JOIN pickups ON id = pickup_id"""
        return cls(*run_sql(sql, data_dir).to_pydict().values())

    def __len__(self):
        return len(self.ids)

    def subset(self, ids):
        return PointSet(list(ids), [self.matrix[self.index[i]] for i in ids])

    def by_class(self):
        ids_by_class = {}
        for point_id, label in zip(self.ids, self.classes):
            ids_by_class.setdefault(label, []).append(point_id)
        return {label: self.subset(ids) for label, ids in ids_by_class.items()}

    def to_arrow(self):
        classes = pa.array(self.classes, pa.string())
        return pa.table({"name": classes, "id": self.ids, "vec": self.matrix.tolist()})

    def sq_distances_to(self, point_id):
        return np.square(self.matrix - self.matrix[self.index[point_id]]).cumsum(
            axis=1
        )[:, -1]

    def distances_to(self, point_id):
        return np.sqrt(self.sq_distances_to(point_id))

    def mean_distance(self):
        if len(self) < 2:
            return None
        return sum(self.distances_to(i).sum() for i in self.ids) / (
            len(self) * (len(self) - 1)
        )

    def diameter(self):
        return max(self.distances_to(i).max() for i in self.ids)

    def radius(self, center_ids, n_outliers=0):
        min_distances = np.min([self.distances_to(i) for i in center_ids], axis=0)
        return np.sort(min_distances)[-1 - n_outliers]

    def farthest_first(self, k, first_id=None, seed=1211142):
        if first_id is None:
            first_id = min(
                self.ids, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).digest()
            )
        center_ids = [first_id]
        min_sq_dist = np.full(len(self), np.inf)
        while len(center_ids) < min(k, len(self)):
            min_sq_dist = np.minimum(min_sq_dist, self.sq_distances_to(center_ids[-1]))
            min_sq_dist[self.index[center_ids[-1]]] = -1
            center_ids.append(self.ids[min_sq_dist.argmax()])
        return center_ids

    def matching(self, k):
        if len(self) <= k:
            return self.ids
        sq_dist = [self.sq_distances_to(i).tolist() for i in self.ids]
        pairs = sorted(
            combinations(range(len(self)), 2), key=lambda p: -sq_dist[p[0]][p[1]]
        )
        selected = []
        for a, b in pairs:
            if len(selected) + 2 <= k and a not in selected and b not in selected:
                selected += [a, b]
        selected += [i for i in range(k) if i not in selected][: k % 2]
        return [self.ids[i] for i in selected]


def components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def compute_density_clusters(points: PointSet, radius: float, min_points: int) -> dict:
    """Run brute-force DBSCAN and map each point id to ``(is_core, cluster_id)``."""
    ids = np.array(points.ids)
    columns = points.matrix.T.copy()
    neighbors = {
        i: ids[
            np.sqrt(np.square(columns - point[:, None]).sum(axis=0)) <= radius
        ].tolist()
        for i, point in zip(points.ids, points.matrix)
    }
    core_ids = {i for i in neighbors if len(neighbors[i]) >= min_points}
    roots = components((i, j) for i in core_ids for j in neighbors[i] if j in core_ids)
    reachable_clusters = {
        i: [roots[j] for j in neighbors[i] if j in core_ids] for i in neighbors
    }
    return {
        i: (i in core_ids, min(reachable_clusters[i], default=None)) for i in neighbors
    }


def build_minimum_spanning_tree(points: PointSet) -> list[tuple]:
    """Return the tree's ``(sq_dist, id_a, id_b)`` edges in ascending order (Prim's algorithm)."""
    unvisited, last_added, edges = np.arange(1, len(points)), 0, []
    sq_dist, parent = np.full(len(unvisited), np.inf), np.zeros_like(unvisited)
    while len(unvisited):
        new_sq_dist = points.sq_distances_to(points.ids[last_added])[unvisited]
        is_better = (new_sq_dist < sq_dist) | (
            (new_sq_dist == sq_dist) & (last_added < parent)
        )
        sq_dist[is_better], parent[is_better] = new_sq_dist[is_better], last_added
        tied = np.flatnonzero(sq_dist == sq_dist.min())
        best = min(tied, key=lambda i: sorted([parent[i], unvisited[i]]))
        last_added = unvisited[best]
        edges.append(
            (sq_dist[best], *sorted([points.ids[parent[best]], points.ids[last_added]]))
        )
        unvisited, sq_dist, parent = (
            np.delete(x, best) for x in (unvisited, sq_dist, parent)
        )
    return sorted(edges)
