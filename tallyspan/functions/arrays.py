"""NumPy distance computations for the bounded batches of points processed by a task.

Greedy selection is sensitive to rounding: breaking one tie differently changes every later
selection. Distances that determine a result are therefore summed coordinate by coordinate, which
gives bit-identical values across tasks and in SQL. Matrix multiplication is much faster but rounds
differently, so it is only used to prune candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distance matrix entries processed per batch, sized to roughly fit in a CPU core's cache.
MATRIX_CELLS = 2**17

# Up to this many pairs, NumPy call overhead dominates the computation time.
SMALL_PAIR_THRESHOLD = 512

# Underflow error from squaring is negligible relative to a squared distance of this size.
MIN_SCALE = 1e-290


def coordinates(table: pa.Table) -> np.ndarray:
    """Return the ``vec`` column as a matrix with one row per point."""
    vectors = table["vec"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if not 0 < lengths.min() == lengths.max() or not np.isfinite(values).all():
        raise ValueError("points must be finite vectors of one dimension")
    return values.reshape(len(vectors), -1)


def to_vector_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an ``ARRAY<DOUBLE>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def deduplicate_and_sort_by_id(table: pa.Table) -> pa.Table:
    """Deduplicate and sort by id, so ``argmax`` and ``argmin`` break ties by smallest id."""
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def distinct_positions(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence index of each distinct point, and the inverse indices."""
    # Adding zero normalizes -0.0 to 0.0, so equal points have identical bytes.
    normalized = np.ascontiguousarray(points + 0.0)
    row_type = pa.binary(normalized.itemsize * normalized.shape[1])
    binary_rows = pa.Array.from_buffers(
        row_type, len(normalized), [None, pa.py_buffer(normalized)]
    )
    inverse = pc.dictionary_encode(binary_rows).indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1)), inverse


def first_n_indices_per_group(groups: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first ``count`` entries of each group, in ascending order."""
    order = np.argsort(groups, kind="stable")
    sorted_ids = groups[order]
    return np.sort(
        order[np.arange(len(order)) - np.searchsorted(sorted_ids, sorted_ids) < count]
    )


def sq_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, broadcasting the other axes."""
    if a.shape[-1] != b.shape[-1]:
        raise ValueError(f"points differ in dimension: {a.shape[-1]} and {b.shape[-1]}")
    if np.broadcast(a, b).size <= SMALL_PAIR_THRESHOLD * a.shape[-1]:
        # cumsum uses the same summation order as the loop below.
        return np.square(a - b).cumsum(axis=-1)[..., -1]
    total = np.square(a[..., 0] - b[..., 0])
    for axis in range(1, a.shape[-1]):
        diff = a[..., axis] - b[..., axis]
        diff *= diff
        total += diff
    return total


def stacked_sq_distances(table: pa.Table, subsets: np.ndarray) -> np.ndarray:
    """Compute an exact squared distance matrix for each small set of row indices in ``subsets``."""
    points = coordinates(table.select(["vec"]).take(subsets.ravel()))
    # Make each coordinate contiguous in memory, because the sum iterates over coordinates.
    points = np.moveaxis(points.T.copy().reshape(-1, *subsets.shape), 0, -1)
    return sq_distances(points[:, :, None], points[:, None])


def mean_distance(points: np.ndarray) -> float | None:
    """Return the mean pairwise distance of a small point set, or None for fewer than two points."""
    if len(points) < 2:
        return None
    total = np.sqrt(sq_distances(points[:, None], points)).sum()
    return float(total / (len(points) * (len(points) - 1)))


def matmul_error_bound(dimension: int) -> float:
    """Return the error bound of a matmul squared distance, relative to the summed squared norms."""
    return 16 * (dimension + 4) * np.finfo(float).eps


def estimate_sq_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Estimate squared distances to all targets in batches, using matrix multiplication.

    Yields each batch's slice of points, their estimates, and a per-point tolerance that exceeds
    twice the maximum rounding error of that point's estimates.
    """
    dimension = targets.shape[1]
    if points.shape[1] != dimension:
        raise ValueError(
            f"points differ in dimension: {points.shape[1]} and {dimension}"
        )
    origin = targets.mean(axis=0)
    targets = targets - origin
    target_norms = np.einsum("ij,ij->i", targets, targets)
    factors = np.vstack([-2 * targets.T, np.ones(len(targets)), target_norms])
    error_bound = matmul_error_bound(dimension)
    max_norm = target_norms.max()

    batch_size = max(MATRIX_CELLS // max(targets.shape), 32)
    for start in range(0, len(points), batch_size):
        centered = points[start : start + batch_size] - origin
        norms = np.einsum("ij,ij->i", centered, centered)
        estimates = np.column_stack([centered, norms, np.ones(len(norms))]) @ factors
        yield slice(start, start + len(norms)), estimates, error_bound * (
            norms + max_norm
        )


def rough_sq_distances(
    points: np.ndarray, by_axis: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Estimate float32 squared distances to the points in ``by_axis``, which has one row per axis.

    Returns the scaled estimates, the scale factor, and twice the maximum rounding error of a scaled
    estimate. The scale factor tracks the spread of the points, so accuracy does not depend on their
    offset or magnitude. If it overflows, every estimate is 0 or NaN.
    """
    origin = points[0]
    points = points - origin
    by_axis = by_axis - origin[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    target_norms = np.einsum("ij,ij->j", by_axis, by_axis)
    scale = float(norms.max() + target_norms.max()) + MIN_SCALE
    left = np.ones((len(points), len(origin) + 2), np.float32)
    right = np.ones((len(origin) + 2, len(target_norms)), np.float32)
    left[:, :-2], left[:, -2] = points * (-2 * scale**-0.5), norms / scale
    right[:-2], right[-1] = by_axis * scale**-0.5, target_norms / scale
    return left @ right, scale, (len(origin) + 8) * 2.0**-22


def nearest(
    points: np.ndarray, targets: np.ndarray, farthest: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's first nearest (or farthest) target index and exact squared distance."""
    sign = -1 if farthest else 1
    if len(points) * len(targets) <= SMALL_PAIR_THRESHOLD:
        scores = sign * sq_distances(points[:, None], targets)
        return scores.argmin(axis=1), np.abs(scores.min(axis=1))

    distinct_indices, _ = distinct_positions(targets)
    targets = targets[distinct_indices]
    target_indices = np.empty(len(points), np.intp)
    sq_dist = np.empty(len(points))
    for batch, scores, tolerance in estimate_sq_distances(points, targets):
        if farthest:
            np.negative(scores, out=scores)
        row_indices = np.arange(len(scores))
        best = scores.argmin(axis=1)
        threshold = scores[row_indices, best] + tolerance
        scores[row_indices, best] = np.inf
        ties = ~(scores[row_indices, scores.argmin(axis=1)] > threshold)
        if ties.any():
            best[ties] = (
                sign * sq_distances(points[batch][ties, None], targets)
            ).argmin(axis=1)
        target_indices[batch], sq_dist[batch] = best, sq_distances(
            points[batch], targets[best]
        )
    return distinct_indices[target_indices], sq_dist


def farthest_first_indices(
    points: np.ndarray,
    count: int,
    start_index: int = 0,
    sq_dist: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``count`` centers by farthest-first traversal, starting at ``start_index``.

    ``sq_dist`` holds the squared distances to previously selected centers, if any. Returns the
    selected indices and each center's squared distance to the nearest earlier center.
    """
    points = np.asfortranarray(points)
    sq_dist = np.full(len(points), np.inf) if sq_dist is None else sq_dist.copy()
    center_indices, center_sq_dists = [], []
    index = start_index
    for _ in range(min(count, len(points))):
        center_indices.append(index)
        center_sq_dists.append(sq_dist[index])
        np.minimum(sq_dist, sq_distances(points, points[index]), out=sq_dist)
        sq_dist[index] = -1.0
        index = sq_dist.argmax()
    return np.array(center_indices), np.array(center_sq_dists)
