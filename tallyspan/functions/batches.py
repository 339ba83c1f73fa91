"""Batch many small groups into a single Python call."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target number of point pairs per batch when small groups are stacked.
PAIRS_PER_STACK = 2**15


def group_starts(*keys: pa.ChunkedArray) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``. Requires at least one row."""
    key_changed = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        codes = pc.dictionary_encode(
            key.combine_chunks(), null_encoding="encode"
        ).indices
        key_changed |= np.diff(codes.to_numpy()) != 0
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int = 2**18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into batches of parallel arrays: range ids and the values in those ranges.

    Ranges are never split. A batch holds its first range plus at most ``batch_size`` more values.
    """
    ends, first = np.cumsum(sizes), 0
    offsets = starts + sizes - ends
    while first < len(sizes):
        stop = np.searchsorted(ends, ends[first] + batch_size, side="right")
        ids = np.repeat(np.arange(first, stop), sizes[first:stop])
        if len(ids):
            yield ids, np.arange(ends[first] - sizes[first], ends[stop - 1]) + offsets[
                ids
            ]
        first = stop


def stack_by_size(starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of equal-sized groups as matrices of row indices, one matrix row per group."""
    for size in np.unique(sizes):
        matching_starts = starts[sizes == size]
        batch_size = max(PAIRS_PER_STACK // size**2, 1)
        for offset in range(0, len(matching_starts), batch_size):
            yield matching_starts[offset : offset + batch_size, None] + np.arange(size)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str | Sequence[str], min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by ``key`` so that no group is split across tables.

    ``applyInArrow`` calls Python once per group, which is slow when groups are tiny. Here each
    table ends at the first group boundary at or after ``min_rows``, so its size is bounded by
    ``min_rows`` plus the size of the largest group.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    buffer = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        starts = group_starts(*buffer.select(key_cols).columns)
        offset = 0
        while (group := np.searchsorted(starts, offset + min_rows)) < len(starts):
            yield buffer.slice(offset, starts[group] - offset).combine_chunks()
            offset = starts[group]
        buffer = buffer.slice(offset)
    if buffer is not None:
        yield buffer.combine_chunks()
