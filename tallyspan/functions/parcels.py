"""Pack batches of points into single binary rows to reduce Spark's per-row overhead."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKED_MATRIX_SCHEMA = "n_rows long, parcel binary"


def pack_matrices(
    matrices: Sequence[np.ndarray], **keys: Sequence[int | None]
) -> pa.Table:
    """Serialise each matrix to a row: BIGINT ``keys``, then the ``PACKED_MATRIX_SCHEMA`` columns.

    Values are stored as doubles, which represent integers exactly up to 2 ** 53.
    """
    return pa.table(
        {
            **{name: pa.array(values, pa.int64()) for name, values in keys.items()},
            "n_rows": pa.array(map(len, matrices), pa.int64()),
            "parcel": pa.array(
                (np.asarray(m, "<f8").tobytes() for m in matrices), pa.binary()
            ),
        }
    )


def unpack_matrices(batch: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Deserialise each row to a read-only matrix. Every matrix must be non-empty."""
    for n_rows, payload in zip(batch["n_rows"].to_pylist(), batch["parcel"]):
        yield np.frombuffer(payload.as_py(), "<f8").reshape(n_rows, -1)
