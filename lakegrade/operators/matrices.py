"""Convert batches of vectors between Arrow and NumPy without creating a Python object per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-null lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalised rows, whose dot products are cosine similarities."""
    matrix = to_matrix(vectors).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, using `missing` as the null mask."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def get_row_block_slices(
    matrix: np.ndarray, other: np.ndarray, target_cells: int = 2**19
) -> list[slice]:
    """Return row slices of `matrix`, sized so each block's product with `other.T` has about `target_cells` entries."""
    block_size = max(1, target_cells // max(len(other), 1))
    return [
        slice(start, start + block_size) for start in range(0, len(matrix), block_size)
    ]
