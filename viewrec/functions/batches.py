"""Vectorised conversions between Arrow batches and NumPy arrays inside a Spark task."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert a scalar column to a one-dimensional array."""
    return _combine_chunks(column).to_numpy(zero_copy_only=False)


def to_ragged(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list column to its flattened values and list lengths (0 for null)."""
    lists = _combine_chunks(column)
    return to_vector(lists.flatten()), to_vector(lists.value_lengths().fill_null(0))


def to_matrix(
    column: ArrowColumn, width: int | None = None, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix; null or empty vectors become rows of zeros."""
    values, lengths = to_ragged(column)
    width = int(lengths.max(initial=0)) if width is None else width
    matrix = np.zeros((len(lengths), width), dtype)
    if width:
        non_empty = lengths > 0
        if (lengths[non_empty] != width).any():
            raise ValueError(f"every vector must have {width} elements")
        matrix[non_empty] = values.reshape(-1, width)
    return matrix


def from_ragged(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Build a list column with one list per matrix row."""
    return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_ragged(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark shuffles without per-element conversion."""
    byte_offsets = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, byte_offsets.buffers()[1], data_buffer]
    )


def unpack_ragged(
    column: ArrowColumn, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column from `pack_ragged` into flattened values and list lengths."""
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int32)
    packed = _combine_chunks(column).cast(pa.binary())
    _, byte_offsets, data_buffer = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, np.diff(byte_offsets) // values.itemsize


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(sorted_keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(row_indices: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row, given ascending row indices."""
    return np.arange(len(row_indices)) - offsets(np.bincount(row_indices))[row_indices]


def search_sorted_keys(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lookup key's index in `sorted_keys`, which must be non-empty, and whether it was found."""
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return indices, sorted_keys[indices] == lookup_keys
