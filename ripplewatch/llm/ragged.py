"""Ragged array utilities: variable-length rows stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID_DTYPE = np.dtype("<u4")


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    if len(non_empty_rows):
        sums[non_empty_rows] = np.add.reduceat(
            values, bounds[non_empty_rows], dtype=np.int64
        )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most ``max_weight``.

    A row that exceeds the limit gets its own slice.
    """
    bounds, start = lengths_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view and the row offsets of a null-free string or binary array."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(
    values: np.ndarray, bounds: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Invert :func:`unpack`, building a binary array or an ``arrow_type`` with the same layout."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(arrow_type or pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
