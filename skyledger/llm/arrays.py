"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus segment offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorised code uses tens of bytes of memory per byte of text, so process text in sub-batches.
SUB_BATCH_BYTES = 2 * 2**20


def slices_by_size(texts: pa.Array, size: int = SUB_BATCH_BYTES) -> list[slice]:
    """Split a column into row slices of roughly ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = run_starts(ends // size).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into non-empty sub-batches using :func:`slices_by_size`."""
    for batch in batches:
        for row_slice in slices_by_size(batch[column], size):
            yield batch[row_slice]
    # Python workers are reused across tasks, so release unused memory before other stages run.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as flat values and offsets, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View ``values`` as a binary array with one element per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets. The last offset is the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given half-open ranges."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the total length."""
    return np.append(run_starts(values), len(values))


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in an ascending array, returning a match mask and the matched indices."""
    indices = np.searchsorted(sorted_array, values)
    found = indices < len(sorted_array)
    found[found] = sorted_array[indices[found]] == values[found]
    return found, indices[found]
