"""Executor-side helpers for Arrow/NumPy conversion and ragged array operations."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 32


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a `data` buffer and byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about `max_bytes`; only a slice's last row can push it over the limit.

    Releases unused Arrow memory after the last slice, because Python worker processes are reused
    across tasks.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def iter_bounded_chunks(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Yield the texts in `batches` in order, in chunks of about `max_bytes`; no text is split."""
    for texts in batches:
        for row_slice in iter_bounded_slices(texts, max_bytes):
            yield texts[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
