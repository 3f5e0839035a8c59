"""Task-level routines for duplicate substring detection.

A window is a substring of the minimum match length. A (doc, start, end) range is a range of window
start offsets within a document.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmeter.llm.arrays import (
    binary_array,
    iter_bounded_slices,
    byte_view,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_start_mask,
)
from cellmeter.llm.suffix_array import compute_lcp_array, suffix_array

RANGES_SCHEMA = "doc binary, start long, end long"
SEGMENTS_SCHEMA = f"{RANGES_SCHEMA}, anchor long"
SHARD_RESULTS_SCHEMA = (
    f"{SEGMENTS_SCHEMA}, shard long, data binary, ranks binary, alone binary"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2**15


def iter_anchored_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split the windows of (doc, start, data) rows into segments with one anchor each."""
    for batch in batches:
        chunks = (
            batch[row_slice]
            for row_slice in iter_bounded_slices(batch["data"], _CHUNK_BYTES)
        )
        yield pa.concat_batches([_build_segments(chunk, window) for chunk in chunks])


def search_shard(regions: pa.Table, local_anchors: pa.Table, window: int) -> pa.Table:
    """Find duplicate windows in a shard's (shard, doc, start, data) regions using a suffix array.

    Output rows with null `data` are ranges of windows duplicated within the shard. The others are
    segments for `merge_shards`: one copy of each window whose anchor also occurs in other shards,
    with its sort rank in this shard and an `alone` flag that is set if it is unique in this shard.
    """
    windows = _build_windows(regions, window)
    suffix_order = suffix_array(windows.data, depth=window)
    rank_by_position = np.empty(len(suffix_order), np.int32)
    rank_by_position[suffix_order] = np.cumsum(
        compute_lcp_array(windows.data, suffix_order, window) < window
    )
    ranks = rank_by_position[windows.positions]
    is_unique = np.bincount(ranks)[ranks] == 1
    duplicates = windows.only(~is_unique)

    first_occurrence = np.empty(len(suffix_order) + 1, np.int64)
    first_occurrence[ranks[::-1]] = windows.positions[::-1]
    anchors = _compute_anchors(windows.data, window)[0][windows.positions]
    anchor_offsets = run_offsets(anchors)
    is_cross_shard = ~np.isin(
        anchors[anchor_offsets[:-1]], local_anchors["anchor"].to_numpy()
    )
    export_mask = np.repeat(is_cross_shard, np.diff(anchor_offsets)) & (
        first_occurrence[ranks] == windows.positions
    )
    exported = windows.only(export_mask)
    start_mask = exported.gaps() | run_start_mask(anchors[export_mask])
    offsets = np.append(np.flatnonzero(start_mask), len(start_mask))
    lengths = np.diff(offsets) + window - 1
    data = windows.data[ranges(exported.positions[start_mask], lengths)]
    segments = {
        **exported.ranges(start_mask),
        "anchor": anchors[export_mask][start_mask],
        "shard": pa.repeat(regions["shard"][0], len(lengths)),
        "data": binary_array(data, lengths_to_offsets(lengths)).cast(pa.binary()),
        "ranks": binary_array(ranks[export_mask].astype("<i4"), 4 * offsets).cast(
            pa.binary()
        ),
        "alone": binary_array(is_unique[export_mask].view(np.uint8), offsets).cast(
            pa.binary()
        ),
    }
    tables = [pa.table(segments), pa.table(duplicates.ranges(duplicates.gaps()))]
    return pa.concat_tables(tables, promote_options="default")


def merge_shards(segments: pa.Table, window: int) -> pa.Table:
    """Return ranges of windows that are unique in their own shard but duplicated in another.

    Each shard's windows form a sorted run. Runs are merged pairwise until one remains, using a
    binary search of the shorter run in the longer one that also detects duplicates. For a segment
    replicated to several tasks, only the windows that hash to its `split` are processed.
    """
    windows = _build_windows(segments, window)
    shard_ids, split_ids, split_counts = (
        segments[name].to_numpy() for name in ("shard", "split", "splits")
    )
    ranks = byte_view(segments["ranks"].combine_chunks())[0].view("<i4")
    is_unique_in_shard = byte_view(segments["alone"].combine_chunks())[0].view(bool)
    sort_keys = shard_ids[windows.rows] << 32 | ranks
    order = np.argsort(sort_keys)
    if split_counts.max() > 1:
        hashes = (_rolling_hashes(windows.data, window)[windows.positions] >> 32).view(
            np.int64
        )
        order = order[
            (hashes % split_counts[windows.rows] == split_ids[windows.rows])[order]
        ]

    substrings = np.ndarray(
        len(windows.data) - window + 1, f"S{window}", windows.data, strides=1
    )
    has_duplicate = np.zeros(len(ranks), bool)
    runs = deque(np.split(order, run_offsets(sort_keys[order] >> 32)[1:-1]))
    while len(runs) > 1:
        short_run, long_run = sorted((runs.popleft(), runs.popleft()), key=len)
        short_values = substrings[windows.positions[short_run]]
        long_values = substrings[windows.positions[long_run]]
        insert_indices = np.searchsorted(long_values, short_values)
        is_match = long_values.take(insert_indices, mode="clip") == short_values
        has_duplicate[short_run[is_match]] = has_duplicate[
            long_run[insert_indices[is_match]]
        ] = True
        runs.append(
            np.insert(long_run, insert_indices[~is_match], short_run[~is_match])
        )
    duplicates = windows.only(has_duplicate & is_unique_in_shard)
    return pa.table(duplicates.ranges(duplicates.gaps()))


class _Windows(NamedTuple):
    """Windows over concatenated row `data`, each with a row index, buffer offset and doc offset."""

    docs: pa.Array
    data: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    starts: np.ndarray

    def only(self, mask: np.ndarray) -> "_Windows":
        window_arrays = (self.rows, self.positions, self.starts)
        return _Windows(
            self.docs, self.data, *(values[mask] for values in window_arrays)
        )

    def gaps(self) -> np.ndarray:
        """Return a mask of windows that are not contiguous with the previous window."""
        return run_start_mask(self.rows) | run_start_mask(
            self.positions - np.arange(len(self.positions))
        )

    def ranges(self, start_mask: np.ndarray) -> dict:
        """Return (doc, start, end) columns for ranges beginning at the windows in `start_mask`."""
        starts = self.starts[start_mask]
        lengths = np.diff(np.flatnonzero(start_mask), append=len(start_mask))
        return {
            "doc": self.docs.take(self.rows[start_mask]),
            "start": starts,
            "end": starts + lengths,
        }


def _build_windows(table: pa.Table, window: int) -> _Windows:
    data, offsets = byte_view(table["data"].combine_chunks())
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return _Windows(
        docs=table["doc"].combine_chunks(),
        data=data,
        rows=np.repeat(np.arange(len(table), dtype=np.int32), window_counts),
        positions=ranges(offsets[:-1], window_counts),
        starts=ranges(table["start"].to_numpy(), window_counts),
    )


def _build_segments(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build the anchored segments for a small batch of rows.

    In periodic text the same anchor recurs within a segment, so the segment may contain duplicates
    of its own windows. Such a segment is split once more so that its anchor counts as repeated.
    """
    data, offsets = byte_view(batch["data"])
    anchors, first_hashes = _compute_anchors(data, window)
    start_mask = run_start_mask(anchors)
    start_mask[offsets[offsets < len(start_mask)]] = True
    split_points = np.flatnonzero(start_mask | np.roll(anchors == first_hashes, 1))
    starts = split_points[
        start_mask[split_points] | np.roll(start_mask[split_points], 1)
    ]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(anchors))[1:], offsets[row_indices + 1] - window + 1
    )
    doc_offset_deltas = (batch["start"].to_numpy() - offsets[:-1])[row_indices]
    segments = {
        "doc": batch["doc"].take(row_indices),
        "start": starts + doc_offset_deltas,
        "end": ends + doc_offset_deltas,
    }
    return pa.record_batch({**segments, "anchor": anchors[starts]}).filter(
        starts < ends
    )


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and first n-gram hash of each window, with n about a third of its length.

    The minimum hash (minimizer) is the window's anchor. Identical windows have the same anchor, and
    adjacent windows usually share one.
    """
    ngram_size = 2 ** int(np.log2(max(window // 3, 1)))
    hashes = _rolling_hashes(data, ngram_size).view(np.int64)
    min_hashes = _sliding_reduce(hashes, window - ngram_size + 1, np.minimum)
    return min_hashes, hashes[: len(min_hashes)]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> 29
        mixed ^= left
        mixed *= _HASH_MULTIPLIER
        mixed += right
        return mixed

    if length < 8 or len(data) < 8:
        return _sliding_reduce(data.astype(np.uint64), length, mix) * _HASH_MULTIPLIER
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return _sliding_reduce(uint64_view * _HASH_MULTIPLIER, length, mix, covered=8)


def _sliding_reduce(
    values: np.ndarray, length: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce over sliding windows, doubling their width from `covered` until it reaches `length`."""
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
