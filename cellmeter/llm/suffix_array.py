"""Suffix array and longest common prefix (LCP) array construction for one shard, in NumPy."""

import math

import numpy as np

from cellmeter.llm.arrays import run_start_mask

_POSITIONS_PER_LANE = 32


def suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the suffix array of non-negative `symbols`, sorted by at least `depth` symbols.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same first `prefix_len` symbols form a
    group. Each pass sorts a group by the rank of the suffix `prefix_len` symbols ahead, which
    doubles `prefix_len`. Singleton groups are skipped in later passes.
    """
    size = len(symbols)
    order, keys, prefix_len = _sort_by_first_symbols(symbols)
    rank_by_suffix = np.zeros(size + 1, np.int32)
    slots, suffixes = np.arange(size), order
    while True:
        is_group_start = run_start_mask(keys)
        ranks = np.maximum.accumulate(slots * is_group_start) + 1
        rank_by_suffix[suffixes] = ranks
        tied_indices = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if prefix_len >= depth or not len(tied_indices):
            return order
        slots = slots[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = ranks[tied_indices] << 32 | rank_by_suffix.take(
            suffixes + prefix_len, mode="clip"
        )
        # The groups are already in order, so a merge sort can exploit the presorted runs.
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        suffixes = suffixes[sort_indices]
        order[slots] = suffixes
        prefix_len *= 2


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `order`, capped at `limit` bytes.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte per position, so each
    comparison resumes from there. The text is split into vectorized lanes that advance in lockstep.
    The few lanes that still match after eight more bytes are compared up to `limit` in one
    operation. `order` must be sorted by at least the first `limit` bytes.
    """
    size = len(data)
    padded = np.append(data, np.zeros(limit + 8, np.uint8))
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=1)
    windows = np.lib.stride_tricks.sliding_window_view(padded, limit + 1)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int32)
    for step in range(min(_POSITIONS_PER_LANE, size)):
        positions = np.arange(step, size, _POSITIONS_PER_LANE)
        pred_positions = predecessor[positions]
        prev_lcp = lcp[positions - 1]
        # Suffixes tied up to the limit are in arbitrary order, so a capped LCP can only be reused
        # for the same pair shifted by one byte.
        can_resume = (prev_lcp < limit) | (
            pred_positions == predecessor[positions - 1] + 1
        )
        match_len = np.maximum(prev_lcp - 1, 0) * can_resume
        max_len = np.minimum(size - np.maximum(positions, pred_positions), limit)
        diff_bits = (
            uint64_view[positions + match_len] ^ uint64_view[pred_positions + match_len]
        )
        match_len += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active_lanes = np.flatnonzero((diff_bits == 0) & (match_len < max_len))
        mismatches = (
            windows[positions[active_lanes]] != windows[pred_positions[active_lanes]]
        )
        mismatches[:, limit] = True
        match_len[active_lanes] = mismatches.argmax(axis=1)
        lcp[positions] = np.minimum(match_len, max_len)
    return lcp[order]


def _sort_by_first_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort suffixes by the longest prefix that packs into 64 bits together with a position.

    Returns (suffix order, sorted keys, prefix length).
    """
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0, dtype=np.uint64)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_len = (64 - position_bits) // symbol_bits
    encoded = np.append(codes[symbols], np.zeros(prefix_len, np.uint64))
    keys = np.zeros(size, np.uint64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= encoded[offset : offset + size]
    keys <<= position_bits
    keys |= np.arange(size, dtype=np.uint64)
    keys.sort()
    return (
        (keys & (2**position_bits - 1)).view(np.int64),
        keys >> position_bits,
        prefix_len,
    )
