"""Byte-pair merging with segment trees.

Each leaf represents the token starting at a byte position. Its high bits hold the rank of the pair
formed with the next active token and its low bits hold the position, so the minimum at the root is
the leftmost lowest-rank pair. Each merge updates three leaves and their paths to the root.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from cellmeter.llm.arrays import binary_array, byte_view, lengths_to_offsets, ranges

_NO_TOKEN = 2**30
_NO_PAIR = _NO_TOKEN << 32
_POSITION_MASK = 2**32 - 1
_LEAVES_PER_BATCH = 2**16
_MIN_VECTORIZED_TREES = 8


class PairRanks:
    """Maps token pairs to the merged token's rank. A token's id (rank) is its index in `tokens`."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        pairs = {
            ids[token[:split_idx]] << 32 | ids[token[split_idx:]]: rank
            for token, rank in ids.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ids and token[split_idx:] in ids
        }
        self.of_bytes = np.array([ids[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(np.fromiter(pairs, np.int64))
        self._ranks = np.array([*pairs.values(), _NO_TOKEN])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `_NO_TOKEN` for pairs that cannot be merged."""
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def of_pair(self, left: int, right: int) -> int:
        """Return the rank of a single pair, or `_NO_TOKEN` if it cannot be merged."""
        pair = left << 32 | right
        return (
            int(self._ranks[self._pairs.get_loc(pair)])
            if pair in self._pairs
            else _NO_TOKEN
        )


def merge_pieces(pieces: pa.Array, ranks: PairRanks) -> pa.Array:
    """Apply BPE merges to each piece and return its token ids, packed as little-endian uint32."""
    data, offsets = byte_view(pieces)
    lengths = np.diff(offsets)
    tokens = ranks.of_bytes[data]
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        piece_idx = np.flatnonzero(heights == height)
        batch_size = max(_LEAVES_PER_BATCH >> height, 1)
        for batch_start in range(0, len(piece_idx), batch_size):
            batch = piece_idx[batch_start : batch_start + batch_size]
            positions = ranges(offsets[batch], lengths[batch])
            leaves = ranges(np.arange(len(batch)) << height, lengths[batch])
            padded = np.full(len(batch) << height, _NO_TOKEN)
            padded[leaves] = tokens[positions]
            tokens[positions] = _SegmentTreeForest(padded, height, ranks).merge()[
                leaves
            ]
    is_active = tokens != _NO_TOKEN
    return binary_array(
        tokens[is_active].astype("<u4"), 4 * lengths_to_offsets(is_active)[offsets]
    )


class _SegmentTreeForest:
    """Equal-height segment trees stored in a single array in heap layout, one tree per piece.

    Every piece ends with at least one padding leaf, so merges never cross piece boundaries.
    """

    def __init__(self, tokens: np.ndarray, height: int, ranks: PairRanks):
        self.tokens = tokens
        self.height = height
        self.ranks = ranks
        self.leaves = size = len(tokens)
        positions = np.arange(size)
        self.next = np.roll(positions, -1)
        self.previous = np.roll(positions, 1)
        self.tree = np.empty(2 * size, np.int64)
        self.tree[size:] = ranks.of_pairs(tokens, np.roll(tokens, -1)) << 32 | positions
        for _ in range(height):
            children = self.tree[size : 2 * size]
            size //= 2
            self.tree[size : 2 * size] = np.minimum(children[::2], children[1::2])
        self.roots = np.arange(size, 2 * size)

    def merge(self) -> np.ndarray:
        """Merge until no mergeable pairs remain, and return the token that starts at each leaf."""
        roots = self.roots
        while len(roots := roots[self.tree[roots] < _NO_PAIR]) >= _MIN_VECTORIZED_TREES:
            self._merge_best(self.tree[roots], self.ranks.of_pairs, self._update_many)
        # With only a few long pieces left, vectorization overhead outweighs the speedup.
        for name in ("tree", "tokens", "next", "previous"):
            setattr(self, name, memoryview(getattr(self, name)))
        for root in roots.tolist():
            while self.tree[root] < _NO_PAIR:
                self._merge_best(self.tree[root], self.ranks.of_pair, self._update_one)
        return np.asarray(self.tokens)

    def _merge_best(self, best_pair, rank_fn, update_fn) -> None:
        """Apply the merge encoded in `best_pair`, a single root value or an array of them."""
        merged = best_pair >> 32
        left = best_pair & _POSITION_MASK
        right = self.next[left]
        prev_pos = self.previous[left]
        next_pos = self.next[right]
        self.tokens[left], self.tokens[right] = merged, _NO_TOKEN
        self.next[left], self.previous[next_pos] = next_pos, left
        update_fn(right, _NO_PAIR | right)
        update_fn(left, rank_fn(merged, self.tokens[next_pos]) << 32 | left)
        update_fn(prev_pos, rank_fn(self.tokens[prev_pos], merged) << 32 | prev_pos)

    def _update_many(self, positions: np.ndarray, values: np.ndarray) -> None:
        tree, nodes = self.tree, self.leaves + positions
        tree[nodes] = values
        for _ in range(self.height):
            np.minimum(values, tree[nodes ^ 1], out=values)
            nodes >>= 1
            tree[nodes] = values

    def _update_one(self, position: int, value: int) -> None:
        tree, node = self.tree, self.leaves + position
        tree[node] = value
        for _ in range(self.height):
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value
