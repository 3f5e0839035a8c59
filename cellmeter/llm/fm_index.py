"""An FM-index over a single shard, with vectorized batch search."""

import numpy as np

from cellmeter.llm.arrays import lengths_to_offsets
from cellmeter.llm.suffix_array import suffix_array


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each of `positions`."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    This leaves the symbols stably sorted at the leaf level, so traversing from a position to the
    leaves gives a symbol's rank at that position plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map `positions` to leaf positions for `symbols` (default: the symbols at `positions`)."""
        for level, bits in enumerate(self._levels):
            go_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of symbols from 1 to `alphabet_size` - 1, as a wavelet tree.

    A row is an index into the suffix array. The suffix array is sampled: only the entries for
    every `sample_rate`-th text position are stored.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_positions = suffix_array(text)
        is_sampled = suffix_positions % sample_rate == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_positions - 1], alphabet_size)
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_positions[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search phrases given as ranges of `symbols`; return (first rows, row counts)."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (n_matched < lengths))
            prev_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            for bound in (low, high):
                bound[active] = self._transform.sorted_rank(bound[active], prev_symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of `rows` by LF-mapping each until it reaches a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
