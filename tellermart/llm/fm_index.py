"""A word-level FM-index over one shard of documents (Ferragina and Manzini, 2000).

All methods are vectorised, so searching a whole benchmark takes a few hundred array operations.
"""

import numpy as np

from tellermart.llm.arrays import lengths_to_offsets, find_run_offsets

SEPARATOR = 0
SAMPLE_RATE = 16


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude, Navarro and Ordóñez, 2015)."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for shift in reversed(range(alphabet_size.bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((1 << shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_offsets = find_run_offsets(symbols)[:-1]
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for bit, level in self._levels:
            positions = _descend(level, positions, symbols & bit != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            is_set = level.at(positions)
            symbols += bit * is_set
            positions = _descend(level, positions, is_set)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """An index of concatenated documents, each encoded as positive symbols plus a separator.

    Neither the text nor the full suffix array is stored: only the Burrows-Wheeler transform in a
    wavelet tree, and suffix array samples at document starts and multiples of ``sample_rate``.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_sampled = (suffix_array % sample_rate == 0) | (bwt == SEPARATOR)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(bwt)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's suffix array range (first row, row count) using backward search.

        Phrase ``i`` is ``symbols[ends[i] - lengths[i] : ends[i]]``. Symbols that don't occur in the
        text must be passed as ``SEPARATOR``, which matches nothing.
        """
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self._first_rows[-1]
        active = np.arange(len(ends))
        match_length = 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            next_ranges = self._first_rows[symbol] + self._transform.rank(
                symbol, ranges[:, active]
            )
            next_ranges[:, symbol == SEPARATOR] = 0
            ranges[:, active] = next_ranges
            active = active[
                (next_ranges[0] < next_ranges[1]) & (lengths[active] > match_length)
            ]
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[active[is_sampled]] = samples + steps
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, ordering separators by their position.

    Uses prefix doubling: each round doubles the prefix length and sorts only the tied suffixes.
    """
    text_length = len(text)
    suffix_array = np.empty(text_length, np.int64)
    ranks = np.empty(text_length, np.int64)
    slots = suffixes = np.arange(text_length)
    keys = np.where(text == SEPARATOR, slots - text_length, text)
    prefix_length = 1
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        suffix_array[slots] = suffixes
        group_offsets = find_run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(slots[group_offsets[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        slots = slots.compress(is_tied)
        suffixes = suffixes.compress(is_tied)
        keys = ranks[suffixes] * text_length + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _descend(level: BitVector, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
    ones_before = level.rank(positions)
    return np.where(is_set, level.zeros + ones_before, positions - ones_before)
