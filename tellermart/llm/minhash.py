"""Word shingling, circulant MinHash signatures, and exact Jaccard clustering within a tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tellermart.llm.arrays import (
    extend_hash,
    lengths_to_segment_ids,
    find_run_offsets,
    mix64,
)
from tellermart.llm.words import split_words

_SHINGLES_PER_STEP = 512
_COLUMNS_PER_STEP = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    padding = shingle_size - 1
    word_hashes = words.vocabulary_hashes()[words.ids]
    padded = np.insert(word_hashes, np.repeat(words.text_bounds[1:], padding), 0)
    shingles = padded[: len(padded) - padding]
    for shift in range(1, shingle_size):
        shingles = extend_hash(shingles, padded[shift:][: len(shingles)])
    starts = words.text_bounds[:-1] + padding * np.arange(len(texts))
    counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield sorted_shingles[find_run_offsets(sorted_shingles)[:-1]]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from two permutations.

    Each set is treated as a sparse binary vector indexed by the high bits of its shingle hashes.
    The first permutation shuffles these indices. Signature value k is their minimum under the
    second permutation, circularly shifted by k positions.
    """

    def __init__(self, bands: int, rows: int, dimension_bits: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        self._shape = (bands, rows)
        self._dropped_bits = 64 - dimension_bits
        self.initial = rng.permutation(1 << dimension_bits).astype(np.uint32)
        self.circulant = rng.permutation(1 << dimension_bits).astype(np.uint32)
        # An index's values for all shifts are contiguous, so a single read fetches them.
        wrapped = np.concatenate([self.circulant, self.circulant[: bands * rows - 1]])
        self._under_all_shifts = sliding_window_view(wrapped, bands * rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a set's MinHash signature of ``bands * rows`` values.

        Two signatures match at each position with probability equal to the Jaccard similarity.
        """
        indices = self.initial[shingles >> self._dropped_bits]
        min_hashes = np.full(
            self._under_all_shifts.shape[1], len(self.circulant), np.uint32
        )
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            values = self._under_all_shifts[indices[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's number and values."""
        bands, rows = self._shape
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        banded_signatures = signatures.reshape(len(sets), bands, rows)
        keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
        for row in range(rows):
            keys = extend_hash(keys, banded_signatures[:, :, row])
        return keys.view(np.int64)


def cluster_by_jaccard(sets: list[np.ndarray], threshold_percent: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold_percent``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as ``A @ A.T`` on the shared-shingle incidence matrix."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    rows = lengths_to_segment_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = lengths_to_segment_ids(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sets), len(sets)))
    block_offsets = find_run_offsets(columns // _COLUMNS_PER_STEP)
    for start, stop in zip(block_offsets[:-1], block_offsets[1:]):
        block_columns = columns[start:stop] % _COLUMNS_PER_STEP
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], block_columns] = 1
        intersections += incidence @ incidence.T
    return intersections
