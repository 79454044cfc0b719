"""NumPy and Arrow helpers for vectorised text processing."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

_INSERT_BATCH_SIZE = 1 << 16
# Keep the load factor of small indexes low, so that most lookups need only one probe.
_MIN_SLOT_BITS = 13

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            max_stop = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            )
            stop = max(max_stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Lazily group the rows of a partition that is already sorted by ``keys``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, itemgetter(*keys))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and the offsets of a string array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative integer keys in ascending order, along with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudo-random permutation of uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def extend_hash(sequence: np.ndarray, element: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence with the hash of an element appended to it."""
    return (sequence ^ (sequence >> 29)) * _GOLDEN_RATIO + element


class HashIndex:
    """Maps distinct 64-bit hashes to positions, using far less memory than a pandas index."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._bits = max((2 * len(hashes) + 1).bit_length(), _MIN_SLOT_BITS)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        for start in range(0, len(hashes), _INSERT_BATCH_SIZE):
            self._insert(np.arange(start, min(start + _INSERT_BATCH_SIZE, len(hashes))))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if it is not in the index."""
        positions = self._slots.take(self._slot_of(hashes, 0)).astype(np.intp)
        if not len(self.hashes):
            return positions
        pending = np.flatnonzero(
            (positions >= 0) & (self.hashes.take(positions) != hashes)
        )
        probe = 1
        while len(pending):
            pending_hashes = hashes.take(pending)
            positions[pending] = entries = self._slots.take(
                self._slot_of(pending_hashes, probe)
            )
            pending = pending.compress(
                (entries >= 0) & (self.hashes.take(entries) != pending_hashes)
            )
            probe += 1
        return positions

    def _insert(self, pending: np.ndarray) -> None:
        probe = 0
        while len(pending):
            slots = self._slot_of(self.hashes[pending], probe)
            entries = self._slots[slots]
            self._slots[slots] = np.where(entries < 0, pending, entries)
            pending = pending[self._slots[slots] != pending]
            probe = probe + 1

    def _slot_of(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        """Return the slot of each hash for the given probe number, using quadratic probing.

        Probing always terminates: steps of 1, 2, 3 and so on visit every slot, and more than half
        of the slots are free.
        """
        base_slots = (hashes * _GOLDEN_RATIO >> 64 - self._bits).view(np.int64)
        return (
            (base_slots + probe * (probe + 1) // 2) & (len(self._slots) - 1)
            if probe
            else base_slots
        )
