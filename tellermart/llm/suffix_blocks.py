"""Compact binary encoding of arrays and words for shuffling suffix tree data."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from tellermart.llm.arrays import HashIndex, narrowed, find_run_offsets
from tellermart.llm.suffix_contexts import BLANK, END

_LARGE_VALUE_THRESHOLD = (1 << 24) - 1


class Lexicon:
    """Dictionary encoding for common words, most frequent first. Other words keep their hashes.

    ``counts`` holds each word's frequency in the training texts, indexed by word id.
    """

    def __init__(
        self,
        symbols: np.ndarray = np.empty(0, np.uint64),
        counts: np.ndarray = np.empty(0),
    ) -> None:
        self._index = HashIndex(np.concatenate([[BLANK, END], symbols[symbols > END]]))
        self.counts = narrowed(
            np.append([0, 0], counts[symbols > END]).astype(np.int64)
        )

    def __len__(self) -> int:
        return len(self.counts)

    def lists(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that are ids of words in the lexicon."""
        return (codes > END) & (codes < len(self))

    def shorten(self, symbols: np.ndarray) -> np.ndarray:
        """Encode symbols as ids, leaving out-of-vocabulary (OOV) symbols unchanged."""
        ids = self._index.find(symbols)
        codes = ids.view(np.uint64)
        oov_idx = np.flatnonzero(ids < 0)
        codes[oov_idx] = symbols[oov_idx]
        return codes

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """Decode the output of :meth:`shorten` back into symbols."""
        symbols = self._index.hashes.take(codes.view(np.int64), mode="clip")
        oov_idx = np.flatnonzero(codes >= len(self))
        symbols[oov_idx] = codes[oov_idx]
        return symbols


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 64-bit values, splitting small values into byte planes."""
    header, parts = [len(arrays)], []
    for array in arrays:
        values = array.view(np.uint64)
        small, large_idx = values.astype(np.uint32) + 1, np.flatnonzero(
            values >= _LARGE_VALUE_THRESHOLD
        )
        small[large_idx] = 0
        shifts = range(0, int(small.max(initial=0)).bit_length(), 8)
        header += [len(values), len(shifts)]
        parts += [
            *((small >> shift).astype(np.uint8) for shift in reversed(shifts)),
            values[large_idx],
        ]
    parts.insert(0, np.array(header, "<u8"))
    stream = zstandard.ZstdCompressor(1).compressobj(sum(x.nbytes for x in parts))
    packed = []
    for part in parts:
        # Start a new zstd block so that each part gets its own entropy coding.
        if part.size:
            packed.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            packed.append(stream.compress(part.tobytes()))
    return b"".join([*packed, stream.flush()])


def unpack_arrays(block: bytes) -> list[np.ndarray]:
    """Decompress a :func:`pack_arrays` block, reinterpreting the values as unsigned integers."""
    content = zstandard.decompress(block)
    header = np.frombuffer(
        content, "<u8", 1 + 2 * int.from_bytes(content[:8], "little")
    )
    arrays, offset = [], header.nbytes
    for length, n_planes in header[1:].reshape(-1, 2).tolist():
        small = np.zeros(length, np.uint32)
        for _ in range(n_planes):
            small <<= 8
            small |= np.frombuffer(content, np.uint8, length, offset)
            offset += length
        values = np.subtract(small, 1, dtype=np.uint64)
        large_idx = np.flatnonzero(small == 0)
        values[large_idx] = np.frombuffer(content, "<u8", len(large_idx), offset)
        arrays.append(values)
        offset += 8 * len(large_idx)
    return arrays


def unpack_in_batches(
    blocks: Iterable[bytes], min_values: int
) -> Iterator[list[np.ndarray]]:
    """Unpack blocks with the same layout and concatenate their arrays into batches.

    A batch is yielded once its blocks' longest arrays total ``min_values``, or the input ends.
    """
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(unpack_arrays(block))
        n_buffered += max(map(len, buffer[-1]))
        if n_buffered >= min_values:
            yield concat_columns(buffer, len(buffer[0]))
            buffer, n_buffered = [], 0
    if buffer:
        yield concat_columns(buffer, len(buffer[0]))


def concat_columns(
    parts: Iterable[Sequence[np.ndarray]], n_columns: int
) -> list[np.ndarray]:
    """Concatenate the parts column by column, releasing each column's chunks once it is built."""
    columns = list(zip(*parts)) or [[np.empty(0, np.uint64)]] * n_columns
    return [np.concatenate(columns.pop(0)) for _ in range(n_columns)]


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with its indices in ascending order."""
    keys = narrowed(destinations)
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(find_run_offsets(keys[order])):
        yield int(keys[order[start]]), order[start:stop]
