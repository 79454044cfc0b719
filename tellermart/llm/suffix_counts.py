"""Next-symbol counts for each trunk context, sharded by symbol.

A shard holds all trunk counts for its symbols, so it can compute their probabilities locally.
Counts are shuffled as compressed blocks, one per text slice and destination, which costs a few
bytes per token instead of the tens that individual rows would.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tellermart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_offsets,
    mix64,
    sort_with_indices,
)
from tellermart.llm.suffix_blocks import (
    group_by_destination,
    pack_arrays,
    unpack_arrays,
)
from tellermart.llm.suffix_contexts import ROOT, ContextTree

BLOCKS_SCHEMA = "shard long, lane long, block binary"

_ENTRIES_PER_MERGE = 1 << 20


class Entries(NamedTuple):
    """Columnar (symbol, context, value) triples. ``ids`` are indices into ``symbols``."""

    symbols: np.ndarray
    ids: np.ndarray
    states: np.ndarray
    values: np.ndarray

    def pack(self) -> bytes:
        """Compress the entries, which must already be grouped by symbol."""
        runs = find_run_offsets(self.ids)
        symbols = self.symbols[self.ids[runs[:-1]]]
        return pack_arrays(symbols, np.diff(runs), self.states, self.values)

    @classmethod
    def unpack(cls, block: bytes) -> "Entries":
        """Decompress a :meth:`pack` block. Unreferenced symbols are not preserved."""
        symbols, *columns = unpack_arrays(block)
        run_lengths, states, values = (array.view(np.int64) for array in columns)
        return cls(symbols, lengths_to_segment_ids(run_lengths), states, values)


class SymbolPartitioner:
    """A hash partitioner for symbol entries that uses salting to mitigate skew.

    A shard with very frequent symbols is split into sub-partitions (lanes) in proportion to its
    share of the tokens. A symbol has at most one count per context, so the counts are small enough
    to replicate to every lane.
    """

    def __init__(self, contexts: ContextTree, n_tokens: int, n_shards: int) -> None:
        self.n_shards = n_shards
        is_unigram = contexts.depths == 1
        shards = self.shard_of(contexts.hashes[is_unigram])
        load = np.bincount(shards, contexts.least_counts[is_unigram], n_shards)
        self.lanes = 1 + (load * n_shards / max(n_tokens, 1)).astype(np.int64)
        self.first_lanes = lengths_to_offsets(self.lanes)
        self.n_lanes = int(self.first_lanes[-1])

    def deal(
        self, symbols: np.ndarray, ids: np.ndarray, salts: np.ndarray
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each (shard, lane) destination with its entries' indices, preserving input order."""
        shards = self.shard_of(symbols)[ids]
        lanes = self.first_lanes[shards]
        skewed_idx = np.flatnonzero((self.lanes > 1)[shards])
        lanes[skewed_idx] += salts[skewed_idx] % self.lanes[shards[skewed_idx]]
        for lane, idx in group_by_destination(lanes):
            yield {"shard": shards[idx[0]], "lane": lane}, idx

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard for each symbol, context or document hash."""
        return ((mix64(hashes) >> 32) * np.uint64(self.n_shards) >> 32).view(np.int64)


def sum_blocks(blocks: Iterable[bytes], n_contexts: int) -> Entries:
    """Sum values by symbol and context, merging blocks incrementally to limit memory use."""
    empty = np.empty(0, np.int64)
    buffer = [Entries(empty.view(np.uint64), empty, empty, empty)]
    n_buffered = 0
    for block in blocks:
        buffer.append(Entries.unpack(block))
        n_buffered += len(buffer[-1].ids)
        if n_buffered > max(_ENTRIES_PER_MERGE, len(buffer[0].ids)):
            buffer = [_merge_entries(buffer, n_contexts)]
            n_buffered = 0
    return _merge_entries(buffer, n_contexts)


class ShardCounts:
    """Counts of how often each symbol in a shard follows each context and each of its suffixes."""

    def __init__(self, blocks: Iterable[bytes], contexts: ContextTree) -> None:
        entries = sum_blocks(blocks, len(contexts))
        self._n_contexts = len(contexts)
        self._symbols = pd.Index(entries.symbols)
        # Here and below, append a sentinel so that lookup misses (index -1) return 0.
        self.symbol_counts = np.append(np.bincount(entries.ids, entries.values), 0)
        self._levels = {}
        for depth, suffixes in enumerate(contexts.paths, 1):
            states = suffixes[entries.states]
            keys = entries.ids * len(contexts) + states
            keys, counts = _sum_by_key(
                keys[states != ROOT], entries.values[states != ROOT]
            )
            self._levels[depth] = pd.Index(keys), np.append(counts, 0)

    def find(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's id in this shard, or -1 for unseen symbols."""
        return self._symbols.get_indexer(symbols)

    def count(self, depth: int, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the count of each (symbol, context) pair. All contexts must be at ``depth``."""
        keys, counts = self._levels[depth]
        return counts[keys.get_indexer(ids * self._n_contexts + states)]

    def seen(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol ids, contexts and counts of all pairs observed at ``depth``."""
        keys, counts = self._levels[depth]
        return *np.divmod(keys.to_numpy(), self._n_contexts), counts[:-1]


def _merge_entries(parts: list[Entries], n_contexts: int) -> Entries:
    ids, symbols = pd.factorize(
        np.concatenate([part.symbols for part in parts]), sort=True
    )
    offsets = lengths_to_offsets([len(part.symbols) for part in parts])
    keys = [
        ids[offset + part.ids] * n_contexts + part.states
        for offset, part in zip(offsets, parts)
    ]
    keys, sums = _sum_by_key(
        np.concatenate(keys), np.concatenate([part.values for part in parts])
    )
    return Entries(symbols, *np.divmod(keys, n_contexts), sums)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, order = sort_with_indices(keys)
    bounds = find_run_offsets(keys)
    return keys[bounds[:-1]], np.diff(lengths_to_offsets(values[order])[bounds])
