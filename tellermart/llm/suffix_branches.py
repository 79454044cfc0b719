"""Hash-sharded counting and scoring of the unbounded set of contexts outside a suffix tree's trunk.

A branch is a subtree: a context whose parent (the stem) is in the trunk, plus all longer contexts
that have it as a suffix. Every occurrence of a branch goes to the same shard, which counts, tests
and scores it locally. The only external input is the probability each token inherits from the stem.

The ids of a context's followers (next symbols) are sorted and delta-encoded. This is compact and
allows them to be searched without an index.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    extend_hash,
    to_list_array,
    narrowed,
    find_run_offsets,
    mix64,
    sort_with_indices,
)
from tellermart.llm.suffix_blocks import (
    Lexicon,
    group_by_destination,
    concat_columns,
    pack_arrays,
    unpack_arrays,
)
from tellermart.llm.suffix_contexts import ROOT

BRANCHES_SCHEMA = "shard long, contexts array<long>, stems array<long>, block binary"

_PREFILTER_BUCKETS = 1 << 19
# A shard's branches are fitted one bucket at a time to keep the working arrays small.
_NUM_BRANCH_BUCKETS = 8

Smoothing = Callable[..., np.ndarray]


class Sieve(NamedTuple):
    """A single-hash Bloom filter of retained contexts. False positives only cost an extra lookup.

    Until the branches are fitted, ``cells`` is None and nothing is filtered out.
    """

    cells: np.ndarray | None = None

    @classmethod
    def of(cls, branches: DataFrame) -> "Sieve":
        """Build the filter from the contexts in a branches DataFrame."""
        bucket = F.shiftrightunsigned("context", 6) % _PREFILTER_BUCKETS
        bit = F.expr("shiftleft(1L, int(context & 63))")
        contexts = branches.select(F.explode("contexts").alias("context"))
        bucket_ids, bits = contexts.groupBy(bucket).agg(F.bit_or(bit)).toArrow().columns
        bitmap = np.zeros(_PREFILTER_BUCKETS, np.int64)
        bitmap[bucket_ids.to_numpy()] = bits.to_numpy()
        return cls(bitmap.view(np.uint64))

    def reach(self, contexts: np.ndarray, stem_depths: np.ndarray) -> np.ndarray:
        """Return the length of each token's longest context that may be retained."""
        max_depths = stem_depths.astype(np.min_scalar_type(len(contexts)))
        if self.cells is None:
            return np.full_like(max_depths, len(contexts))
        for parent_depth, hashes in enumerate(contexts):
            idx = np.flatnonzero(max_depths == parent_depth)
            max_depths[idx] = (
                self.passes(hashes.take(idx)).astype(max_depths.dtype) + parent_depth
            )
        return max_depths

    def passes(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the contexts that may be retained."""
        bitmap = self.cells.astype("<u8", copy=False).view(np.uint8)
        probed_bytes = bitmap.take(((contexts >> 3) & (len(bitmap) - 1)).view(np.int64))
        return (probed_bytes >> (contexts.astype(np.uint8) & 7) & 1).view(bool)


class Occurrences(NamedTuple):
    """A shard's tokens: context hashes (one row per length), stem depths and (symbol, stem) ids."""

    contexts: np.ndarray
    stem_depths: np.ndarray
    pairs: np.ndarray


def get_branch_hashes(contexts: np.ndarray, stem_depths: np.ndarray) -> np.ndarray:
    """Return the hash of the shortest context outside the trunk for each token that has one."""
    branch_hashes = np.zeros(len(stem_depths), np.uint64)
    idx = slice(None)
    for depth, hashes in enumerate(contexts, 1):
        branch_hashes[idx] = hashes[idx]
        idx = np.flatnonzero(stem_depths == depth)
    return branch_hashes


def find_pairs_outside_lexicon(
    codes: np.ndarray, stems: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return the indices of pairs whose probability can't be derived from the lexicon's counts."""
    return np.flatnonzero((stems != ROOT) | ~lexicon.lists(codes))


class InheritedProbabilities:
    """A lookup table of P(symbol | stem) for the (symbol, stem) pairs sent to a shard.

    Lexicon words at the root come first, indexed by word id. All other pairs are read from blocks.
    """

    def __init__(
        self, blocks: Iterable[bytes], lexicon: Lexicon, root_probs: np.ndarray
    ) -> None:
        def decode_block(block: bytes) -> tuple[np.ndarray, ...]:
            codes, stems, counts, probs = unpack_arrays(block)
            return codes, narrowed(stems), narrowed(counts), probs.view(np.float64)

        size, self._lexicon = len(lexicon), lexicon
        lexicon_columns = (
            np.arange(size, dtype=np.uint64),
            np.full(size, ROOT, np.uint8),
            lexicon.counts,
        )
        parts = chain([(*lexicon_columns, root_probs)], map(decode_block, blocks))
        self._codes, self.stems, self.symbol_counts, self.probabilities = (
            concat_columns(parts, 4)
        )
        self._pairs = HashIndex(self._hashes(self._codes[size:], self.stems[size:]))

    def find(self, codes: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Look up the id of each (symbol, stem) pair."""
        pair_ids = codes.astype(np.int32)
        idx = find_pairs_outside_lexicon(codes, stems, self._lexicon)
        found = self._pairs.find(self._hashes(codes[idx], stems[idx]))
        if (found < 0).any():
            raise ValueError(
                "the documents changed between two reads; write them to a table first"
            )
        pair_ids[idx] = len(self._lexicon) + found
        return pair_ids

    def followers(
        self, tokens: Occurrences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token codes, plus the indices and keys of out-of-vocabulary (OOV) tokens.

        Each key identifies one symbol within one branch.
        """
        codes = self._codes.take(tokens.pairs)
        oov_idx = np.flatnonzero(codes >= len(self._lexicon))
        branch_hashes = get_branch_hashes(
            tokens.contexts.take(oov_idx, 1), tokens.stem_depths[oov_idx]
        )
        return codes.view(np.int64), oov_idx, extend_hash(branch_hashes, codes[oov_idx])

    def _hashes(self, codes: np.ndarray, stems: np.ndarray) -> np.ndarray:
        return extend_hash(self._lexicon.restore(codes), stems.astype(np.uint64))


class BranchCounts:
    """A shard's retained contexts and their next-symbol counts."""

    def __init__(self, blocks: Iterable[bytes], lexicon: Lexicon) -> None:
        def decode_block(block: bytes) -> tuple[np.ndarray, ...]:
            oov_keys, hashes, *stats = unpack_arrays(block)
            oov_ids = len(lexicon) + np.arange(len(oov_keys))
            return oov_keys, hashes, *map(narrowed, (oov_ids, *stats))

        oov_keys, hashes, oov_ids, *sizes, deltas, counts = concat_columns(
            map(decode_block, blocks), 7
        )
        self._contexts = HashIndex(hashes)
        self._rare = HashIndex(oov_keys)
        self._totals, self._n_followers = (size.astype(np.int64) for size in sizes)
        self._bits = (len(lexicon) + len(oov_keys)).bit_length()
        # Keys pack the context index (high bits) and follower id (low bits). The first key is 0.
        self._keys = lengths_to_offsets(deltas)
        base_keys = self._keys[lengths_to_offsets(self._n_followers)[:-1]]
        offsets = (np.arange(len(hashes)) << self._bits) - base_keys
        self._keys[1:] += np.repeat(offsets, self._n_followers)
        # Pad with a sentinel so that lookup misses return 0.
        self._rare_numbers = np.pad(oov_ids, (0, 1))
        self._counts = np.pad(counts, (1, 0))

    def refine(
        self,
        tokens: Occurrences,
        max_depths: np.ndarray,
        inherited: InheritedProbabilities,
        smooth: Smoothing,
    ) -> np.ndarray:
        """Return each token's probability given its longest retained context, up to ``max_depths``."""
        probs = inherited.probabilities.take(tokens.pairs)
        symbol_ids, oov_idx, oov_keys = inherited.followers(tokens)
        symbol_ids[oov_idx] = self._rare_numbers[self._rare.find(oov_keys)]
        for depth, hashes in enumerate(tokens.contexts, 1):
            idx = np.flatnonzero((tokens.stem_depths < depth) & (max_depths >= depth))
            nodes = self._contexts.find(hashes.take(idx))
            hits = np.flatnonzero(nodes >= 0)
            idx = idx.take(hits)
            keys, order = sort_with_indices(
                nodes.take(hits) << self._bits | symbol_ids.take(idx)
            )
            idx, nodes = idx.take(order), keys >> self._bits
            key_idx = np.searchsorted(self._keys, keys, "right") - 1
            counts = self._counts.take(key_idx) * (self._keys.take(key_idx) == keys)
            sizes = self._totals.take(nodes), self._n_followers.take(nodes)
            probs[idx] = smooth(counts.astype(np.int64), *sizes, probs.take(idx))
        return probs


def bucket_by_branch(blocks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    """Group a shard's tokens into hash buckets, keeping each branch within a single bucket."""
    buckets = {}
    for block in blocks:
        branch_hashes = get_branch_hashes(block.contexts, block.stem_depths)
        for bucket, idx in group_by_destination(
            (mix64(branch_hashes) & 0xFFFF) * _NUM_BRANCH_BUCKETS >> 16
        ):
            buckets.setdefault(bucket, []).append(
                [field.take(idx, -1) for field in block]
            )
    while buckets:
        yield Occurrences(
            *(np.concatenate(field, -1) for field in zip(*buckets.popitem()[1]))
        )


def fit_branches(
    tokens: Occurrences,
    inherited: InheritedProbabilities,
    lexicon: Lexicon,
    smooth: Smoothing,
    min_count: int,
    min_divergence: float,
) -> dict[str, pa.Array]:
    """Prune contexts by ``min_count`` and ``min_divergence``, and pack the rest into one row."""
    probs = inherited.probabilities.take(tokens.pairs)
    symbol_ids, oov_idx, oov_keys = inherited.followers(tokens)
    oov_codes, oov_keys = pd.factorize(oov_keys)
    symbol_ids[oov_idx] = len(lexicon) + oov_codes
    bits = (len(lexicon) + len(oov_keys)).bit_length()
    depths = tokens.stem_depths.astype(np.min_scalar_type(len(tokens.contexts)))
    levels = []
    for parent_depth, contexts in enumerate(tokens.contexts):
        idx = np.flatnonzero(depths == parent_depth)
        frequent_idx, nodes, totals = _find_frequent_hashes(
            contexts.take(idx), min_count
        )
        idx = idx.take(frequent_idx)
        depths[idx] = parent_depth + 1
        keys, order = sort_with_indices(nodes << bits | symbol_ids.take(idx))
        idx = idx.take(order)
        runs = find_run_offsets(keys)
        keys, counts = keys.take(runs[:-1]), np.diff(runs)
        parent_probs = probs.take(idx.take(runs[:-1]))
        bounds = find_run_offsets(keys >> bits)
        starts, n_followers = bounds[:-1], np.diff(bounds)
        sizes = np.repeat(totals, n_followers), np.repeat(n_followers, n_followers)
        context_probs = smooth(counts, *sizes, parent_probs, 1)
        gains = np.add.reduceat(counts * np.log(context_probs / parent_probs), starts)
        probs[idx] = np.repeat(context_probs, counts)
        deltas = np.diff(keys, prepend=0)
        deltas[starts] = keys[starts] & (1 << bits) - 1
        diverges = gains >= min_divergence * totals
        levels.append(
            (contexts, idx[runs[starts]], diverges, totals, n_followers, deltas, counts)
        )

    # One sample token per context is enough to identify the context's parent and stem.
    retained_idx = np.empty(0, np.intp)
    retained_levels = []
    for contexts, sample_idx, retained, totals, n_followers, deltas, counts in reversed(
        levels
    ):
        hashes = contexts[sample_idx]
        retained |= np.isin(hashes, contexts[retained_idx], kind="sort")
        retained_idx = np.append(retained_idx, sample_idx[retained])
        follower_mask = np.repeat(retained, n_followers)
        nodes = hashes[retained], totals[retained], n_followers[retained]
        retained_levels.append((*nodes, deltas[follower_mask], counts[follower_mask]))
    hashes, *stats = map(np.concatenate, zip(*retained_levels))
    stems = pd.unique(inherited.stems[tokens.pairs[retained_idx]]).astype(np.int64)
    return {
        "contexts": to_list_array(
            hashes.view(np.int64), lengths_to_offsets([len(hashes)])
        ),
        "stems": to_list_array(stems, lengths_to_offsets([len(stems)])),
        "block": pa.array([pack_arrays(oov_keys, hashes, *stats)]),
    }


def _find_frequent_hashes(
    hashes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, ids and per-id counts of hashes that occur at least ``min_count`` times.

    Bucketing by low bits gives an upper bound on each count, which prunes most hashes before
    they are factorized.
    """
    buckets = (hashes & (1 << (len(hashes) // 4).bit_length()) - 1).view(np.int64)
    idx = np.flatnonzero((np.bincount(buckets) >= min_count).take(buckets))
    ids, _ = pd.factorize(hashes.take(idx), size_hint=len(idx) // 8)
    totals = np.bincount(ids)
    is_frequent = totals >= min_count
    hits = np.flatnonzero(is_frequent.take(ids))
    return (
        idx.take(hits),
        (np.cumsum(is_frequent) - 1).take(ids.take(hits)),
        totals[is_frequent],
    )
