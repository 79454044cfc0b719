"""Tokenize texts and build a suffix tree's trunk: the contexts too frequent for a single shard.

Each accounts for a minimum share of the corpus, so the trunk fits in every task's memory. Trunk
membership only determines where a context is counted, not whether it is tested or retained.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    HashIndex,
    extend_hash,
    narrowed,
    lengths_to_segment_ids,
    find_run_offsets,
    slice_text_batches,
)
from tellermart.llm.suffix_steps import materialize_step
from tellermart.llm.words import hash_words

ROOT = 0
# End-of-text token. Also pads the context before the first word.
END = np.uint64(1)
# Placeholder for a word beyond the relevant context length. Never occurs in a real context.
BLANK = np.uint64(0)

# Fraction of the minimum share that a context must exceed within a slice to be emitted.
_REPORT_THRESHOLD_RATIO = 0.75
_SURPLUS_SCHEMA = "depth long, context long, parent long, surplus double"
# Slices are processed in chunks of this size to keep the working arrays small.
_PIECE_BYTES = 1 << 17


class Tokens(NamedTuple):
    """Tokenized texts: the ``symbols``, each token's row index, and each text's start offset."""

    symbols: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def in_pieces(cls, batch: pa.RecordBatch) -> Iterator["Tokens"]:
        """Yield chunks of whole texts, each text tokenized as 64-bit word hashes plus ``END``."""
        first_row = 0
        for chunk in slice_text_batches([batch], _PIECE_BYTES):
            words, bounds = hash_words(chunk["text"])
            row_ids = first_row + lengths_to_segment_ids(np.diff(bounds) + 1)
            starts = bounds[:-1] + np.arange(chunk.num_rows)
            yield cls(np.insert(words, bounds[1:], END), row_ids, starts)
            first_row += chunk.num_rows

    def contexts(self, max_depth: int) -> np.ndarray:
        """Hash the n tokens preceding each token, for n from 1 to ``max_depth``."""
        history = np.empty((max_depth, len(self.symbols)), np.uint64)
        prev_row = self.symbols
        for row in history:
            row[1:] = prev_row[:-1]
            row[self.firsts] = END
            prev_row = row
        return hash_contexts_in_place(history)


def hash_contexts_in_place(history: np.ndarray) -> np.ndarray:
    """Convert one row of symbols per lag into one row of hashes per context length, in place."""
    for row in range(1, len(history)):
        history[row] = extend_hash(history[row - 1], history[row])
    return history


class ContextTree:
    """A tree of contexts with ids in depth order. A context's parent omits its oldest token."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("depth", "ascending"), ("context", "ascending")])
        self.depths = narrowed(np.append(0, rows["depth"].to_numpy()))
        self.hashes = np.append(0, rows["context"].to_numpy()).view(np.uint64)
        self.least_counts = np.append(0, rows["surplus"].to_numpy())
        parents = np.append(0, rows["parent"].to_numpy()).view(np.uint64)
        self._index = HashIndex(self.hashes)
        self.parents = self._index.find(parents)
        self.max_depth = int(self.depths[-1])
        self.paths = self._paths()

    def __len__(self) -> int:
        return len(self.depths)

    def longest(self, contexts: np.ndarray) -> np.ndarray:
        """Return the id of the longest matching context immediately before each token."""
        states = np.full(contexts.shape[1], ROOT)
        active_idx = np.arange(len(states))
        for context in contexts[: self.max_depth]:
            found = self._index.find(context.take(active_idx))
            hits = np.flatnonzero(found >= 0)
            active_idx = active_idx[hits]
            states[active_idx] = found[hits]
        return states

    def _paths(self) -> list[np.ndarray]:
        """Return each context's suffix at every length from 1, or ``ROOT`` if it is too short."""
        paths, suffix = [], np.arange(len(self))
        for depth in range(self.max_depth, 0, -1):
            suffix = np.where(self.depths[suffix] > depth, self.parents[suffix], suffix)
            paths.insert(0, np.where(self.depths >= depth, suffix, ROOT))
        return paths


def find_candidates(
    texts: DataFrame, max_depth: int, min_share: float, min_count: int
) -> tuple[ContextTree, int]:
    """Return a superset of the frequent contexts (heavy hitters) and the total token count.

    Each slice emits only a context's surplus: its count above three quarters of the minimum share
    of that slice. A frequent context's surpluses sum to at least the remaining quarter, which at
    most ``4 / min_share`` contexts of each length can reach. Rare contexts are never shuffled.
    """
    map_fn = partial(_compute_surpluses, max_depth, _REPORT_THRESHOLD_RATIO * min_share)
    totals = materialize_step(
        texts.mapInArrow(map_fn, _SURPLUS_SCHEMA)
        .groupBy("depth", "context", "parent")
        .agg(F.sum("surplus").alias("surplus"))
    )
    n_tokens = int(
        sum(row.surplus for row in totals.where(F.col("depth") == 0).collect())
    )
    min_surplus = (
        max(min_share * n_tokens, min_count)
        - _REPORT_THRESHOLD_RATIO * min_share * n_tokens
    )
    frequent = totals.where((F.col("depth") > 0) & (F.ceil("surplus") >= min_surplus))
    return ContextTree(frequent.toArrow()), n_tokens


def _compute_surpluses(
    max_depth: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        by_depth = np.hstack(
            [tokens.contexts(max_depth) for tokens in Tokens.in_pieces(batch)]
        )
        by_depth, n_tokens = by_depth.view(np.int64), float(by_depth.shape[1])
        yield pa.record_batch(
            {"depth": [0], "context": [0], "parent": [0], "surplus": [n_tokens]}
        )
        active_idx = np.arange(by_depth.shape[1])
        parents = np.zeros_like(active_idx)
        for depth, hashes in enumerate(by_depth, 1):
            contexts = hashes[active_idx]
            sorted_contexts = np.sort(contexts)
            runs = find_run_offsets(sorted_contexts)
            surplus = np.diff(runs) - share * n_tokens
            candidates = sorted_contexts[runs[:-1][surplus > 0]]
            found = pd.Index(candidates).get_indexer(contexts)
            # A context is never more frequent than its parent, so only these tokens need extending.
            hits = np.flatnonzero(found >= 0)
            parent = np.empty_like(candidates)
            parent[found[hits]] = parents[hits]
            yield pa.record_batch(
                {
                    "depth": np.full(len(candidates), depth),
                    "context": candidates,
                    "parent": parent,
                    "surplus": surplus[surplus > 0],
                }
            )
            active_idx = active_idx[hits]
            parents = contexts[hits]
