"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is retained if it occurs at least ``min_count`` times and its next-symbol distribution
diverges from its parent's. Each token is scored using the longest retained context preceding it.
Distributions are smoothed by discounting towards the parent's; the root uses add-one smoothing.

The most frequent contexts (the trunk) are replicated to every task, and their counts are sharded by
symbol. The remaining contexts (the branches) are stored in a table that is sharded by context hash
and grows with the corpus. Each token is shuffled to its branch's shard, where it is joined with the
probability it inherits from its stem, the longest matching trunk context.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, islice, product
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    narrowed,
    find_run_offsets,
    mix64,
    iter_sorted_groups,
    slice_text_batches,
)
from tellermart.llm.suffix_blocks import (
    Lexicon,
    group_by_destination,
    concat_columns,
    pack_arrays,
    unpack_in_batches,
)
from tellermart.llm.suffix_branches import (
    BRANCHES_SCHEMA,
    BranchCounts,
    InheritedProbabilities,
    Occurrences,
    Sieve,
    find_pairs_outside_lexicon,
    get_branch_hashes,
    fit_branches,
    bucket_by_branch,
)
from tellermart.llm.suffix_contexts import (
    BLANK,
    END,
    ROOT,
    ContextTree,
    Tokens,
    find_candidates,
    hash_contexts_in_place,
)
from tellermart.llm.suffix_counts import (
    BLOCKS_SCHEMA,
    Entries,
    SymbolPartitioner,
    ShardCounts,
    sum_blocks,
)
from tellermart.llm.suffix_steps import release_memory, materialize_step
from tellermart.llm.sums import sum_arrays
from tellermart.llm.tables import select_texts

_SHARD_BLOCKS_SCHEMA = "shard long, block binary"
_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORES_SCHEMA = ", ".join(
    ["doc_id long", *(f"{name} {dtype}" for name, dtype in _SCORE_COLUMN_TYPES.items())]
)
_PARTIAL_SCORES_SCHEMA = ", ".join(
    [
        "home int",
        "doc_id array<long>",
        *(f"{name} array<{dtype}>" for name, dtype in _SCORE_COLUMN_TYPES.items()),
    ]
)
_PARTIAL_SCORES_PER_FLUSH = 500_000
_LEXICON_WORDS = 500_000
_TOKENS_PER_BATCH = 1 << 16
_TURNS = 2
# A context that would fill this fraction of a shard on its own belongs in the trunk.
_TRUNK_FRACTION = 0.25
# Block kinds, in the order a task must process them.
_COUNTS, _INHERITED, _TOKENS = range(3)


@dataclass(frozen=True)
class TreeSettings:
    """Pruning, smoothing and sharding parameters for the suffix tree.

    ``min_divergence`` is in nats per token. ``strength`` is the token count at which a context
    begins to outweigh its parent. ``min_share`` (the corpus fraction at which a context is
    replicated to every task) and the number of shards affect only performance. During fitting, each
    task holds one shard's tokens in memory.
    """

    max_depth: int = 3
    min_share: float = 1e-5
    min_count: int = 10
    min_divergence: float = 0.01
    discount: float = 0.9
    strength: float = 50.0
    tokens_per_shard: int = 3_000_000
    max_shards: int = 20_000

    def smooth(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        n_followers: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the smoothed P(symbol | context), holding out ``left_out`` occurrences."""
        counts = counts - left_out
        backoff_mass = self.strength + self.discount * (
            n_followers - left_out * (counts == 0)
        )
        mass = np.maximum(counts - self.discount, 0) + backoff_mass * parent_probs
        return mass / (totals - left_out + self.strength)


@dataclass(frozen=True)
class TreeMetadata:
    """Tree state that every task needs besides its own shard. ``contexts`` is the trunk."""

    settings: TreeSettings
    contexts: ContextTree
    routes: SymbolPartitioner
    totals: np.ndarray
    n_followers: np.ndarray
    retained: np.ndarray

    def at_root(self, symbol_counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given symbol counts."""
        denominator = self.totals[ROOT] - left_out + self.n_followers[ROOT] + 1
        return (symbol_counts - left_out + 1) / denominator

    def inherited(
        self, blocks: Iterable[bytes], lexicon: Lexicon, left_out: int = 0
    ) -> InheritedProbabilities:
        """Build a shard's inherited probability lookup from the lexicon and ``blocks``."""
        return InheritedProbabilities(
            blocks, lexicon, self.at_root(lexicon.counts.astype(float), left_out)
        )

    def probabilities(
        self,
        counts: ShardCounts,
        ids: np.ndarray,
        states: np.ndarray,
        left_out: int = 0,
    ) -> Iterator[np.ndarray]:
        """Yield each symbol's probability at the root, then at each depth down to its state.

        Set ``left_out`` to 1 for leave-one-out estimates.
        """
        probability = self.at_root(counts.symbol_counts[ids], left_out)
        yield probability
        for depth, suffixes in enumerate(self.contexts.paths, 1):
            suffix = suffixes[states]
            stats = (
                counts.count(depth, ids, suffix),
                self.totals[suffix],
                self.n_followers[suffix],
            )
            smoothed = self.settings.smooth(*stats, probability, left_out)
            probability = np.where(suffix == ROOT, probability, smoothed)
            yield probability

    def longest_retained(self) -> np.ndarray:
        """Return the longest retained suffix of each context."""
        states = np.arange(len(self.contexts))
        for _ in range(self.contexts.max_depth):
            states = np.where(
                self.retained[states], states, self.contexts.parents[states]
            )
        return states


@dataclass(frozen=True)
class TokenRouter:
    """Assigns tokens to shards and defines their encoding for the shuffle."""

    max_depth: int
    trunk: ContextTree
    routes: SymbolPartitioner
    lexicon: Lexicon = Lexicon()
    sieve: Sieve = Sieve()

    @property
    def n_places(self) -> int:
        """The number of composite (stem, shard) keys, each encoded as a single integer."""
        return len(self.trunk) * self.routes.n_shards

    def locate(
        self, batch: pa.RecordBatch, only_requests: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each token's symbol, row index, stem, lookback and shard, in chunks.

        The lookback is the number of preceding words that may affect the score. Tokens that need no
        branch can be scored on any shard, so they are partitioned by document id. ``only_requests``
        skips tokens whose trunk probability can be derived from the lexicon.
        """
        id_hashes = _hash_doc_ids(batch["doc_id"]).view(np.uint64)
        for tokens in Tokens.in_pieces(batch):
            symbols = tokens.symbols
            row_ids = tokens.texts
            contexts = tokens.contexts(self.max_depth)
            stems = self.trunk.longest(contexts)
            if only_requests:
                idx = find_pairs_outside_lexicon(
                    self.lexicon.shorten(symbols), stems, self.lexicon
                )
                symbols = symbols[idx]
                row_ids = row_ids[idx]
                stems = stems[idx]
                contexts = contexts.take(idx, 1)
            stem_depths = self.trunk.depths.take(stems)
            lookback = self.sieve.reach(contexts, stem_depths)
            keys = get_branch_hashes(contexts, stem_depths)
            trunk_only = np.flatnonzero(lookback == stem_depths)
            keys[trunk_only] = id_hashes[row_ids[trunk_only]]
            yield symbols, row_ids, stems, lookback, self.routes.shard_of(keys)

    def receive(
        self, codes: np.ndarray, history: np.ndarray, inherited: InheritedProbabilities
    ) -> Occurrences:
        """Resolve shuffled tokens to their tree contexts. Overwrites ``history`` in place."""
        contexts = hash_contexts_in_place(history)
        stems = self.trunk.longest(contexts)
        return Occurrences(
            contexts, self.trunk.depths.take(stems), inherited.find(codes, stems)
        )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. Trunk counts and branches are tables in the shared directory."""

    shape: TreeMetadata
    dispatch: TokenRouter
    counts: DataFrame
    branches: DataFrame

    @property
    def train_tokens(self) -> int:
        """The number of tokens the tree was trained on."""
        return int(self.shape.totals[ROOT])


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree on all tokens of all rows. With empty input, it gives every text probability 1.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each
    text. Tokens are identified by 64-bit hashes.
    """
    texts = select_texts(documents)
    trunk_threshold = max(
        settings.min_count, ceil(_TRUNK_FRACTION * settings.tokens_per_shard)
    )
    contexts, n_tokens = find_candidates(
        texts, settings.max_depth, settings.min_share, trunk_threshold
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        max(ceil(n_tokens / settings.tokens_per_shard), cores), settings.max_shards
    )
    routes = SymbolPartitioner(contexts, n_tokens, n_shards)
    dispatch = TokenRouter(settings.max_depth, contexts, routes)
    partial_counts = texts.mapInArrow(partial(_count_slices, dispatch), BLOCKS_SCHEMA)
    lanes = materialize_step(
        _shuffle_blocks({_TOKENS: partial_counts}, "lane", routes.n_lanes).mapInArrow(
            partial(_count_lanes, dispatch), f"{BLOCKS_SCHEMA}, by_place binary"
        )
    )
    counts = lanes.drop("by_place")
    shards = counts.repartitionById(routes.n_shards, F.col("shard").cast("int"))
    totals, n_followers = _sum_over_shards(
        shards, contexts, partial(_count_followers, contexts), 2
    )
    is_frequent = totals >= settings.min_count
    shape = TreeMetadata(settings, contexts, routes, totals, n_followers, is_frequent)
    dispatch = replace(dispatch, lexicon=_lexicon(shards, dispatch))

    requests = lanes.select("shard", "lane", F.col("by_place").alias("block"))
    blocks_by_kind = {
        _INHERITED: _compute_inherited_probabilities(
            requests, counts, shape, dispatch, left_out=1
        ),
        _TOKENS: texts.mapInArrow(
            partial(_route_training_tokens, dispatch), _SHARD_BLOCKS_SCHEMA
        ),
    }
    fit_partition = partial(_fit_shards, shape, dispatch)
    branches = materialize_step(
        _shuffle_blocks(blocks_by_kind, "shard", n_shards).mapInArrow(
            fit_partition, BRANCHES_SCHEMA
        )
    )

    [gains] = _sum_over_shards(shards, contexts, partial(_compute_kl_gains, shape), 1)
    retained = is_frequent & (gains >= settings.min_divergence * totals)
    [stems] = branches.select(F.explode("stems")).distinct().toArrow().columns
    retained[stems.to_numpy()] = True
    for _ in range(contexts.max_depth):
        retained[contexts.parents[retained]] = True
    dispatch = replace(dispatch, sieve=Sieve.of(branches))
    return SuffixTree(replace(shape, retained=retained), dispatch, counts, branches)


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute ``score``, the base-10 log probability of the full text, for each ``doc_id``.

    Also returns ``base_score`` (the unigram log probability), ``n_tokens``, ``n_known`` (the number
    of in-vocabulary tokens) and ``perplexity``.

    A null or empty text counts as one end token. Rows with the same id, including a null id, are
    aggregated into one document. Other columns are ignored, and empty input yields no rows.

    Scores are eagerly materialized to scratch tables. Documents are split into sequential passes by
    id hash, so only one pass's shuffle data is on disk at a time.
    """
    texts = select_texts(documents)
    pass_id = F.pmod(F.xxhash64("doc_id"), _TURNS)
    scores = [
        materialize_step(_compute_scores(texts.where(pass_id == i), tree))
        for i in range(_TURNS)
    ]
    return reduce(DataFrame.unionByName, scores)


def _compute_scores(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    shape, dispatch = tree.shape, tree.dispatch
    requests = texts.mapInArrow(
        partial(_build_inheritance_requests, dispatch), BLOCKS_SCHEMA
    )
    blocks_by_kind = {
        _COUNTS: tree.branches.select("shard", "block"),
        _INHERITED: _compute_inherited_probabilities(
            requests, tree.counts, shape, dispatch
        ),
        _TOKENS: texts.mapInArrow(
            partial(_route_scoring_tokens, dispatch), _SHARD_BLOCKS_SCHEMA
        ),
    }
    return (
        _shuffle_blocks(blocks_by_kind, "shard", shape.routes.n_shards)
        .mapInArrow(partial(_score_shards, shape, dispatch), _PARTIAL_SCORES_SCHEMA)
        .repartitionById(shape.routes.n_shards, "home")
        .mapInArrow(_sum_partial_scores, _SCORES_SCHEMA)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMN_TYPES))
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def _shuffle_blocks(
    blocks_by_kind: dict[int, DataFrame], key: str, n_partitions: int
) -> DataFrame:
    """Union the blocks, repartition by ``key`` and sort each partition by key and kind."""
    tagged_dfs = [
        df.withColumn("kind", F.lit(kind)) for kind, df in blocks_by_kind.items()
    ]
    blocks = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return blocks.repartitionById(
        n_partitions, F.col(key).cast("int")
    ).sortWithinPartitions(key, "kind")


def _count_slices(
    dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count symbols per (stem, shard). The counts double as inherited probability requests."""
    return (
        _count_places(dispatch, dispatch.locate(batch))
        for batch in slice_text_batches(batches)
    )


def _build_inheritance_requests(
    dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (symbol, stem, shard) requests for inherited probabilities the lexicon can't supply."""
    for batch in slice_text_batches(batches):
        yield _count_places(dispatch, dispatch.locate(batch, only_requests=True))


def _count_places(
    dispatch: TokenRouter, chunks: Iterable[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    """Count routed tokens by (symbol, stem, shard) and pack the counts into one block per lane."""
    n_shards = dispatch.routes.n_shards
    keyed_chunks = (
        (symbols, stems * n_shards + shards) for symbols, _, stems, _, shards in chunks
    )
    symbols, stem_shard_keys = concat_columns(keyed_chunks, 2)
    ids, symbols = pd.factorize(symbols, size_hint=len(symbols) // 4)
    keys, counts = np.unique(
        ids * dispatch.n_places + stem_shard_keys, return_counts=True
    )
    ids = keys // dispatch.n_places
    stem_shard_keys = keys - ids * dispatch.n_places
    codes = dispatch.lexicon.shorten(symbols)
    rows = []
    for destination, idx in dispatch.routes.deal(symbols, ids, salts=stem_shard_keys):
        entries = Entries(codes, ids[idx], stem_shard_keys[idx], counts[idx])
        rows.append(destination | {"block": entries.pack()})
    return pa.RecordBatch.from_pylist(rows)


def _count_lanes(
    dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard, lane), rows in iter_sorted_groups(batches, "shard", "lane"):
        by_stem_shard = sum_blocks((row["block"] for row in rows), dispatch.n_places)
        by_stem = by_stem_shard._replace(
            states=by_stem_shard.states // dispatch.routes.n_shards
        )
        block = sum_blocks([by_stem.pack()], len(dispatch.trunk)).pack()
        row = {
            "shard": shard,
            "lane": lane,
            "block": block,
            "by_place": by_stem_shard.pack(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _lexicon(shards: DataFrame, dispatch: TokenRouter) -> Lexicon:
    """Build a lexicon from the most frequent symbols in each shard."""
    top_k = ceil(_LEXICON_WORDS / dispatch.routes.n_shards)

    def select_top_symbols(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in iter_sorted_groups(batches, "shard"):
            entries = sum_blocks((row["block"] for row in rows), len(dispatch.trunk))
            counts = np.bincount(entries.ids, entries.values)
            top = np.argsort(-counts)[:top_k]
            yield pa.record_batch(
                {"symbol": entries.symbols[top].view(np.int64), "n": counts[top]}
            )

    words = (
        shards.sortWithinPartitions("shard")
        .mapInArrow(select_top_symbols, "symbol long, n double")
        .toArrow()
    )
    symbols, counts = words.sort_by([("n", "descending")]).columns
    return Lexicon(symbols.to_numpy().view(np.uint64), counts.to_numpy())


def _sum_over_shards(
    shards: DataFrame,
    contexts: ContextTree,
    stats_fn: Callable[[ShardCounts], np.ndarray],
    n_stats: int,
) -> np.ndarray:
    """Apply ``stats_fn`` to each shard and sum the resulting ``n_stats`` values per context."""

    def compute_shard_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, rows in iter_sorted_groups(batches, "shard"):
            yield stats_fn(ShardCounts((row["block"] for row in rows), contexts))

    return sum_arrays(
        shards.sortWithinPartitions("shard"),
        compute_shard_stats,
        (n_stats, len(contexts)),
    )


def _count_followers(contexts: ContextTree, counts: ShardCounts) -> np.ndarray:
    """Count the total and distinct tokens that follow each context."""
    stats = np.zeros((2, len(contexts)))
    stats[:, ROOT] = counts.symbol_counts.sum(), np.count_nonzero(counts.symbol_counts)
    for depth in range(1, contexts.max_depth + 1):
        _, states, pair_counts = counts.seen(depth)
        stats += [
            np.bincount(states, weights, len(contexts))
            for weights in (pair_counts, None)
        ]
    return stats


def _compute_kl_gains(shape: TreeMetadata, counts: ShardCounts) -> np.ndarray:
    """Return each context's count times its Kullback-Leibler divergence from its parent.

    Uses leave-one-out estimates, since sparse counts would otherwise always look divergent.
    """
    gains = np.zeros(len(shape.contexts))
    for depth in range(1, shape.contexts.max_depth + 1):
        ids, states, pair_counts = counts.seen(depth)
        by_depth = shape.probabilities(counts, ids, states, left_out=1)
        parent_probs, context_probs = islice(by_depth, depth - 1, depth + 1)
        gains += np.bincount(
            states, pair_counts * np.log(context_probs / parent_probs), len(gains)
        )
    return gains


def _compute_inherited_probabilities(
    requests: DataFrame,
    counts: DataFrame,
    shape: TreeMetadata,
    dispatch: TokenRouter,
    left_out: int = 0,
) -> DataFrame:
    """Compute trunk probabilities for the (symbol, stem) pairs that each shard needs."""
    replicated_counts = counts.mapInArrow(
        partial(_replicate_to_lanes, shape.routes), BLOCKS_SCHEMA
    )
    lanes = _shuffle_blocks(
        {_COUNTS: replicated_counts, _TOKENS: requests}, "lane", shape.routes.n_lanes
    )
    return lanes.mapInArrow(
        partial(_emit_inherited_blocks, shape, dispatch, left_out), _SHARD_BLOCKS_SCHEMA
    )


def _replicate_to_lanes(
    routes: SymbolPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, rows in iter_sorted_groups(batches, "shard"):
        for row, lane in product(rows, range(*routes.first_lanes[shard : shard + 2])):
            yield pa.RecordBatch.from_pylist([row | {"lane": lane}])


def _emit_inherited_blocks(
    shape: TreeMetadata,
    dispatch: TokenRouter,
    left_out: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    longest_retained = shape.longest_retained()
    for _, rows in iter_sorted_groups(batches, "lane"):
        counts = ShardCounts([], shape.contexts)
        for kind, group in groupby(rows, itemgetter("kind")):
            blocks = (row["block"] for row in group)
            if kind == _COUNTS:
                counts = ShardCounts(blocks, shape.contexts)
                continue
            codes, positions, stem_shard_keys, _ = sum_blocks(blocks, dispatch.n_places)
            symbols = dispatch.lexicon.restore(codes)
            codes = dispatch.lexicon.shorten(symbols).take(positions)
            stems = stem_shard_keys // shape.routes.n_shards
            idx = find_pairs_outside_lexicon(codes, stems, dispatch.lexicon)
            ids, stems = counts.find(symbols)[positions[idx]], stems[idx]
            *_, probabilities = shape.probabilities(
                counts, ids, longest_retained[stems], left_out
            )
            columns = (
                codes[idx],
                stems,
                counts.symbol_counts[ids].astype(np.int64),
                probabilities,
            )
            yield from _pack_shard_blocks(
                (shard, [column[group_idx] for column in columns])
                for shard, group_idx in group_by_destination(
                    stem_shard_keys[idx] - stems * shape.routes.n_shards
                )
            )


def _pack_shard_blocks(
    shard_arrays: Iterable[tuple[int, list[np.ndarray]]],
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one serialized block per shard, or nothing if the input is empty."""
    rows = [
        {"shard": shard, "block": pack_arrays(*arrays)}
        for shard, arrays in shard_arrays
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _build_lagged_views(
    codes: np.ndarray, row_ids: np.ndarray, max_depth: int
) -> list[np.ndarray]:
    """Left-pad each text with ``max_depth`` end tokens and return one view per lag, starting at 0.

    In every view, a token's index is its original index plus ``max_depth`` times its row index.
    """
    padded = np.insert(codes, np.repeat(find_run_offsets(row_ids)[:-1], max_depth), END)
    return [padded[max_depth - lag :] for lag in range(max_depth + 1)]


def _route_training_tokens(
    dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each token that belongs to a branch to its shard, along with its preceding words."""
    depth = dispatch.max_depth
    sentinel_shard = dispatch.routes.n_shards

    def encode_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for symbols, row_ids, stems, _, shards in dispatch.locate(batch):
            shards[dispatch.trunk.depths.take(stems) == depth] = sentinel_shard
            yield dispatch.lexicon.shorten(symbols), narrowed(row_ids), narrowed(shards)

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
        codes, row_ids, shards = concat_columns(encode_chunks(batch), 3)
        lagged_views = _build_lagged_views(codes, row_ids, depth)
        for shard, idx in group_by_destination(shards):
            if shard != sentinel_shard:
                padded_idx = idx + depth * row_ids.take(idx).astype(np.intp)
                yield shard, [words.take(padded_idx) for words in lagged_views]

    for batch in slice_text_batches(batches):
        yield from _pack_shard_blocks(split_by_shard(batch))


def _fit_shards(
    shape: TreeMetadata, dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settings = shape.settings
    lexicon = dispatch.lexicon
    fit_args = lexicon, settings.smooth, settings.min_count, settings.min_divergence
    for shard, rows in iter_sorted_groups(batches, "shard"):
        inherited_blocks = []
        for kind, group in groupby(rows, itemgetter("kind")):
            blocks = (row["block"] for row in group)
            if kind == _INHERITED:
                inherited_blocks = list(blocks)
                continue
            inherited = shape.inherited(inherited_blocks, lexicon, left_out=1)
            tokens = (
                dispatch.receive(
                    codes, np.stack([*map(lexicon.restore, history_codes)]), inherited
                )
                for codes, *history_codes in unpack_in_batches(
                    blocks, _TOKENS_PER_BATCH // 4
                )
            )
            for bucket in bucket_by_branch(tokens):
                yield pa.record_batch(
                    {"shard": [shard]} | fit_branches(bucket, inherited, *fit_args)
                )
    release_memory()


def _route_scoring_tokens(
    dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each token to its shard, with its document id and the words in its lookback window."""

    def encode_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for symbols, row_ids, _, lookback, shards in dispatch.locate(batch):
            yield dispatch.lexicon.shorten(symbols), lookback, narrowed(
                row_ids
            ), narrowed(shards)

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
        codes, lookbacks, row_ids, shards = concat_columns(encode_chunks(batch), 4)
        codes, *history = _build_lagged_views(codes, row_ids, dispatch.max_depth)
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        is_null_id = batch["doc_id"].is_null().cast(pa.int64()).to_numpy()
        for shard, idx in group_by_destination(shards):
            lookback, rows = lookbacks.take(idx), row_ids.take(idx)
            padded_idx, offsets = idx + dispatch.max_depth * rows.astype(
                np.intp
            ), find_run_offsets(rows)
            history_codes = [
                words.take(padded_idx.compress(lookback > lag))
                for lag, words in enumerate(history)
            ]
            doc_columns = (
                doc_ids[rows[offsets[:-1]]],
                is_null_id[rows[offsets[:-1]]],
                np.diff(offsets),
            )
            yield shard, [
                *doc_columns,
                lookback.astype(np.uint64),
                codes.take(padded_idx),
                *history_codes,
            ]

    for batch in slice_text_batches(batches):
        yield from _pack_shard_blocks(split_by_shard(batch))


def _score_shards(
    shape: TreeMetadata, dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a shard's tokens, flushing partial document sums as one row per output partition."""
    buffer, n_buffered = [], 0
    for partial_scores in _compute_partial_scores(shape, dispatch, batches):
        buffer.append(partial_scores)
        n_buffered += partial_scores.num_rows
        if n_buffered >= _PARTIAL_SCORES_PER_FLUSH:
            yield _group_by_output_partition(
                pa.concat_batches(buffer), shape.routes.n_shards
            )
            buffer, n_buffered = [], 0
    if buffer:
        yield _group_by_output_partition(
            pa.concat_batches(buffer), shape.routes.n_shards
        )


def _compute_partial_scores(
    shape: TreeMetadata, dispatch: TokenRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = dispatch.lexicon
    for _, rows in iter_sorted_groups(batches, "shard"):
        branches = BranchCounts([], lexicon)
        inherited_blocks = []
        for kind, group in groupby(rows, itemgetter("kind")):
            blocks = (row["block"] for row in group)
            if kind == _COUNTS:
                branches = BranchCounts(blocks, lexicon)
            elif kind == _INHERITED:
                inherited_blocks = list(blocks)
            else:
                inherited = shape.inherited(inherited_blocks, lexicon)
                for request in unpack_in_batches(blocks, _TOKENS_PER_BATCH):
                    yield _score_request(shape, dispatch, branches, inherited, request)


def _score_request(
    shape: TreeMetadata,
    dispatch: TokenRouter,
    branches: BranchCounts,
    inherited: InheritedProbabilities,
    request: list,
) -> pa.RecordBatch:
    doc_ids, is_null_id, lengths, lookback, codes, *history_codes = request
    lookback = narrowed(lookback)
    history = np.full((len(history_codes), len(codes)), BLANK)
    for lag, words in enumerate(history_codes):
        history[lag][np.flatnonzero(lookback > lag)] = dispatch.lexicon.restore(words)
    tokens = dispatch.receive(codes, history, inherited)
    symbol_counts = inherited.symbol_counts.take(tokens.pairs).astype(float)
    probabilities = branches.refine(tokens, lookback, inherited, shape.settings.smooth)
    doc_starts = lengths_to_offsets(lengths.view(np.int64))[:-1]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids.view(np.int64), mask=is_null_id.astype(bool)),
            "n_tokens": lengths.view(np.int64),
            "n_known": np.add.reduceat(symbol_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(shape.at_root(symbol_counts)), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
    )


def _group_by_output_partition(
    scores: pa.RecordBatch, n_partitions: int
) -> pa.RecordBatch:
    partition_ids = ((_hash_doc_ids(scores["doc_id"]) >> 32) % n_partitions).astype(
        np.int32
    )
    order = np.argsort(partition_ids, kind="stable")
    offsets = find_run_offsets(partition_ids[order])
    lists = [to_list_array(column.take(order), offsets) for column in scores.columns]
    return pa.record_batch(
        [partition_ids[order[offsets[:-1]]], *lists], ["home", *scores.schema.names]
    )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.table(
            {name: batch[name].flatten() for name in ("doc_id", *_SCORE_COLUMN_TYPES)}
        )
        sums = scores.group_by("doc_id", use_threads=False).aggregate(
            [(x, "sum") for x in _SCORE_COLUMN_TYPES]
        )
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in _SCORE_COLUMN_TYPES}
        ).to_batches()


def _hash_doc_ids(doc_ids: pa.Array) -> np.ndarray:
    return mix64(doc_ids.fill_null(0).to_numpy().view(np.uint64)).view(np.int64)
