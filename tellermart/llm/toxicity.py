"""Toxicity as the likelihood ratio of two interpolated Kneser-Ney models, toxic and non-toxic.

Both models are built on the pooled Kneser-Ney counts of the two classes. An n-gram's count is split
between them by its per-class document frequency, to the extent that this differs significantly from
what its context and suffix predict. Rare and neutral n-grams back off to that shared prediction, so
sampling noise between the classes doesn't accumulate in the score.

Tokens are subword pieces, so that inflected and compounded insults share their first token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    extend_hash,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    slice_text_batches,
)
from tellermart.llm.sampling import bounded_sample
from tellermart.llm.tables import select_texts
from tellermart.llm.words import SPACE, normalize_characters
from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize

_SLICE_BYTES = 1 << 20
_CALIBRATION_FOLDS = 4
_CANDIDATE_SHIFTS = np.linspace(-6, 6, 241)
_SHIFT_PRIOR_STDDEV = 2.0
_NOTHING, _START = np.uint64(0), np.uint64(1)
# One pass collects counts for two fits: the whole sample, and the part not held out for calibration.
_FITS = ("whole", "part")
_COUNT_COLUMNS = [f"{fit}_count" for fit in _FITS]
_STAT_COLUMNS = [
    *_COUNT_COLUMNS,
    *(f"{fit}_{label}" for fit in _FITS for label in ("ordinary", "toxic")),
]
_NGRAMS_SCHEMA = ", ".join(
    ["tokens array<long>", *(f"{name} long" for name in _STAT_COLUMNS)]
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. Training uses at most ``sample_documents`` and ``sample_bytes`` per class.

    The minimum document frequency is ``min_documents`` for unigrams and one more for longer n-grams.
    At a G statistic of ``even_evidence``, an n-gram's observed and backoff class shares have equal weight.
    A score is the posterior for a text of ``nominal_tokens`` with the same mean log-likelihood ratio.
    """

    order: int = 3
    piece_characters: int = 5
    discount: float = 0.75
    min_documents: int = 2
    even_evidence: float = 12.0
    nominal_tokens: int = 300
    sample_documents: int = 10_000
    sample_bytes: int = 8_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models in backoff form, with one row per class: non-toxic, then toxic.

    ``grams`` holds the n-gram hashes, starting with the empty context. ``unknown`` is the base
    probability that is scaled by the empty context's backoff weight. ``shift`` calibrates the log-odds.
    """

    settings: ToxicitySettings
    grams: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray
    unknown: float
    prior_log_odds: float
    shift: float = 0.0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents whose ``toxic`` label is 0 or 1.

    A document or text with conflicting labels counts once, as toxic. Other labels and null ids are
    ignored. If a class has no text, the two models are identical and scores equal the prior.
    """
    valid_labels = materialize(
        labels.where(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, "toxic", F.lit(1), settings.sample_documents)
    )
    distinct_texts = materialize(
        select_texts(documents)
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sample = bounded_sample(
        distinct_texts, "toxic", F.octet_length("text"), settings.sample_bytes
    )
    prior_log_odds = float(
        np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    counts = _count_frequent_ngrams(sample.withColumn("in_part", ~is_holdout), settings)
    full_model, calibration_model = (
        _estimate_model(
            _build_ngram_entries(counts, fit, settings), settings, prior_log_odds
        )
        for fit in _FITS
    )
    return replace(
        full_model,
        shift=_fit_calibration_shift(sample.where(is_holdout), calibration_model),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a toxicity ``score`` from 0 to 1, and the score's components.

    The components are ``n_tokens`` and the text's mean log-likelihood per token under each model.
    A text that is null or has no letter or digit scores the prior. Duplicate rows and rows with a
    null id are each scored. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, n_tokens long, ordinary_likelihood double, toxic_likelihood double"
    scored = select_texts(documents).mapInArrow(
        partial(_mean_log_likelihoods, model), schema
    )
    return scored.withColumn("score", 1 / (1 + F.exp(-_log_odds(model))))


def _log_odds(model: ToxicityModel) -> Column:
    log_ratio = F.col("toxic_likelihood") - F.col("ordinary_likelihood")
    evidence = model.shift + model.settings.nominal_tokens * log_ratio
    return model.prior_log_odds + F.when(F.col("n_tokens") > 0, evidence).otherwise(0)


def _fit_calibration_shift(holdout: DataFrame, model: ToxicityModel) -> float:
    """Return the shift that minimizes holdout cross-entropy, shrunk toward 0 for small holdout sets.

    Unseen toxic texts contain out-of-vocabulary insults, so their likelihood ratios are biased low.
    """
    scored = score_toxicity(holdout, model).join(holdout.drop("text"), "doc_id")
    logits, labels = map(
        np.asarray, scored.select(_log_odds(model), "toxic").toArrow().columns
    )
    if len(set(labels)) < 2:
        return 0.0
    # The sample is capped per class, so reweight the classes to match their priors.
    class_priors = _normalize(np.exp([0, model.prior_log_odds]))
    weights = (class_priors * len(labels) / np.bincount(labels))[labels]
    losses = (
        np.logaddexp(0, (1 - 2 * labels) * (logits + _CANDIDATE_SHIFTS[:, None]))
        @ weights
    )
    return float(
        _CANDIDATE_SHIFTS[
            np.argmin(losses + (_CANDIDATE_SHIFTS / _SHIFT_PRIOR_STDDEV) ** 2 / 2)
        ]
    )


def _build_token_windows(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index, and a column of the token and its context, most recent first.

    Each text begins with a start token, which is only used as context.
    """
    code_points, text_offsets = normalize_characters(texts)
    word_ends = np.flatnonzero(code_points == SPACE)
    word_lengths = np.diff(word_ends, prepend=-1) - 1
    width = settings.piece_characters
    n_pieces = -(-word_lengths // width)
    word_ids = lengths_to_segment_ids(n_pieces)
    starts = (word_ends - word_lengths)[word_ids] + width * concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    ends = word_ends[word_ids]
    piece_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        piece_hashes = extend_hash(
            piece_hashes, code_points[np.minimum(starts + offset, ends)]
        )

    piece_offsets = np.searchsorted(starts, text_offsets)
    tokens = np.insert(mix64(piece_hashes), piece_offsets[:-1], _START)
    is_start = tokens == _START
    windows = [tokens]
    for _ in range(1, settings.order):
        windows.append(np.where(is_start, _START, np.roll(windows[-1], 1)))
    return lengths_to_segment_ids(np.diff(piece_offsets) + 1), np.stack(windows)


def _hash_ngrams(windows: np.ndarray) -> list[np.ndarray]:
    """Hash the trailing n-gram of each window, for every n from 0 to the window size."""
    return list(
        accumulate(windows, extend_hash, initial=np.full(windows.shape[1], _NOTHING))
    )


def _count_ngrams(
    settings: ToxicitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per slice. They are emitted as sorted token lists, which compress, unlike hashes."""
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        text_ids, windows = _build_token_windows(batch["text"], settings)
        is_token = windows[0] != _START
        text_ids = text_ids[is_token]
        windows = windows[:, is_token]
        for size, hashes in enumerate(_hash_ngrams(windows)[1:], 1):
            sort_idx = np.lexsort(windows[:size][::-1])
            starts = find_run_offsets(hashes[sort_idx])[:-1]
            tokens = windows[:size, sort_idx[starts]].T.ravel().view(np.int64)
            ngrams = to_list_array(tokens, size * np.arange(len(starts) + 1))
            yield pa.record_batch(
                {
                    "tokens": ngrams,
                    **_aggregate_ngram_stats(batch, text_ids[sort_idx], starts),
                }
            )


def _aggregate_ngram_stats(
    batch: pa.RecordBatch, text_ids: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each n-gram's occurrence count and per-class document frequency.

    ``starts`` holds the offset of each n-gram's run. ``text_ids`` must be sorted within each run.
    """
    is_toxic, is_train = (
        np.asarray(batch[name], bool)[text_ids] for name in ("toxic", "in_part")
    )
    is_new_doc = np.diff(text_ids, prepend=-1) != 0
    is_new_doc[starts] = True
    masks = {}
    for fit, in_fit in zip(_FITS, (np.ones_like(is_train), is_train)):
        masks[f"{fit}_count"] = in_fit
        masks[f"{fit}_ordinary"] = in_fit & is_new_doc & ~is_toxic
        masks[f"{fit}_toxic"] = in_fit & is_new_doc & is_toxic
    return {
        name: np.add.reduceat(masks[name], starts, dtype=np.int64)
        for name in _STAT_COLUMNS
    }


def _count_frequent_ngrams(sample: DataFrame, settings: ToxicitySettings) -> pa.Table:
    """Return Kneser-Ney counts and context totals for n-grams that meet the minimum document frequency.

    Lower orders use the continuation count: the number of distinct tokens that precede the n-gram.
    """
    parallelism = sample.sparkSession.sparkContext.defaultParallelism
    ngrams = materialize(
        sample.repartition(parallelism)
        .mapInArrow(partial(_count_ngrams, settings), _NGRAMS_SCHEMA)
        .groupBy("tokens")
        .agg(*(F.sum(name).alias(name) for name in _STAT_COLUMNS))
    )
    size = F.size("tokens")
    suffix = F.slice("tokens", 1, size - 1)
    context = F.slice("tokens", 2, size - 1)
    highest_order = ngrams.where(size == settings.order)
    continuation_counts = (
        ngrams.where(size > 1)
        .groupBy(suffix.alias("tokens"))
        .agg(*(F.count_if(F.col(name) > 0).alias(name) for name in _COUNT_COLUMNS))
    )
    context_totals = (
        continuation_counts.union(highest_order.select(*continuation_counts.columns))
        .groupBy(context.alias("context"))
        .agg(*(F.sum(f"{fit}_count").alias(f"{fit}_total") for fit in _FITS))
    )
    lower_orders = (
        ngrams.where(size < settings.order)
        .drop(*_COUNT_COLUMNS)
        .join(continuation_counts, "tokens")
    )
    min_doc_freq = settings.min_documents + (size > 1).cast("int")
    is_frequent = F.col("whole_ordinary") + F.col("whole_toxic") >= min_doc_freq
    frequent = (
        highest_order.unionByName(lower_orders)
        .where(is_frequent)
        .withColumn("context", context)
    )
    return lookup(frequent, context_totals, "context").drop("context").toArrow()


def _build_ngram_entries(
    counts: pa.Table, fit: str, settings: ToxicitySettings
) -> pd.DataFrame:
    """Return the counts for one fit, with the hashes of each n-gram, its suffix and its context."""
    levels = []
    for size in range(1, settings.order + 1):
        rows = counts.filter(pc.equal(pc.list_value_length(counts["tokens"]), size))
        windows = (
            pc.list_flatten(rows["tokens"])
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, size)
            .T
        )
        parts = {"gram": windows, "suffix": windows[:-1], "context": windows[1:]}
        level = pd.DataFrame(
            {
                name: _hash_ngrams(part)[-1].view(np.int64)
                for name, part in parts.items()
            }
            | {
                x: rows[f"{fit}_{x}"].to_numpy()
                for x in ("count", "ordinary", "toxic", "total")
            }
        )
        is_frequent = level["ordinary"] + level["toxic"] >= settings.min_documents + (
            size > 1
        )
        levels.append(level[is_frequent].assign(size=size).sort_values("gram"))
    return pd.concat(levels)


def _estimate_model(
    counts: pd.DataFrame, settings: ToxicitySettings, prior_log_odds: float
) -> ToxicityModel:
    index = pd.Index(
        pd.unique(np.concatenate([[0], counts["gram"], counts["context"]]))
    )
    unigrams = counts[counts["size"] == 1]
    unknown_prob = 1 / (len(unigrams) + 1)
    class_totals = unigrams[["ordinary", "toxic"]].to_numpy().sum(axis=0) + 1
    shares = np.repeat(class_totals[:, None] / class_totals.sum(), len(index), axis=1)
    probabilities = np.full_like(shares, unknown_prob)
    backoffs = np.ones_like(shares)
    contexts = np.zeros(len(index), int)
    has_both_classes = class_totals.min() > 1
    g_midpoint = settings.even_evidence if has_both_classes else np.inf

    for _, level in counts.groupby("size"):
        ngram, suffix, context = (
            index.get_indexer(level[x]) for x in ("gram", "suffix", "context")
        )
        doc_freqs = level[["ordinary", "toxic"]].to_numpy().T
        contexts[ngram] = context
        expected = shares[:, context] * shares[:, suffix] / shares[:, contexts[suffix]]
        shares[:, ngram] = _interpolate_class_shares(
            doc_freqs, _normalize(expected), g_midpoint
        )
        discounted = level["count"].to_numpy() - settings.discount
        backoff_mass = (
            level["total"].to_numpy() - np.bincount(context, discounted)[context]
        )
        for share, probability, backoff in zip(shares, probabilities, backoffs):
            class_mass = discounted * share[ngram]
            class_backoff_mass = backoff_mass * share[context]
            total = np.bincount(context, class_mass)[context] + class_backoff_mass
            probability[ngram] = (
                class_mass + class_backoff_mass * probability[suffix]
            ) / total
            backoff[context] = class_backoff_mass / total
    hashes = index.to_numpy().view(np.uint64)
    return ToxicityModel(
        settings, hashes, probabilities, backoffs, unknown_prob, prior_log_odds
    )


def _interpolate_class_shares(
    doc_freqs: np.ndarray, backoff: np.ndarray, g_midpoint: float
) -> np.ndarray:
    """Interpolate backoff and observed class shares, weighted by a G-test of their difference."""
    n_docs = doc_freqs.sum(axis=0)
    g_statistic = 2 * (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / (n_docs * backoff))
    ).sum(axis=0)
    weight = 1 / (1 + np.exp((g_midpoint - g_statistic) / 2))
    return _normalize((doc_freqs + backoff) ** weight * backoff ** (1 - weight))


def _normalize(shares: np.ndarray) -> np.ndarray:
    return shares / shares.sum(axis=0)


def _mean_log_likelihoods(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(model.grams)
    # Pad with a trailing 0 for lookup misses, which have index -1.
    log_probabilities = np.pad(np.log(model.probabilities), ((0, 0), (0, 1)))
    log_backoffs = np.pad(np.log(model.backoffs), ((0, 0), (0, 1)))
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        text_ids, windows = _build_token_windows(batch["text"], model.settings)
        hashes = _hash_ngrams(windows)
        indices = [np.zeros_like(text_ids), *map(index.get_indexer, hashes[1:])]
        is_token = hashes[1] != _START
        n_tokens = np.bincount(text_ids) - 1
        means = []
        for log_probability, log_backoff in zip(log_probabilities, log_backoffs):
            log_likelihood = np.log(model.unknown)
            for lower_order_idx, ngram_idx in zip(indices, indices[1:]):
                backed_off = log_likelihood + np.roll(log_backoff[lower_order_idx], 1)
                log_likelihood = np.where(
                    ngram_idx >= 0, log_probability[ngram_idx], backed_off
                )
            means.append(
                np.bincount(text_ids, log_likelihood * is_token)
                / np.maximum(n_tokens, 1)
            )
        names = ["doc_id", "n_tokens", "ordinary_likelihood", "toxic_likelihood"]
        yield pa.record_batch([batch["doc_id"], n_tokens, *means], names)
