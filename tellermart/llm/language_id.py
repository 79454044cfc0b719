"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams with TF-IDF weights. Each task trains on its partition of a sample with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 penalty leaves most weights at
zero, and the optimiser states are averaged after each epoch. Probabilities are then calibrated by
temperature scaling on held-out documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    to_list_array,
    find_run_offsets,
    iter_sorted_groups,
    slice_text_batches,
)
from tellermart.llm.sampling import bounded_sample
from tellermart.llm.sums import sum_arrays
from tellermart.llm.tables import select_texts
from tellermart.llm.words import SPACE, normalize_characters
from tellermart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
# Limit the rows per slice so that a row index and a feature index pack into 32 bits.
_SLICE_BYTES = 256 << 10
_HASH_MULTIPLIER = np.uint32(2654435761)
_MIN_ROW_COST = 200
_CALIBRATION_MODULUS = 8
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The sample has at most ``sample_bytes`` of text per language."""

    max_ngram: int = 4
    sample_bytes: int = 4_000_000
    epochs: int = 2
    workers: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Only the non-zero rows of the feature-by-language weights are stored."""

    languages: list[str]
    max_ngram: int
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


class _SparseVectors(NamedTuple):
    """The sparse feature vectors of a batch of texts, in coordinate (COO) format."""

    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray


def fit_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights and the temperature are fitted
    on a bounded sample of each language. If no rows qualify, the model has no languages.
    """
    labelled = select_texts(documents, F.col("lang").cast("string")).where(
        F.isnotnull("lang") & _has_letter()
    )
    row_cost = F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_COST))
    sample = materialize(
        bounded_sample(labelled, "lang", row_cost, settings.sample_bytes)
    )
    languages = sorted(
        row.lang for row in sample.select("lang").distinct().head(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    idf = _inverse_document_frequencies(labelled, settings.max_ngram)
    untrained_model = LanguageModel(
        languages, settings.max_ngram, idf, np.empty(0, int), np.empty((0, 0))
    )
    if not languages:
        return untrained_model
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    model = _train(sample.where(~is_holdout), untrained_model, settings)
    return replace(
        model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
    )


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns ``doc_id``, ``lang_pred`` and its probability ``score``. Null texts and texts with no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    by language name. Every input row produces an output row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """
    logits = F.col("logits")
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, x: acc + F.exp((x - max_logit) / model.temperature),
    )
    labels = F.lit(model.languages).cast("array<string>")
    can_predict = F.col("has_letter") & (F.size(logits) > 0)
    language = F.when(
        can_predict, F.get(labels, F.array_position(logits, max_logit).cast("int") - 1)
    )
    return _with_logits(
        select_texts(documents, _has_letter().alias("has_letter")), model
    ).select(
        "doc_id",
        language.otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(can_predict, 1 / sum_exp).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array, max_ngram: int) -> _SparseVectors:
    """Count the hashed character n-grams in each text, left-padding the text with spaces."""
    codes, offsets = normalize_characters(texts)
    lengths = np.diff(offsets)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    keys = np.empty((max_ngram, len(codes)), np.uint32)
    ngram_hashes = np.zeros_like(codes)
    for lag in range(max_ngram):
        ngram_hashes = (
            (ngram_hashes ^ (ngram_hashes >> 15)) + codes
        ) * _HASH_MULTIPLIER
        keys[lag] = row_prefixes | (ngram_hashes >> (32 - _FEATURE_BITS))
        codes = np.roll(codes, 1)
        codes[offsets[:-1][lengths > 0]] = SPACE
    keys = np.sort(keys, axis=None)
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]].astype(np.intp)
    return _SparseVectors(
        distinct_keys >> _FEATURE_BITS,
        distinct_keys & (_N_FEATURES - 1),
        np.diff(run_offsets),
    )


def _tf_idf(texts: pa.Array, model: LanguageModel) -> _SparseVectors:
    """Compute L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    counts = _count_ngrams(texts, model.max_ngram)
    values = (1 + np.log(counts.values)) * model.idf[counts.features]
    norms = np.sqrt(np.bincount(counts.texts, values * values))
    return counts._replace(values=values / norms[counts.texts])


def _inverse_document_frequencies(texts: DataFrame, max_ngram: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        doc_counts = np.zeros(_N_FEATURES + 1)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            features = _count_ngrams(batch["text"], max_ngram).features
            doc_counts[:-1] += np.bincount(features, minlength=_N_FEATURES)
            doc_counts[-1] += batch.num_rows
        yield doc_counts

    doc_counts = sum_arrays(texts.select("text"), count_documents, (_N_FEATURES + 1,))
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _train(
    sample: DataFrame, model: LanguageModel, settings: TrainingSettings
) -> LanguageModel:
    state = np.zeros((2, _N_FEATURES, len(model.languages)), np.float32)
    for epoch in range(settings.epochs):
        shuffle_key = F.xxhash64(F.lit(epoch), "text")
        partitioned = (
            sample.select(
                "text",
                "lang",
                F.pmod(shuffle_key, F.lit(settings.workers)).alias("worker"),
            )
            .repartitionById(settings.workers, F.col("worker").cast("int"))
            .sortWithinPartitions("worker", shuffle_key, "lang")
        )
        total_delta = sum_arrays(
            partitioned,
            partial(_train_ftrl_partition, model, settings, state),
            state.shape,
        )
        state = state + (total_delta / settings.workers).astype(np.float32)
    weights = _solve_ftrl_weights(*state, settings)
    features = np.flatnonzero(weights.any(axis=1))
    return replace(model, features=features, weights=weights[features])


def _solve_ftrl_weights(
    linear_term: np.ndarray, grad_sq_sum: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights minimising the cumulative linearised loss plus the elastic-net penalty."""
    soft_thresholded = np.sign(linear_term) * np.maximum(
        np.abs(linear_term) - settings.l1, 0
    )
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sum)) / settings.alpha + settings.l2
    )


def _train_ftrl_partition(
    model: LanguageModel,
    settings: TrainingSettings,
    start: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Apply one FTRL update per document and yield each worker's state delta from ``start``."""
    for _, rows in iter_sorted_groups(batches, "worker"):
        state = start.copy()
        for row in rows:
            _, features, values = _tf_idf(pa.array([row["text"]]), model)
            linear_term, grad_sq_sum = state[:, features]
            weights = _solve_ftrl_weights(linear_term, grad_sq_sum, settings)
            errors = np.exp(_log_softmax(values @ weights))
            errors[model.languages.index(row["lang"])] -= 1
            gradient = np.outer(values, errors)
            new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / settings.alpha
            state[:, features] = (
                linear_term + gradient - sigma * weights,
                new_grad_sq_sum,
            )
        yield state - start


def _calibrate_temperature(documents: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Labels are smoothed as if one extra document were misclassified. Otherwise, a perfectly
    classified sample would drive the temperature towards 0.
    """
    scored = _with_logits(documents.select("text", "lang"), model).toArrow()
    if not scored.num_rows:
        return 1.0
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(scored.num_rows, -1)
    one_hot_labels = scored["lang"].to_numpy()[:, None] == np.array(
        model.languages, object
    )
    targets = one_hot_labels + 1 / one_hot_labels.size
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _with_logits(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` column with a ``logits`` array holding one value per language."""

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_to_row = np.full(_N_FEATURES, -1)
        feature_to_row[model.features] = np.arange(len(model.features))
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            vectors = _tf_idf(batch["text"], model)
            active_indices = np.flatnonzero(feature_to_row[vectors.features] >= 0)
            text_indices, features, values = (
                column[active_indices] for column in vectors
            )
            weight_rows = feature_to_row[features]
            logits = np.zeros((batch.num_rows, len(model.languages)))
            for lang_index, weights in enumerate(model.weights.T):
                logits[:, lang_index] = np.bincount(
                    text_indices, weights[weight_rows] * values, batch.num_rows
                )
            logits_array = to_list_array(
                logits.ravel(), np.arange(batch.num_rows + 1) * logits.shape[1]
            )
            yield batch.drop_columns(["text"]).append_column("logits", logits_array)

    return texts.mapInArrow(
        compute_logits, f"{texts.drop('text').schema.toDDL()}, logits array<double>"
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
