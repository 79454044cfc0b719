"""Test language identification on held-out texts in synthetic languages."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellermart.llm.language_id import (
    TrainingSettings,
    fit_language_model,
    predict_languages,
)
from tellermart.llm.sampling import bounded_sample
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = {
    "aa": "aaeeilmnrst",
    "bb": "aeioouklnst",
    "cc": "абвгдеж",
    "dd": "日本語文字",
}


def make_corpus(spark, seeds, num_words=30, noise=0):
    rows = [
        (generate_text(seed, num_words, alphabet), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]
    noisy_labels = {
        i: rows[i - 1][1] for i in range(len(rows)) if noise and i // 4 % noise == 0
    }
    labels = [noisy_labels.get(i, lang) for i, (_, lang) in enumerate(rows)]
    return documents(spark, [text for text, _ in rows], lang=labels)


def compute_accuracy_and_confidence(docs_df, model):
    predictions_df = predict_languages(docs_df, model).join(docs_df, "doc_id")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    return predictions_df.agg(F.avg(is_correct), F.avg("score")).first()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(with_conflicting_columns(make_corpus(spark, range(60))))


def test_predicts_language_of_held_out_texts(spark, model):
    accuracy, confidence = compute_accuracy_and_confidence(
        make_corpus(spark, range(100, 150), 12), model
    )
    assert accuracy >= 0.98 and 0.8 < confidence <= 1


def test_calibrated_confidence_approximates_accuracy(spark):
    noisy_model = fit_language_model(make_corpus(spark, range(400), noise=4))
    accuracy, confidence = compute_accuracy_and_confidence(
        make_corpus(spark, range(400, 600), noise=4), noisy_model
    )
    assert noisy_model.temperature != 1
    assert accuracy > 0.7 and confidence == pytest.approx(accuracy, abs=0.07)


def test_stronger_l1_penalty_gives_sparser_weights(spark, model):
    sparse_model = fit_language_model(
        make_corpus(spark, range(60)), replace(TrainingSettings(), l1=0.3)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    mixed_text = f"{generate_text(1, 3_000, ALPHABETS['dd'])} {generate_text(1, 150_000, ALPHABETS['aa'])}"
    short_text = generate_text(2, 3, ALPHABETS["bb"])
    docs_df = with_conflicting_columns(
        documents(spark, [mixed_text, short_text, "", short_text.upper()])
    )
    predictions = collect_by_id(predict_languages(docs_df.coalesce(1), model))
    assert predictions[0].lang_pred == "aa"
    assert predictions[1][1:] == predictions[3][1:]


def test_handles_texts_without_letters_duplicate_rows_and_null_ids(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀́"),
        (4, "жаба"),
        (4, "жаба"),
        (None, "жаба"),
    ]
    predictions = predict_languages(documents(spark, rows), model).collect()
    assert Counter(
        (row.doc_id, row.lang_pred, row.score > 0) for row in predictions
    ) == {
        **{(doc_id, "und", False): 1 for doc_id in (1, 2, 3)},
        (4, "cc", True): 2,
        (None, "cc", True): 1,
    }
    assert predict_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("lang", "result"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_fits_with_zero_or_one_language(spark, lang, result):
    docs_df = documents(spark, ["some text", None], lang=[lang, "zz"])
    assert (
        collect_by_id(predict_languages(docs_df, fit_language_model(docs_df)))[0][1:]
        == result
    )


def test_bounded_sample_respects_budget_and_keeps_all_rows_of_small_classes(spark):
    label = F.when(F.col("id") < 50, "rare").otherwise("hot").alias("kind")
    df = spark.range(100_000).select(F.col("id").alias("doc_id"), label)
    sample_df = bounded_sample(df, "kind", F.lit(10), 5_000)
    class_counts = dict(sample_df.groupBy("kind").count().collect())
    assert class_counts["rare"] == 50 and 470 <= class_counts["hot"] <= 500
    repartitioned_sample_df = bounded_sample(
        df.repartition(5), "kind", F.lit(10), 5_000
    )
    assert sorted(repartitioned_sample_df.collect()) == sorted(sample_df.collect())
