"""Tests for toxicity scoring on held-out texts. The insults are synthetic."""

import random
from collections import Counter
from math import exp, log

import pytest

from tellermart.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = [*generate_text("vocabulary", 200).split(), *["eat", "mud"] * 10]
INSULTS = ["grobnik", "grobniks", "grobnish", "eat mud"]


def generate_comment(seed, is_toxic, length=60):
    rng = random.Random(seed)
    tokens = (
        " ".join(rng.choices(VOCABULARY, k=length)).replace("eat mud", "eat it").split()
    )
    for _ in range(is_toxic * length // 20):
        tokens.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    train_df = with_conflicting_columns(
        documents(
            spark, [*(generate_comment(*row) for row in label_rows), *EDGE_CASE_TEXTS]
        )
    )
    edge_case_labels = [
        (0, 0),
        (400, 0),
        (401, 1),
        (402, None),
        (403, 7),
        (None, 1),
        (9_999, 0),
        (9_998, 0),
    ]
    return fit_toxicity_model(train_df, labels(spark, label_rows + edge_case_labels))


def scores(spark, model, texts):
    rows_by_id = collect_by_id(
        score_toxicity(with_conflicting_columns(documents(spark, texts)), model)
    )
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


def test_classifies_held_out_texts(spark, model):
    actual = scores(
        spark, model, [generate_comment(seed, seed % 2) for seed in range(1_000, 1_200)]
    )
    assert sum(score >= 0.7 for score in actual[1::2]) >= 97
    assert max(actual[0::2]) < 0.7


def test_detects_toxic_phrases_and_unseen_inflections_without_length_bias(spark, model):
    non_toxic = generate_comment("plain", False, 20)
    texts = [
        f"{non_toxic} {suffix}"
        for suffix in ("EAT, mud!", "grobnikery", "mud eat", "unheard")
    ]
    texts += [
        generate_comment("long", True, 200_000),
        generate_comment("long", False, 200_000),
    ]
    assert [score >= 0.7 for score in scores(spark, model, texts)] == [1, 1, 0, 0, 1, 0]


def test_next_token_probabilities_sum_to_one_per_class(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcd" if n % 2 else "abce", k=15)) for n in range(80)
    ]
    labels_df = labels(spark, ((n, n % 2) for n in range(80)))
    small_model = fit_toxicity_model(
        documents(spark, texts), labels_df, ToxicitySettings(min_documents=5)
    )
    continuations_df = documents(
        spark, [f"a d {token}" for token in ["", *"abcde", "new"]]
    )
    context, *continuations = (
        score_toxicity(continuations_df, small_model).orderBy("doc_id").collect()
    )
    for column in ("ordinary_likelihood", "toxic_likelihood"):
        assert sum(
            exp(3 * row[column] - 2 * context[column]) for row in continuations
        ) == pytest.approx(1)


def kneser_ney_mean_log_likelihood(train_texts, text, order, discount):
    """Compute a text's mean log-likelihood from the definition of interpolated Kneser-Ney."""

    def extract_ngrams(line):
        tokens = ["^"] * (order - 1) + line.split()
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    counts = {
        order: Counter(ngram for line in train_texts for ngram in extract_ngrams(line))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff_term = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_term) / sum(
            successor_counts
        )

    return sum(log(compute_probability(ngram)) for ngram in extract_ngrams(text)) / len(
        text.split()
    )


@pytest.mark.parametrize("order", [1, 3])
def test_classes_with_identical_tokens_match_reference_kneser_ney(spark, order):
    rng = random.Random(4)
    lines = [" ".join(rng.choices("abcdefg", k=12)) for _ in range(10)]
    texts = [line + suffix for line in lines for suffix in ("", ".", "!", "?")]
    labels_df = labels(spark, ((n, n % 2) for n in range(len(texts))))
    settings = ToxicitySettings(order=order)
    neutral_model = fit_toxicity_model(documents(spark, texts), labels_df, settings)
    unseen_text = f"{lines[0]} new a a g"
    [row] = score_toxicity(documents(spark, [unseen_text]), neutral_model).collect()
    expected = kneser_ney_mean_log_likelihood(
        lines * 4, unseen_text, order, settings.discount
    )
    assert [row.ordinary_likelihood, row.toxic_likelihood] == pytest.approx(
        [expected] * 2
    )


def test_score_equals_prior_for_texts_without_words(spark, model):
    assert scores(spark, model, [None, "", "?!"]) == pytest.approx([102 / 406] * 3)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    df = documents(spark, [(1, "grobnik"), (1, "grobnik"), (None, "grobnik")])
    actual = Counter(
        (row.doc_id, row.score > 0.7) for row in score_toxicity(df, model).collect()
    )
    assert actual == {(1, True): 2, (None, True): 1}
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(("n_labels", "prior"), [(0, 1 / 2), (8, 1 / 10)])
def test_score_equals_prior_when_a_class_is_missing(spark, n_labels, prior):
    texts = [generate_comment(seed, False) for seed in range(8)]
    labels_df = labels(spark, ((doc_id, 0) for doc_id in range(n_labels)))
    prior_only_model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert scores(spark, prior_only_model, texts) == pytest.approx([prior] * 8)
