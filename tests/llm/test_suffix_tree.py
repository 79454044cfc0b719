"""Tests for the sharded suffix tree against a dictionary-based reference implementation."""

import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from math import log, log10

import pyarrow as pa
import pytest

from tellermart.llm import suffix_tree
from tellermart.llm.suffix_counts import sum_blocks
from tellermart.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    words,
)

SETTINGS = TreeSettings(min_share=0.001, min_count=3, strength=2.0)


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.followers = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        frequent = [
            ctx for ctx, n in self.totals.items() if ctx and n >= settings.min_count
        ]
        divergent = [
            ctx for ctx in frequent if self.divergence(ctx) >= settings.min_divergence
        ]
        self.retained = {
            (),
            *(ctx[start:] for ctx in divergent for start in range(len(ctx))),
        }

    def steps(self, text):
        depth = self.settings.max_depth
        tokens = [None] * depth + words(lower(text)) + [None]
        return [
            (tuple(tokens[i - depth : i]), tokens[i]) for i in range(depth, len(tokens))
        ]

    def probability(self, context, token, n_held_out=0):
        counts = self.followers[context]
        total = self.totals[context] - n_held_out
        count = counts[token] - n_held_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        discount = self.settings.discount
        strength = self.settings.strength
        backoff_mass = strength + discount * (len(counts) - (n_held_out and not count))
        lower_order_prob = self.probability(context[1:], token, n_held_out)
        return (max(count - discount, 0) + backoff_mass * lower_order_prob) / (
            total + strength
        )

    def divergence(self, context):
        gains = (
            n
            * log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, n in self.followers[context].items()
        )
        return sum(gains) / self.totals[context]

    def state(self, history):
        return history if history in self.retained else self.state(history[1:])

    def score(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.followers[()] for _, token in steps),
            sum(log10(self.probability((), token)) for _, token in steps),
            sum(
                log10(self.probability(self.state(history), token))
                for history, token in steps
            ),
        )


def story(seed, sentences=12):
    phrases = [
        "the Cat sat down",
        "a cat sat up",
        "the dog ran off",
        "the the the the",
        "so",
    ]
    rng = random.Random(seed)
    return " ".join(
        rng.choice([*phrases, generate_text(rng.random(), 1)]) for _ in range(sentences)
    )


def count_retained_contexts(tree):
    return tree.shape.retained.sum() + sum(
        len(row.contexts) for row in tree.branches.collect()
    )


@pytest.mark.parametrize("shards", [4, 23])
def test_scores_match_reference_regardless_of_shard_count(spark, shards):
    settings = replace(SETTINGS, tokens_per_shard=1, max_shards=shards)
    train_texts = [*EDGE_CASE_TEXTS, *map(story, range(80)), story("long", 15_000)]
    texts = [*train_texts, story("new"), generate_text("unseen", 20)]
    tree = fit_suffix_tree(
        with_conflicting_columns(documents(spark, train_texts)), settings
    )
    scores = collect_by_id(
        score_texts(with_conflicting_columns(documents(spark, texts)), tree)
    )

    reference = ReferenceSuffixTree(train_texts, settings)
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}
    assert count_retained_contexts(tree) == len(reference.retained)
    assert tree.shape.retained.sum() < len(tree.shape.contexts)
    assert tree.shape.routes.lanes.max() > 1
    assert tree.train_tokens == reference.totals[()]
    for doc_id, text in enumerate(texts):
        assert scores[doc_id][1:5] == pytest.approx(reference.score(text), rel=1e-9)
    held_out = scores[len(train_texts)]
    assert held_out.score > held_out.base_score


@pytest.mark.parametrize("min_share", [0.01, 0.1, 1.0])
def test_rare_context_is_retained_regardless_of_min_share(spark, min_share):
    settings = replace(SETTINGS, min_share=min_share, tokens_per_shard=1, max_shards=5)
    phrases = ["old grey heron waits", "young grey heron flies", "feed the cat twice"]
    train_texts = [
        *map(story, range(200)),
        *phrases * settings.min_count,
        *["too seldom"] * 2,
    ]
    texts = [*train_texts, "old grey heron flies", "a grey heron unseen", story("new")]
    tree = fit_suffix_tree(documents(spark, train_texts), settings)
    scores = collect_by_id(score_texts(documents(spark, texts), tree))

    reference = ReferenceSuffixTree(train_texts, settings)
    rare_context = ("old", "grey", "heron")
    assert rare_context in reference.retained and ("too",) not in reference.retained
    assert reference.totals[rare_context] < min_share * tree.train_tokens / 10
    for doc_id, text in enumerate(texts):
        assert scores[doc_id][1:5] == pytest.approx(reference.score(text), rel=1e-9)
    assert count_retained_contexts(tree) == len(reference.retained)


@pytest.mark.parametrize(
    ("max_depth", "min_share"), [(0, 0.02), (1, 0.02), (3, 0.02), (3, 1.0)]
)
def test_out_of_lexicon_scores_match_reference(
    spark, monkeypatch, max_depth, min_share
):
    monkeypatch.setattr(suffix_tree, "_LEXICON_WORDS", 6)
    settings = replace(
        SETTINGS,
        max_depth=max_depth,
        min_share=min_share,
        tokens_per_shard=1,
        max_shards=3,
    )
    train_texts = [*EDGE_CASE_TEXTS, *map(story, range(200))]
    texts = dict(enumerate(train_texts)) | {
        -(1 << 63): story("new"),
        1 << 40: generate_text("unseen", 20),
    }
    tree = fit_suffix_tree(documents(spark, train_texts), settings)
    scores = collect_by_id(score_texts(documents(spark, list(texts.items())), tree))

    reference = ReferenceSuffixTree(train_texts, settings)
    for doc_id, text in texts.items():
        assert scores[doc_id][1:5] == pytest.approx(reference.score(text), rel=1e-9)


def test_branches_use_under_two_bytes_per_successor(spark):
    # Synthetic corpus: each of 20 words has its own set of 1,000 successors.
    texts = [" ".join(f"w{x} w{x}.{y}" for y in range(1000)) for x in range(20)] * 2
    settings = replace(SETTINGS, min_share=1.0)
    tree = fit_suffix_tree(documents(spark, texts), settings)
    reference = ReferenceSuffixTree(texts, settings)

    n_successors = sum(
        len(reference.followers[context]) for context in reference.retained if context
    )
    assert n_successors >= 20_000 and count_retained_contexts(tree) == len(
        reference.retained
    )
    assert sum(len(row.block) for row in tree.branches.collect()) < 2 * n_successors


def test_common_words_are_scored_without_count_requests(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    tree = fit_suffix_tree(documents(spark, [text]))
    batch = pa.record_batch({"doc_id": [0], "text": [f"{text} unseen"]})
    [requests] = suffix_tree._build_inheritance_requests(tree.dispatch, [batch])
    request_counts = sum_blocks(requests["block"].to_pylist(), tree.dispatch.n_places)
    assert request_counts.values.sum() == len(["unseen", "the end"])


def test_next_token_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(map(story, range(30)), SETTINGS)
    for context in reference.retained:
        tokens = [*reference.followers[()], "unseen"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_scores_are_aggregated_for_duplicate_and_null_ids(spark):
    df = documents(
        spark, [(1, "a b"), (2, "a b"), (2, "a b"), (None, "a b"), (None, None)]
    )
    scores = collect_by_id(score_texts(df, fit_suffix_tree(df)))
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == {
        1: 3,
        2: 6,
        None: 4,
    }
    assert scores[2].score == pytest.approx(2 * scores[1].score)


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert tuple(score_texts(documents(spark, ["a b"]), tree).first()) == (
        0,
        3,
        0,
        0,
        0,
        1,
    )
    assert score_texts(documents(spark, []), tree).count() == 0


def test_batch_mappers_use_bounded_memory_per_token(spark):
    texts = [story(seed, 150) for seed in range(100)] * 10
    branch_only_settings = TreeSettings(
        min_share=1.0, tokens_per_shard=1, max_shards=16
    )
    tree = fit_suffix_tree(documents(spark, texts), branch_only_settings)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    mappers = (
        suffix_tree._count_slices,
        suffix_tree._route_training_tokens,
        suffix_tree._route_scoring_tokens,
    )
    for mapper in mappers:
        tracemalloc.start()
        try:
            assert sum(blocks.num_rows for blocks in mapper(tree.dispatch, [batch]))
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_bytes < 80 * tree.train_tokens
