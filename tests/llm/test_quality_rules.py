"""Tests for ledger metrics against brute force, and policies and ablations against known values."""

import random
from collections import Counter

import pytest

from tellermart.llm import quality_rules as quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.plans import get_physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é\t", "#\n", "\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]
    texts.append(f"{generate_text(1, 100_000)} {generate_text(1, 7)}")
    ledger = collect_by_id(
        quality.evaluate_rules(with_conflicting_columns(documents(spark, texts)))
    )
    actual = [
        tuple(ledger[doc_id][name] for name in METRIC_COLUMNS)
        for doc_id in range(len(texts))
    ]
    assert actual == list(map(measured, texts))


def test_each_rule_sets_its_own_bit(spark):
    valid_text = generate_text(1, 40)
    failing_texts = {
        "too_few_words": generate_text(1, 9),
        "repeated_phrases": f"{valid_text} {generate_text(1, 6)}",
        "many_symbols": valid_text.replace(" ", "# ", 11),
        "repeated_lines": f"{valid_text}\nhome\nhome\nhome\nhome",
        "shouting": valid_text.upper(),
        "short_words": " ".join("abcdefghijkl"),
        "long_words": " ".join(letter * 21 for letter in "abcdefghijkl"),
        "few_letters": f"{valid_text} {' '.join(map(str, range(100, 127)))}",
    }
    ledger = collect_by_id(
        quality.evaluate_rules(documents(spark, [*failing_texts.values(), valid_text]))
    )
    assert list(failing_texts) == list(quality.RULES)
    assert [ledger[n].failed_rules for n in range(9)] == [
        *map(quality.mask_of, failing_texts),
        0,
    ]


def test_values_exactly_at_thresholds_pass(spark):
    text_at_repeat_threshold = f"{generate_text(1, 45)} {generate_text(1, 5)}"
    ledger_df = quality.evaluate_rules(
        documents(spark, [generate_text(1, 10), text_at_repeat_threshold])
    )
    assert [row.kept for row in quality.apply_policy(ledger_df).collect()] == [
        True,
        True,
    ]


def test_policies_and_ablations_read_only_the_stored_ledger(spark, store):
    quality.append_to_ledger(
        documents(spark, {1: generate_text(1, 20), 2: generate_text(2, 30).upper()}),
        store,
    )
    quality.append_to_ledger(documents(spark, {3: generate_text(3, 4).upper()}), store)
    ledger_df = store.read(quality.LEDGER_TABLE)

    def get_retained_ids(policy):
        return {
            row.doc_id
            for row in quality.apply_policy(ledger_df, policy).where("kept").collect()
        }

    assert (
        get_retained_ids(quality.BASE_POLICY),
        get_retained_ids(quality.MARKUP_POLICY),
    ) == ({1, 2}, {1})
    report = {
        tuple(row[:2]): tuple(row[2:])
        for row in quality.compute_rule_ablations(ledger_df).collect()
    }
    assert report[1, "too_few_words"] == (2, 1, 1, 4, 0)
    assert report[2, "too_few_words"] == (1, 1, 0, 0, quality.mask_of("shouting"))
    assert report[2, "shouting"] == (1, 2, 1, 30, 0)
    assert report[3, "long_words"] == (1, 0, 0, 0, None)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, generate_text(1, 12)), (1, generate_text(1, 12)), (None, None)]
    results = quality.apply_policy(
        quality.evaluate_rules(documents(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in results) == {
        (1, True): 2,
        (None, False): 1,
    }
    assert (
        quality.compute_rule_ablations(
            quality.evaluate_rules(documents(spark, []))
        ).count()
        == 0
    )


def test_rules_are_evaluated_once_without_python_udfs_or_shuffles(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(quality.evaluate_rules(documents_df))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
    assert plan.count("array_remove") == 1


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.mask_of("no_such_rule")
