"""Test the FM-index and benchmark contamination search against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellermart.llm.decontamination import remove_spans, find_contamination
from tellermart.llm.fm_index import SEPARATOR, FmIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(1, 4), max_size=70)
PHRASES = st.lists(st.integers(1, 4), min_size=1, max_size=4)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def expected(texts, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_tokens in enumerate(map(tokenize, items)):
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + 13])].add(str(item_id))
    results = {}
    for doc_id, tokens in enumerate(map(tokenize, texts)):
        hit_positions, item_ids = set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, min_size=1, max_size=5), PHRASES)
def test_fm_index_locates_all_occurrences(texts, phrase):
    corpus = [symbol for document in texts for symbol in [*document, SEPARATOR]]
    index = FmIndex(np.array(corpus), sample_rate=5)
    symbols = np.array([symbol if symbol in corpus else SEPARATOR for symbol in phrase])
    size = np.array([len(phrase)])
    [first], [count] = index.search(symbols, size, size)
    occurrences = [
        i for i in range(len(corpus)) if corpus[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == occurrences


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 500, "max_block_bytes": 900}])
def test_hits_match_brute_force_for_any_shard_and_block_size(spark, limits):
    rng = random.Random(10)
    question = generate_text("question", 30)
    items = [
        question,
        question,
        generate_text("question", 13),
        "A b, c",
        "b c a",
        *EDGE_CASE_TEXTS,
    ]
    fragments = question.split()[:12], question.split()[12:24]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, fragments),
        question.upper().replace(" ", " -\n"),
    ]
    texts += [
        f"{generate_text(size, size)} {generate_text('question', 13)}"
        for size in (247, 248, 50_000)
    ]
    texts += [" ".join(rng.choices("abc", k=size)) for size in range(40)]
    contamination_df = find_contamination(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(benchmark(spark, items)),
        **limits,
    )
    rows = collect_by_id(contamination_df.drop("spans"))
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == expected(texts, items)


def test_overlapping_and_adjacent_matches_are_removed_as_one_span(spark):
    docs_df = documents(
        spark, ["Déjà: red green blue, gold! 😀 keep gold.", "untouched", None]
    )
    contamination_df = find_contamination(
        docs_df, benchmark(spark, ["red green", "green blue", "gold"])
    )
    cleaned_text = remove_spans(F.col("text"), F.col("spans"))
    rows = collect_by_id(
        docs_df.join(contamination_df, "doc_id").withColumn("rest", cleaned_text)
    )
    assert [span[:2] for span in rows[0].spans] == [(1, 5), (7, 8)]
    assert [rows[doc_id].rest for doc_id in range(3)] == [
        "Déjà: ! 😀 keep .",
        "untouched",
        None,
    ]


def test_handles_duplicate_ids_null_ids_and_empty_inputs(spark):
    docs_df = documents(spark, [(1, "red gold"), (1, "red gold"), (None, "red")])
    benchmark_df = benchmark(spark, [(7, "red"), (7, "red"), (None, "gold")])
    rows = find_contamination(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.n_hit, *row.item_ids) for row in rows) == {
        (1, 2, "7"): 2,
        (None, 1, "7"): 1,
    }
    assert [
        row.n_hit
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [0, 0, 0]
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0
