"""Tests for token IDs against the reference tokenizer and packing against exhaustive search."""

import os
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellermart.llm import token_ids
from tellermart.llm.bin_packing import best_fit_decreasing, fix_dominant_bins
from tellermart.llm.packing import TOKENIZER_FILE, pack_documents, build_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CAPACITY = 20
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(4, 9), max_size=10)
FRAGMENTS = [
    *" \n\t\xa0\x85\x1c 　'.1é語😀",
    "  ",
    "'s",
    "the",
    " The",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name=TOKENIZER_FILE):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), token_ids.Encoder(tokenizer_json)


def ids_of(text, name=TOKENIZER_FILE):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def encode_to_lists(texts, name=TOKENIZER_FILE):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def build_size_histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def expand_bin_patterns(patterns):
    return [
        [size for size, count in contents for _ in range(count)]
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    size = sizes[-1]
    candidates = [
        (*loads[:i], load + size, *loads[i + 1 :]) for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(sizes[:-1], tuple(sorted(x)))
        for x in candidates
        if max(x) <= CAPACITY
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert encode_to_lists(texts) == list(map(ids_of, texts))


def test_encoding_matches_tokenizer_on_whitespace_word_and_added_token_combinations():
    fragments = [" ", "\n", "\xa0", "a", ".", "<|endoftext|>"]
    texts = [
        "".join(combo) for size in range(6) for combo in product(fragments, repeat=size)
    ]
    assert encode_to_lists(texts) == list(map(ids_of, texts))


def test_encoding_matches_each_tokenizer_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 5)
    texts = [generate_text(1, 700), *filter(None, EDGE_CASE_TEXTS)]
    for name in (TOKENIZER_FILE, TOKENIZER_FILE, "word_bpe_49k.json"):
        assert encode_to_lists(texts, name) == [ids_of(text, name) for text in texts]


@settings(deadline=None, database=None, max_examples=500)
@given(SIZES)
def test_fixed_bins_are_part_of_an_optimal_packing(sizes):
    patterns, counts = fix_dominant_bins(build_size_histogram(sizes))
    fixed_bins = expand_bin_patterns(patterns)
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert sorted(sum(fixed_bins, remaining)) == sorted(sizes)
    assert all(sum(contents) <= CAPACITY for contents in fixed_bins)
    assert len(fixed_bins) + fewest_bins(tuple(remaining)) == fewest_bins(
        tuple(sorted(sizes))
    )


def test_reduction_fixes_bins_of_one_two_and_three_items():
    patterns, counts = fix_dominant_bins(
        build_size_histogram([20, 18, 13, 7, 9, 6, 5, 4])
    )
    assert expand_bin_patterns(patterns) == [[20], [18], [13, 7], [9, 6, 5], [4]]
    assert not counts.any()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bin_patterns(best_fit_decreasing(build_size_histogram(sizes)))
    assert sorted(map(sum, bins)) == sorted(loads)
    assert sorted(sum(bins, [])) == sorted(sizes)


def test_packing_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(1).integers(0, 10**9, 2049) * (np.arange(2049) > 0)
    fixed_patterns, remaining_counts = fix_dominant_bins(counts)
    patterns = fixed_patterns + best_fit_decreasing(remaining_counts)
    assert len(patterns) < 4 * 2048
    assert (
        sum(n_bins * n for contents, n_bins in patterns for _, n in contents)
        == counts.sum()
    )


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_sequences_preserve_all_document_tokens(spark, capacity):
    boundary_cases = [
        " the" * (size - 1) for size in (capacity, capacity + 1, 2 * capacity)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(60)),
        *["x"] * 50,
    ]
    documents_df = with_conflicting_columns(documents(spark, texts))
    packed_df = pack_documents(documents_df, capacity=capacity, with_ids=True)
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }

    restored = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == capacity or piece.piece == 0
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        restored[piece.doc_id] += ids
    assert restored == [[*ids_of(text), 0] for text in texts]
    n_tokens = sum(map(len, restored))
    assert sum(map(len, sequences.values())) == n_tokens
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= n_tokens / capacity + 2


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)])
    ).collect()
    assert Counter((row.doc_id, row.length) for row in pieces) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert sorted((row.sequence_id, row.offset) for row in pieces) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert pack_documents(documents(spark, [])).count() == 0
