"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tellermart.llm.components import find_connected_components
from tellermart.llm.minhash import CirculantMinHash, shingle_sets
from tellermart.llm.near_dedup import SimilaritySettings, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_text,
    with_conflicting_columns,
    replace_words,
    words,
)


def expected(texts, threshold_percent):
    shingles = []
    for tokens in (words(lower(text)) for text in texts):
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles.append({tuple(tokens[start : start + 5]) for start in starts})
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return {
        n: (n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    base = generate_text("base", 120)
    passage = generate_text("passage", 90)
    long_text = generate_text("long", 60_000)
    variants = [
        replace_words(base, *rng.sample(range(120), rng.randint(1, 3)), tag=i)
        for i in range(70)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(i, rng.randint(5, 40))}" for i in range(70)
    ]
    chain_tokens = generate_text("story", 400).split()
    chain = [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 6)]
    boundary_cases = [
        generate_text("limit", 104),
        generate_text("limit", 89),
        generate_text("other", 104),
        generate_text("other", 88),
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *variants,
        *shared_prefix_texts,
        *chain,
        *boundary_cases,
    ]
    corpus += [
        long_text,
        replace_words(long_text, 59_990),
        *[generate_text("copy", 30)] * 100,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(percent=85, tile_seats=8)]
)
def test_groups_match_brute_force_regardless_of_tile_size(spark, texts, similarity):
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), similarity
    )
    assert collect_by_id(groups_df) == expected(texts, similarity.percent)


def test_group_merges_across_tiles_when_smallest_candidate_is_not_a_duplicate(spark):
    base = generate_text("base", 200)
    non_duplicate = replace_words(base, *range(10, 200, 40))
    texts = [
        non_duplicate,
        *(replace_words(base, pos, tag="v") for pos in range(20, 120)),
    ]
    groups = collect_by_id(
        group_near_duplicates(documents(spark, texts), SimilaritySettings(tile_seats=8))
    )
    assert [groups[doc_id].component_id for doc_id in range(101)] == [0] + [1] * 100


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 30)
    rows = [(2, text), (2, text), (1, text), (None, text), (None, None)]
    assert Counter(
        map(tuple, group_near_duplicates(documents(spark, rows)).collect())
    ) == {
        (2, 26, 1, False): 2,
        (1, 26, 1, True): 1,
        (None, 26, None, True): 1,
        (None, 0, None, True): 1,
    }
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_signature_values_are_minima_under_shifted_permutations():
    minhash = CirculantMinHash(bands=4, rows=3, dimension_bits=18, seed=1)
    [shingles] = shingle_sets(pa.array([generate_text(1, 2_000)]), 5)
    indices = minhash.initial[shingles // (2**64 // len(minhash.initial))]
    expected_signature = [
        np.roll(minhash.circulant, -shift)[indices].min() for shift in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected_signature


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(bands=500, rows=4, dimension_bits=18, seed=1)
    superset, subset = shingle_sets(
        pa.array([generate_text(1, 504), generate_text(1, 304)]), 5
    )
    agreement = np.mean(minhash.signature(superset) == minhash.signature(subset))
    assert agreement == pytest.approx(0.6, abs=0.04)


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 800))]
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )
