"""Test word hashing, sorting and hash index lookups against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest

from tellermart.llm.arrays import HashIndex, sort_with_indices
from tellermart.llm.words import hash_words
from tests.llm.support import EDGE_CASE_TEXTS, lower, words


def test_hashes_match_iff_words_are_equal():
    # Synthetic words that differ in one byte, in length, or in chunk order.
    similar_words = [
        f"{'a' * prefix_len}B{'a' * suffix_len}"
        for prefix_len in range(18)
        for suffix_len in range(18)
    ]
    similar_words += [
        "b",
        "\0b",
        "b\0",
        "\0",
        "\0" * 8,
        "\0" * 9,
        "x" * 8 + "y" * 8,
        "y" * 8 + "x" * 8,
    ]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        " ".join(similar_words),
        "",
        "\t".join(similar_words[::-1]),
    ]
    hashes, offsets = hash_words(pa.array(["left out", *texts]).slice(1))

    words_per_text = [words(lower(text)) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    all_words = [word for text_words in words_per_text for word in text_words]
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@pytest.mark.parametrize("step", [1, 1 << 44])
@pytest.mark.parametrize("size", [0, 1, 100_000])
def test_hash_index_finds_only_indexed_hashes(size, step):
    hashes = np.random.default_rng(0).permutation(size + 500).astype(
        np.uint64
    ) * np.uint64(step)
    assert HashIndex(hashes[:size]).find(hashes).tolist() == [*range(size), *[-1] * 500]


@pytest.mark.parametrize(
    "keys", [[], [3, 0, 3, 1], [(1 << 61) - 1, 0, 5], [1 << 61, 0, 5]]
)
def test_sort_with_indices_handles_keys_of_any_magnitude(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert sorted_keys.tolist() == sorted(keys) == [keys[i] for i in indices]
    assert sorted(indices) == list(range(len(keys)))
