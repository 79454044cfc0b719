"""Vectorized word and character tokenization for batches of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    mix64,
)
from tellermart.llm.expressions import WHITE_SPACE

# Lookup tables that flag which byte values belong to a word.
NON_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SPACE = ord(" ")


class Words(NamedTuple):
    """The flattened words of a batch of texts, encoded as indices into the batch's ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.Array
    text_bounds: np.ndarray
    byte_spans: np.ndarray
    text_first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Tokenize each text into runs of ``word_bytes``, lowercasing ASCII letters."""
    content, offsets = to_byte_buffer(_append_space(pc.ascii_lower(texts)))
    in_word = np.frombuffer(content.tobytes().translate(word_bytes), bool)
    spans = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    words = to_binary_array(
        content[in_word], lengths_to_offsets(spans[:, 1] - spans[:, 0])
    ).dictionary_encode()
    text_bounds = np.searchsorted(spans[:, 0], offsets)
    return Words(
        words.indices.to_numpy(), words.dictionary, text_bounds, spans, offsets[:-1]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize like :func:`split_words`, and return 64-bit word hashes with per-text offsets.

    No vocabulary is built. A word's hash is the sum over its eight-byte blocks, each hashed
    with its distance from the end of the word.
    """
    content, offsets = to_byte_buffer(_append_space(pc.ascii_lower(texts)))
    padded = content.tobytes() + b" " * 8
    in_word = np.frombuffer(padded.translate(NON_SPACE), bool)
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=1)

    def hash_blocks(block_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - block_starts).view(np.uint64)
        return mix64(
            mix64(uint64_view[block_starts] << 64 - 8 * np.minimum(remaining, 8))
            + remaining
        )

    hashes = hash_blocks(starts, stops)
    long_word_ids = np.flatnonzero(stops - starts > 8)
    n_extra = (stops[long_word_ids] - starts[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_extra)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes, word_ids, hash_blocks(starts[word_ids] + block_offsets, stops[word_ids])
    )
    return hashes, np.searchsorted(starts, offsets)


def normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all texts as one array, with per-text offsets.

    Letters, marks and digits are kept and lowercased. Each run of them is followed by one space,
    and all other characters are dropped.
    """
    texts = _append_space(texts)
    joined = to_byte_buffer(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    occurrences = np.bincount(code_points)
    char_map = np.zeros(len(occurrences), np.uint32)
    char_map[occurrences > 0] = [
        _normalize_character(chr(code)) for code in np.flatnonzero(occurrences)
    ]
    normalized = char_map[code_points]
    keep_idx = np.flatnonzero((normalized != SPACE) | (np.roll(normalized, 1) != SPACE))
    return normalized[keep_idx], np.searchsorted(
        keep_idx, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
