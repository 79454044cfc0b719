"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tellermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
)
from tellermart.llm.words import SPACE

MAX_REMEMBERED_WORDS = 500_000

_WORDS_PER_CALL = 256
_LINE_FEED = ord("\n")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level BPE never merges the space or line feed before a word with the preceding text. For
    such tokenizers, texts are split at those boundaries and each word's ids are cached for speed.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Whitespace before an added token is split the same way as trailing whitespace.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.arange(256) > SPACE
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._cuts_at_spaces:
            return self._encode_each(texts)
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        content, text_offsets = to_byte_buffer(texts)
        is_boundary = self._spaces_before_words(content, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(content, word_offsets).dictionary_encode()
        cache_idx = self._remember(words.dictionary)[words.indices.to_numpy()]
        lengths = self._lengths[cache_idx]
        ids = self._ids[concat_ranges(self._starts[cache_idx], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _spaces_before_words(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a byte mask of spaces and line feeds preceding a word, plus one trailing entry."""
        mask = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero((content[:-1] == SPACE) | (content[:-1] == _LINE_FEED))
        mask[spaces] = self._starts_word[content[spaces + 1]]
        mask[offsets - 1] = False
        return mask

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.int32)
        self._starts = self._lengths = np.empty(0, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses.

        The hash table is built on ``words`` because it is the smaller side of the lookup.
        """
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_new = cache_idx < 0
        cache_idx[is_new] = len(self._words) + np.arange(is_new.sum())
        self._learn(words.filter(is_new))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        content, offsets = to_byte_buffer(words)
        joinable = self._spaces_before_words(content, offsets)[offsets[:-1]]
        starts, lengths = np.empty((2, len(words)), np.int64)
        for mask, encode in (joinable, self._encode_joined), (
            ~joinable,
            self._encode_each,
        ):
            ids, id_offsets = encode(words.filter(mask))
            starts[mask], lengths[mask] = len(self._ids) + id_offsets[:-1], np.diff(
                id_offsets
            )
            self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, then recover each word's offsets from token byte lengths."""
        content, offsets = to_byte_buffer(words)
        chunk_offsets = np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        ids, _ = self._encode_each(to_binary_array(content, chunk_offsets))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [encode([text], add_special_tokens=False)[0].ids for text in strings]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            [len(x) for x in ids]
        )


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(added_token: dict) -> bool:
    is_visible_ascii = all(
        "!" <= character <= "~" for character in added_token["content"]
    )
    return is_visible_ascii and not any(
        added_token[x] for x in ("lstrip", "rstrip", "single_word")
    )
