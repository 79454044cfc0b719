"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index over a shard of a few megabytes of its documents and runs a backward
search for every benchmark n-gram. The documents are not shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    ROW_BYTES,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
)
from tellermart.llm.expressions import let
from tellermart.llm.fm_index import SEPARATOR, FmIndex
from tellermart.llm.tables import select_texts
from tellermart.llm.words import ALPHANUMERIC, Words, split_words
from tellermart.operators.ordering import with_position
from tellermart.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
MAX_BLOCK_BYTES = 8 << 20

_POSITIONS_TYPE = "array<struct<word: bigint, byte: bigint>>"
_OCCURRENCES_SCHEMA = f"n_words long, starts {_POSITIONS_TYPE}, ends {_POSITIONS_TYPE}, item_ids array<string>"


class _BenchmarkNgrams(NamedTuple):
    """The n-grams of a block of benchmark items, stored as ranges of the items' words."""

    words: np.ndarray
    vocabulary: pa.Array
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *passthrough_cols: Column,
    window: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each document and the benchmark.

    A match is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.
    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted
    ``item_ids``, the merged ``spans`` for :func:`remove_spans`, and ``contaminated``: whether
    matched words make up at least ``contaminated_percent`` of the document. ``passthrough_cols``
    are included in the output.

    The benchmark is sent to the tasks in blocks of ``max_block_bytes`` plus at most one item. Each
    block requires a pass over the documents.

    Null and empty texts have no words, in either table. A text larger than ``shard_bytes`` gets its
    own shard. Every input row produces an output row, including duplicates and rows with a null id.
    Item ids are deduplicated; items with a null id count towards ``n_hit`` but aren't listed. Other
    columns are ignored. Empty input returns no rows, and an empty benchmark matches nothing.
    """
    texts = select_texts(documents, *passthrough_cols)
    blocks = _split_benchmark(benchmark, max_block_bytes)

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        search_partition = partial(
            _search_shards, _build_ngrams(block.toArrow(), window), shard_bytes
        )
        return df.mapInArrow(
            search_partition, f"{df.drop('text').schema.toDDL()}, {_OCCURRENCES_SCHEMA}"
        )

    occurrences = (
        search_block(texts, blocks[0])
        if len(blocks) == 1
        else _search_blocks(texts, blocks, search_block)
    )
    merged = occurrences.withColumn(
        "spans", _merge_spans(F.col("starts"), F.col("ends"))
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    meets_threshold = 100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    return merged.select(
        *texts.drop("text").columns,
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        "spans",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` reported by :func:`find_contamination` from ``text``."""
    starts = F.array_prepend(spans["end_byte"], 0)
    ends = F.array_append(spans["start_byte"], F.octet_length(text).cast("long"))

    def extract_segments(utf8: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(utf8, start + 1, end - start).cast("string"),
        )

    return F.when(
        text.isNotNull(), F.concat_ws("", let(text.cast("binary"), extract_segments))
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.isnotnull("text")
    )
    items_with_size = items.withColumn("size", F.octet_length("text") + ROW_BYTES)
    total_bytes = items_with_size.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    items_with_offset = materialize(
        with_position(items_with_size.distinct(), ["item_id", "text"], weight="size")
    )
    block_id = F.floor(F.col("rows_before") / max_bytes)
    return [
        items_with_offset.where(block_id == i)
        for i in range(ceil(total_bytes / max_bytes))
    ]


def _search_blocks(
    texts: DataFrame,
    blocks: list[DataFrame],
    search_block: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Search for each benchmark block in turn and aggregate the results by a surrogate row id."""
    texts_with_id = materialize(
        texts.withColumn("row", F.monotonically_increasing_id())
    )
    search_input = texts_with_id.select("row", "text")
    block_results = [materialize(search_block(search_input, block)) for block in blocks]
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("starts", "ends", "item_ids")
    ]
    return (
        reduce(lambda acc, df: acc.union(df), block_results)
        .groupBy("row", "n_words")
        .agg(*agg_exprs)
        .join(texts_with_id.drop("text"), "row")
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent occurrences into spans, starting a new span after each gap."""

    def build_spans(sorted_starts: Column, sorted_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_starts, i)["word"] > F.get(sorted_ends, i - 1)["word"],
                F.lit(True),
            )

        return F.zip_with(
            F.filter(sorted_starts, lambda _, i: has_gap_before(i)),
            F.filter(sorted_ends, lambda _, i: has_gap_before(i + 1)),
            lambda start, end: F.struct(
                start["word"].alias("start_word"),
                end["word"].alias("end_word"),
                start["byte"].alias("start_byte"),
                end["byte"].alias("end_byte"),
            ),
        )

    return let(
        F.sort_array(starts),
        lambda a: let(F.sort_array(ends), lambda b: build_spans(a, b)),
    )


def _build_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)
    ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_indices = lengths_to_segment_ids(ngram_counts)
    ends = concat_ranges(words.text_bounds[:-1] + lengths, ngram_counts)
    item_ids = items["item_id"].combine_chunks()
    return _BenchmarkNgrams(
        words.ids, words.vocabulary, ends, lengths[item_indices], item_indices, item_ids
    )


def _search_shards(
    phrases: _BenchmarkNgrams, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in slice_text_batches(batches, shard_bytes):
        words = split_words(shard["text"], ALPHANUMERIC)
        index = FmIndex(np.insert(words.ids + 1, words.text_bounds[1:], SEPARATOR))
        symbols = (
            pc.index_in(phrases.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        first_rows, n_rows = index.search(
            symbols[phrases.words], phrases.ends, phrases.lengths
        )

        # Deduplicate n-grams shared by several items so that each match is located only once.
        matched_phrases = np.flatnonzero(n_rows)
        results = np.column_stack([first_rows, n_rows, phrases.lengths])[
            matched_phrases
        ]
        matches, phrase_to_match = np.unique(results, axis=0, return_inverse=True)
        positions = index.locate(concat_ranges(matches[:, 0], matches[:, 1]))
        sort_order = np.argsort(positions)
        positions = positions[sort_order]
        match_indices = lengths_to_segment_ids(matches[:, 1])[sort_order]

        all_text_indices = np.arange(shard.num_rows + 1)
        text_indices = (
            np.searchsorted(words.text_bounds + all_text_indices, positions, "right")
            - 1
        )
        first_words = positions - text_indices
        last_words = first_words + matches[match_indices, 2] - 1
        offsets = np.searchsorted(text_indices, all_text_indices)
        matched_texts, matched_items = _match_texts_to_items(
            text_indices, match_indices, phrase_to_match, phrases.items[matched_phrases]
        )
        yield pa.record_batch(
            {
                **{name: shard[name] for name in shard.schema.names if name != "text"},
                "n_words": words.counts,
                "starts": to_list_array(
                    _to_text_positions(words, text_indices, first_words, side=0),
                    offsets,
                ),
                "ends": to_list_array(
                    _to_text_positions(words, text_indices, last_words, side=1), offsets
                ),
                "item_ids": to_list_array(
                    phrases.item_ids.take(matched_items),
                    np.searchsorted(matched_texts, all_text_indices),
                ),
            }
        )


def _to_text_positions(
    words: Words, text_indices: np.ndarray, word_indices: np.ndarray, side: int
) -> pa.Array:
    """Return each word's start (side 0) or end (side 1) as word and byte offsets in its text."""
    word_offsets = word_indices + side - words.text_bounds[text_indices]
    byte_offsets = (
        words.byte_spans[word_indices, side] - words.text_first_bytes[text_indices]
    )
    return pa.StructArray.from_arrays([word_offsets, byte_offsets], ["word", "byte"])


def _match_texts_to_items(
    text_indices: np.ndarray,
    match_indices: np.ndarray,
    phrase_to_match: np.ndarray,
    phrase_to_item: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, item) pairs that share a match, sorted by text."""
    text_indices, match_indices = _distinct_pairs(text_indices, match_indices)
    item_match_indices, item_indices = _distinct_pairs(phrase_to_match, phrase_to_item)
    offsets = find_run_offsets(item_match_indices)
    n_items = np.diff(offsets)[match_indices]
    return _distinct_pairs(
        np.repeat(text_indices, n_items),
        item_indices[concat_ranges(offsets[match_indices], n_items)],
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 1 << 32)
