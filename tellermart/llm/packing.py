"""Pack tokenized documents into training sequences with minimal splitting and little padding.

A single packing plan is computed for the whole corpus from the histogram of piece lengths, whose
size is bounded by the sequence capacity. Each piece is then assigned a slot by its rank among
pieces of the same length.
"""

import os
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    slice_text_batches,
)
from tellermart.llm.bin_packing import best_fit_decreasing, fix_dominant_bins
from tellermart.llm.tables import select_texts
from tellermart.llm.token_ids import Encoder
from tellermart.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_SLICE_BYTES = 1 << 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, "
    "first_offset long, dominant boolean"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of ``capacity`` tokens.

    ``END_OF_DOCUMENT`` is appended to each document's token IDs. Only documents longer than a
    sequence are split; the first piece may be shorter and the rest are full length. Returns one row
    per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``, ``dominant`` (whether the dominance reduction fixed its sequence) and, if
    ``with_ids`` is set, ``ids`` for :func:`build_sequences`.

    ``tokenizer_path`` is read on the driver. It defaults to ``TOKENIZER_FILE`` in the directory
    given by the TOKENIZER_DIR environment variable.

    A null or empty text produces one token. Duplicate rows and rows with a null ID are all packed.
    Pieces of equal length are ordered deterministically using a hash of their ID. Other columns are
    ignored, and empty input produces an empty result.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenize = partial(_tokenize_and_split, path.read_text("utf-8"), capacity, with_ids)
    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return assign_pieces_to_sequences(
        materialize(select_texts(documents).mapInArrow(tokenize, schema)), capacity
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to materialized pieces of 1 to ``capacity`` tokens."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = F.broadcast(_plan_slots(pieces.sparkSession, histogram))
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(pieces)
        .join(slots, "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *pieces.columns,
            sequence_id.alias("sequence_id"),
            offset.alias("offset"),
            "dominant",
        )
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    tokenizer: str, capacity: int, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], END_OF_DOCUMENT).astype(
            "<i4", copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = lengths_to_segment_ids(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(token_ids, offsets)} if with_ids else {})
        )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the window to handle skewed lengths."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    )
    length_window = Window.partitionBy("length").orderBy("salt")
    rank_offset = F.sum("count").over(length_window) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", rank_offset)
        .drop("count")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "piece", "start", "ids_crc32"
    )
    rank = F.col("before") + F.row_number().over(salt_window) - 1
    return salted.join(salt_offsets, ["length", "salt"]).withColumn("rank", rank)


def _plan_slots(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Map each length's rank ranges to sequences. The capacity bounds the number of rows."""
    fixed_patterns, remaining_counts = fix_dominant_bins(histogram)
    slots = []
    next_rank = [0] * len(histogram)
    sequence_id = 0
    for is_dominant, patterns in (True, fixed_patterns), (
        False,
        best_fit_decreasing(remaining_counts),
    ):
        for contents, n_bins in patterns:
            offset = 0
            for length, count in contents:
                end_rank = next_rank[length] + n_bins * count
                slots.append(
                    (
                        length,
                        next_rank[length],
                        end_rank,
                        count,
                        sequence_id,
                        offset,
                        is_dominant,
                    )
                )
                next_rank[length], offset = end_rank, offset + count * length
            sequence_id += n_bins
    return spark.createDataFrame(slots, _SLOTS_SCHEMA)
