"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Uses only built-in Spark expressions. Line-level shuffles carry only hashes and line numbers; the
texts are joined just once, to the line numbers to drop.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.expressions import ascii_lower, let, strip_whitespace
from tellermart.llm.line_index import LineIndex
from tellermart.llm.tables import select_texts
from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize
from tellermart.sources.store import open_output_store

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
BATCHES = 4


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_key_length: int = MIN_KEY_LENGTH,
    batches: int = BATCHES,
) -> DataFrame:
    """Index a whole corpus in ``batches`` and deduplicate its common lines; see :func:`drop_lines`.

    The result doesn't depend on the number of batches. For incremental loads, maintain a
    :class:`LineIndex`, add the :func:`hash_lines` output of each batch, and call :func:`drop_lines`.
    """
    store = open_output_store(documents.sparkSession, None)
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    batched_hashes = hash_lines(documents, min_key_length).withColumn("batch", batch_id)
    line_hashes = store.replace("lines", batched_hashes, partition_by="batch")
    with closing(LineIndex(store.child("index"))) as index:
        for batch in range(batches):
            index.add(str(batch), line_hashes.where(F.col("batch") == batch))
        return drop_lines(documents, line_hashes, index.common_lines(min_documents))


def hash_lines(documents: DataFrame, min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Compute a 128-bit hash of each line's deduplication key.

    The key is the line with surrounding whitespace stripped and ASCII letters lowercased. Lines
    whose key has fewer than ``min_key_length`` characters are skipped.
    """
    lines = (
        select_texts(documents)
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
    )
    key = strip_whitespace(F.col("line"))
    return lines.where(F.length(key) >= min_key_length).select(
        "doc_id",
        "text_hash",
        "line_no",
        F.unhex(F.md5(ascii_lower(key))).alias("line_hash"),
    )


def drop_lines(
    documents: DataFrame, line_hashes: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Drop each of ``common_lines`` from all documents containing it except the highest-id one.

    Returns every input row with ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` and
    ``others``, a struct that nests all input columns except ``text`` to avoid name collisions.

    A null or empty text counts as one empty line, which is kept. A text becomes empty if all its
    lines are dropped. Long texts are not truncated. Rows that share an id count as one document, as
    do rows with a null id, which sort below all others. Empty input returns no rows.
    """
    lines_to_drop = materialize(
        lookup(line_hashes, common_lines, "line_hash")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("loser"), "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    passthrough_struct = F.struct(documents.colRegex("`(?s)(?!text$).*`")).alias(
        "others"
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("loser")) & (
        F.xxhash64("text") == F.col("text_hash")
    )
    deduped_text = let(
        F.split("text", "\n"),
        lambda lines: _join_remaining_lines(lines, F.col("dropped")),
    )
    return (
        select_texts(documents, passthrough_struct)
        .join(lines_to_drop, join_condition, "left")
        .select(
            "doc_id",
            F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            F.when(F.isnull("dropped"), F.col("text"))
            .otherwise(deduped_text)
            .alias("kept_text"),
            "others",
        )
    )


def _join_remaining_lines(lines: Column, dropped_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))
