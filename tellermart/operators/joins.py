"""Joins for fact tables with skewed join keys.

Jobs that only produce a summary can pre-aggregate their facts by key and use a plain join.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IDs are a few dozen bytes each, so the broadcast stays around 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_CATEGORIES = 10_000
# Each block is eight 64-bit words. At this size, the false positive rate is 0.1% with 64 million
# keys and 10% with 180 million.
MAX_BLOOM_BLOCKS = 2_000_000

_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension table, handling skewed join keys.

    Adaptive query execution broadcasts the dimension if its runtime size allows, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, but a
    side just deduplicated or grouped by the key would reuse its partitioning. Adding the key's hash
    to the join keys forces a shuffle on both sides and provides a cheap sort prefix.
    """
    key_hash = F.xxhash64(*keys)
    return (
        facts.withColumn("_key_hash", key_hash)
        .join(dimension.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def lookup_category(
    facts: DataFrame,
    summary: DataFrame,
    *keys: str,
    max_rows: int = MAX_BROADCAST_CATEGORIES,
) -> DataFrame:
    """Left join facts to a per-category summary, avoiding a shuffle on a low-cardinality key.

    The summary is computed eagerly and broadcast. If it exceeds ``max_rows``, this falls back to
    :func:`lookup`.
    """
    summary_table = summary.limit(max_rows + 1).toArrow()
    if summary_table.num_rows > max_rows:
        return lookup(facts, summary, *keys, how="left")
    return facts.join(
        F.broadcast(facts.sparkSession.createDataFrame(summary_table)),
        list(keys),
        "left",
    )


def prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter out rows at scan time that would not match a later join with ``wanted`` on ``key``.

    ``wanted`` is counted eagerly, so it should be cheap to read. If it has too many keys to
    broadcast, a Bloom filter is used instead, which allows some false positives.
    """
    keys = wanted.select(key)
    key_count = keys.count()
    if key_count > max_keys:
        return rows.where(_passes_bloom_filter(key, keys, key_count))
    # Unlike a semi join, a predicate is pushed down below a deduplication on the same key.
    return rows.where(F.col(key).isin(F.broadcast(keys.toDF("_wanted"))))


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches with ``wanted`` and definite non-matches.

    A Bloom filter avoids shuffling the rows. Null is treated as a key. ``wanted`` is counted
    eagerly, so it should be cheap to read.
    """
    keys = wanted.select(key)
    might_match = _passes_bloom_filter(key, keys, max(keys.count(), 1))
    return rows.where(might_match), rows.where(~might_match)


def sparse_lookup(
    facts: DataFrame, large_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Prefilter a much larger table before a :func:`lookup`, e.g. to join flags to transactions."""
    return lookup(facts, prefilter(large_df, facts, key), key, how=how)


def _passes_bloom_filter(key: str, keys: DataFrame, key_count: int) -> Column:
    """Build a split-block Bloom filter over ``keys`` and return its membership predicate.

    Each key hashes to one block and sets one bit in each of that block's words.
    """
    num_blocks = min(ceil(key_count / _KEYS_PER_BLOCK), MAX_BLOOM_BLOCKS)

    def get_block_and_masks(value: Column) -> tuple[Column, dict[str, Column]]:
        masks = {
            f"_word_{word}": F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(F.xxhash64(value), F.lit(word)),
            )
            for word in range(_BLOCK_WORDS)
        }
        return F.pmod(F.xxhash64(value), F.lit(num_blocks)), masks

    block, masks = get_block_and_masks(F.col(key))
    bloom_df = keys.groupBy(block.alias("_block")).agg(
        *(F.bit_or(masks[x]).alias(x) for x in masks)
    )
    block, masks = get_block_and_masks(F.col(key).outer())
    matching_blocks = F.broadcast(bloom_df).where(F.col("_block") == block)
    for word, mask in masks.items():
        matching_blocks = matching_blocks.where(F.col(word).bitwiseAND(mask) != 0)
    return matching_blocks.exists()
