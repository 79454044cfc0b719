"""Deduplicate a stream, keeping each record's first load no matter how late a duplicate arrives.

``dropDuplicates`` would keep an arbitrary row per key within a batch, not the earliest, and would
shuffle all duplicates of a key to one task. Instead, the state store counts the rows per key. A
key is new if and only if all rows counted so far are in the current batch. The state is one count
per key, and a batch never reads the output of earlier batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.operators.dedup import split_duplicates
from tellermart.operators.reshape import union_by_name


def with_duplicate_counts(
    stream_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the input rows with weight -1, plus a running count per duplicated key in a batch.

    ``columns`` are those that :func:`deduplicate_batch` returns besides the key and load time.
    """
    records_df = stream_df.select(
        key, F.struct("created_at", *columns).alias("record"), F.lit(-1)
    )
    duplicate_keys_df = stream_df.groupBy(key).count().where(F.col("count") > 1)
    counts_df = duplicate_keys_df.select(key, F.lit(None), "count")
    return counts_df.union(records_df).toDF(key, "record", "weight")


def deduplicate_batch(batch_df: DataFrame, key: str) -> DataFrame:
    """Return the earliest row for each new key in a micro-batch of :func:`with_duplicate_counts`.

    A key without a count row has occurred only once and needs no shuffle. For any other key, the
    weights sum to more than zero only if it appeared in an earlier batch. The batch is read
    several times, so it should be ``staged``.
    """
    counts_df = batch_df.where(F.col("weight") > 0).select(
        key, F.col("weight").alias("copies")
    )
    unique_df, duplicate_dfs = split_duplicates(batch_df, key, counts_df)
    earliest_df = union_by_name(
        df.groupBy(key).agg(
            F.min("record").alias("record"), F.sum("weight").alias("balance")
        )
        for df in duplicate_dfs
    )
    return union_by_name([unique_df, earliest_df.where(F.col("balance") <= 0)]).select(
        key, "record.*"
    )
