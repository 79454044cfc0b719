"""Count duplicate keys while keeping task size bounded as the table grows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.operators.joins import split_by_keys
from tellermart.operators.reshape import union_by_name
from tellermart.sources.scratch import materialize

# Sorting this many transactions takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# Expected sample count for a key that would fill a task, and the count that marks a key as hot.
_SAMPLED_PER_TASK = 100
_HOT_KEY_MIN_SAMPLES = 10


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return max(ceil(row_count / ROWS_PER_TASK), 1)


def count_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicated key, including null, with its row count in ``copies``.

    The input should be cheap to read.
    """
    keys = rows.select(key)
    return union_by_name(
        _count_frequent_keys(part, key, at_least=2)
        for part in partition_if_large(keys, key, keys)
    )


def partition_if_large(
    rows: DataFrame, key: str, reference_df: DataFrame
) -> list[DataFrame]:
    """Apply :func:`partition_by_key` unless the input fits in a single task.

    ``reference_df`` should have roughly the same keys and be cheap to read. It is counted eagerly
    and sampled to detect hot keys. This affects only partitioning, not which rows are returned.
    """
    row_count = reference_df.count()
    if estimate_task_count(row_count) == 1:
        return [rows]
    sample = reference_df.select(key).sample(
        min(_SAMPLED_PER_TASK / ROWS_PER_TASK, 1.0), seed=0
    )
    hot_keys = materialize(
        _count_frequent_keys(sample, key, at_least=_HOT_KEY_MIN_SAMPLES)
    )
    return partition_by_key(rows, key, row_count, hot_keys)


def partition_by_key(
    rows: DataFrame, key: str, row_count: int, hot_keys: DataFrame
) -> list[DataFrame]:
    """Split rows into DataFrames with disjoint keys, each to be grouped by ``key``.

    For keys with few rows, map-side aggregation saves little and holds an entire file split in
    memory, so those rows are repartitioned directly, with a partition count based on ``row_count``.
    Only rows matching ``hot_keys`` are left unshuffled, so they can be aggregated map-side first.
    """
    parts = []
    if not hot_keys.isEmpty():
        skewed_df, rows = split_by_keys(rows, hot_keys, key)
        parts.append(skewed_df)
    num_partitions = max(
        estimate_task_count(row_count),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return [*parts, rows.repartition(num_partitions, key)]


def _count_frequent_keys(rows: DataFrame, key: str, at_least: int) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= at_least)
    )
