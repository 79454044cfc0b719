"""Partitioning and sort order of the mart's tables in storage."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions.dates import month_label
from tellermart.operators.repeats import estimate_task_count

MONTH_COLUMN = "txn_month"

# When sizing sort tasks, each full-width cleaned transaction counts as this many rows.
_SORT_WEIGHT = 2
_SHARES_PER_TASK = 2


def repartition_by_month_and_customer(
    transactions: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Repartition and sort cleaned transactions for a write partitioned by ``MONTH_COLUMN``.

    The number of files per month scales with its row count. Rows are sorted by customer so that a
    single-customer lookup can skip most files using their statistics.

    Each month is split into hash buckets based on its row count in ``raw_df``, the table before
    cleaning. Contiguous ranges of buckets are then assigned evenly to tasks. Unlike rebalancing,
    which uses compressed size, this bounds the number of rows each task sorts.
    """
    months = (
        raw_df.groupBy(month_label("transaction_date").alias("_month"))
        .count()
        .toArrow()
    )
    months = months.sort_by("_month").rename_columns(["_month", "_size"])
    sizes = months["_size"].to_pylist()
    *month_offsets, row_count = accumulate(sizes, initial=0)
    bucket_counts = [
        estimate_task_count(size * _SORT_WEIGHT * _SHARES_PER_TASK) for size in sizes
    ]
    months = months.append_column("_first", pa.array(month_offsets, pa.int64()))
    months = months.append_column("_shares", pa.array(bucket_counts, pa.int64()))

    spark = transactions.sparkSession
    task_count = max(
        estimate_task_count(row_count * _SORT_WEIGHT),
        spark.sparkContext.defaultParallelism,
    )
    bucket = F.pmod(F.xxhash64("transaction_id"), F.col("_shares"))
    bucket_offset = F.col("_first") + F.col("_size") * bucket / F.col("_shares")
    join_condition = F.col(MONTH_COLUMN).eqNullSafe(F.col("_month"))
    return (
        transactions.join(
            F.broadcast(spark.createDataFrame(months)), join_condition, "left"
        )
        .withColumn(
            "_task", (bucket_offset * task_count / max(row_count, 1)).cast("int")
        )
        .drop(*months.column_names)
        .repartitionById(task_count, "_task")
        .drop("_task")
        .sortWithinPartitions(MONTH_COLUMN, "customer_id")
    )
