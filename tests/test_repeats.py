"""Duplicate keys are counted exactly, with bounded partition sizes."""

from collections import Counter

from pyspark.sql import functions as F

from tellermart.operators.repeats import count_duplicate_keys, partition_by_key
from tests.support.comparison import values


def test_counts_duplicates_for_rare_hot_and_null_keys(spark, small_tasks):
    keys = [*map(str, range(500)), "1", "2", "2", None, None, *["hot"] * 300]
    duplicates_df = count_duplicate_keys(
        spark.createDataFrame(zip(keys), "id string"), "id"
    )
    expected = {key: count for key, count in Counter(keys).items() if count > 1}
    assert values(duplicates_df, "id", "copies") == expected


def test_partition_by_key_bounds_partition_size_and_isolates_hot_keys(
    spark, small_tasks
):
    df = spark.range(12_000).select(F.least("id", F.lit(6_000)).alias("id"))
    hot_df, partitioned_df = partition_by_key(
        df, "id", 12_000, spark.range(6_000, 6_001)
    )
    sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (hot_df.count(), sum(sizes)) == (6_000, 6_000)
    assert max(sizes) <= 200
