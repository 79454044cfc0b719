"""Helpers to union, aggregate and sort DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.aggregates import total, global_window
from tellermart.functions.dates import month_sequence


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Like :func:`union_by_name`, with each DataFrame's name in a new first column."""
    return union_by_name(
        df.select(F.lit(name).alias(name_column), "*") for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame with its name and ``row_count``."""
    counts = {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()}
    return union_with_source(counts, name_column)


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Sum all other columns per key, keeping their types. An empty sum is 0."""
    sums = [
        total(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def with_total_row(summary: DataFrame, key: str, breakdown: str) -> DataFrame:
    """Append a grand total row to an additive summary, even if the summary is empty.

    A leading ``breakdown`` column distinguishes the detail rows from the ``total`` row.
    """
    grand_total = sum_by_keys(summary.drop(key)).withColumn(key, F.lit(policy.ALL))
    return union_with_source({breakdown: summary, "total": grand_total}, "breakdown")


def fill_missing_months(
    summary: DataFrame, month_column: str, *group_by: str
) -> DataFrame:
    """Zero-fill missing months from each group's first month to the summary's last month.

    ``month_column`` must hold the first day of each month.
    """
    next_month = F.lead(month_column).over(
        Window.partitionBy(*group_by).orderBy(month_column)
    )
    fill_until = F.coalesce(
        F.date_sub(next_month, 1), F.max(month_column).over(global_window())
    )
    exploded = summary.withColumn("_until", fill_until).withColumn(
        "_month", F.explode(month_sequence(month_column, "_until"))
    )
    metrics = (
        F.when(F.col("_month") == F.col(month_column), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in summary.columns
        if name not in (month_column, *group_by)
    )
    return exploded.select(*group_by, F.col("_month").alias(month_column), *metrics)


def sort_by_columns(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Sort by the given columns. Use ``name:desc`` to sort descending with nulls last."""
    return df.orderBy(
        *(
            F.desc(key.removesuffix(":desc")) if key.endswith(":desc") else key
            for key in keys
        )
    )
