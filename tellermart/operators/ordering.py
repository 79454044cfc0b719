"""Exact positions, ranks and quantiles in groups of any size.

A window function sorts an entire group in one task. These operators range-partition the rows
instead, number each partition independently, and add the row count of the preceding partitions.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``rows_before`` (preceding rows in the group) and ``group_rows`` (the group size).

    ``order_by`` must be unique within a group, and the ``within`` columns must not be null. If
    ``weight`` is given, each row counts as that many rows. The range partitions are materialized
    eagerly because their bounds are sampled and would differ between evaluations.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    row_weight = F.col(weight) if weight else F.lit(1)
    range_keys = [*within, "_range"]

    group_window = Window.partitionBy(*within)
    offset = F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            *range_keys,
            offset.alias("_offset"),
            F.sum("_size").over(group_window).alias("group_rows")
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_before = F.col("_offset") + F.sum(row_weight).over(running_window) - row_weight
    return partitioned.join(offsets, range_keys).select(
        *df.columns, rows_before.alias("rows_before"), "group_rows"
    )


def with_file_position(df: DataFrame, *within: str) -> DataFrame:
    """Apply :func:`with_position` in file order. ``df`` must come directly from a file scan."""
    source_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_position(
        df.withColumn("_origin", source_position), ["_origin"], within
    ).drop("_origin")


def with_rank(
    df: DataFrame,
    score_column: str,
    tie_breakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_position` by descending score and add ``rows_ahead``.

    ``rows_ahead`` is the number of rows in the group with a strictly higher score.
    """
    numbered = with_position(df, [F.desc(score_column), *tie_breakers], within)
    ranks = numbered.groupBy(*within, score_column).agg(
        F.min("rows_before").alias("rows_ahead")
    )
    return lookup(numbered, ranks, *within, score_column)


def rank() -> Column:
    """Return the 1-based rank, with gaps after ties. Requires :func:`with_rank`."""
    return (F.col("rows_ahead") + 1).cast("int")


def percent_rank() -> Column:
    """Return the fraction of other rows with a higher score. Requires :func:`with_rank`."""
    return F.col("rows_ahead") / F.greatest(F.col("group_rows") - 1, F.lit(1))


def ntile(num_tiles: int) -> Column:
    """Return the 1-based tile number. Requires :func:`with_position`.

    Remainder rows go to the first tiles.
    """
    rows_before = F.col("rows_before")
    base_size = F.call_function("div", F.col("group_rows"), F.lit(num_tiles))
    remainder = F.col("group_rows") % num_tiles
    index = F.when(
        rows_before < remainder * (base_size + 1),
        F.call_function("div", rows_before, base_size + 1),
    ).otherwise(F.call_function("div", rows_before - remainder, base_size))
    return (index + 1).cast("int")


def value_distribution(df: DataFrame, column: str, within: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null values with their count (``copies``) and position."""
    counts = (
        df.dropna(subset=column)
        .groupBy(*within, column)
        .agg(F.count("*").alias("copies"))
    )
    return with_position(counts, [column], within, weight="copies")


def quantile(column: str, fraction: Decimal) -> Column:
    """Aggregate a group's :func:`value_distribution` into a linearly interpolated quantile."""

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("rows_before") <= index, F.col(column)))

    position = (F.col("group_rows") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1)
