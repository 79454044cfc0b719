"""Aggregate expressions. Money is summed as decimals, so results don't depend on row order."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tellermart.functions.ratio import Ratio

MONEY_TYPE = "decimal(28,2)"


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def money_total(value: Column | str, condition: Column | None = None) -> Column:
    """Return :func:`total` cast to the decimal type that reports use for monetary sums."""
    return total(value, condition).cast(MONEY_TYPE)


def mean(value: Column | str) -> Ratio:
    """Return the exact mean of the non-null values, or null if there are none."""
    return Ratio(F.sum(value), F.count(value))


def weighted_mean(value: str, weight: Column) -> Ratio:
    """Return the exact mean of the non-null values, weighted by ``weight``."""
    column = F.col(value)
    return Ratio(F.sum(column * weight), F.sum(F.when(column.isNotNull(), weight)))


def global_window() -> WindowSpec:
    """Return an unpartitioned window, which Spark evaluates in a single task.

    Use it for summaries with one row per category or month, where it avoids a second scan of the
    fact table. For customer-, branch- or record-level data, use ``operators.ordering``.
    """
    return Window.partitionBy()


def percent_of_total(column: str) -> Column:
    """Return each summary row's value as a percentage of the grand total."""
    return Ratio(F.col(column), F.sum(column).over(global_window())).percent()


def percent_of_group(column: str, *group_keys: str) -> Column:
    """Return each summary row's value as a percentage of its group's total."""
    return Ratio(
        F.col(column), F.sum(column).over(Window.partitionBy(*group_keys))
    ).percent()
