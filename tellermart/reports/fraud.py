"""The daily report for fraud operations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.aggregates import mean
from tellermart.functions.dates import month_label
from tellermart.functions.derivations import indicator
from tellermart.functions.ratio import Ratio


def summarize_fraud_flags(
    flags: DataFrame,
    start: date,
    end: date,
    detection_method: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate flags in a date range by month, category, method and investigation status.

    Each row has a single status, so its two row-level rates are 0 or 100. To evaluate a detection
    method, use the ``group_`` rates, which cover all statuses for the month, category and method.
    ``per`` adds grouping columns, producing a separate report for each group.
    """
    group_window = Window.partitionBy(
        *per, "period_month", "flag_category", "detection_method"
    )
    flag_count = F.col("flag_count")

    def compute_row_rate(condition: Column) -> Column:
        return (indicator(condition) * 100).cast("decimal(18,2)")

    def compute_group_rate(condition: Column) -> Column:
        matching_count = F.sum(flag_count * indicator(condition)).over(group_window)
        return Ratio(
            matching_count, F.sum(flag_count).over(group_window)
        ).rounded_percent()

    return (
        flags.where(F.col("flag_date").between(start, end))
        .where(rules.optional_filter("detection_method", detection_method))
        .groupBy(
            *per,
            month_label("flag_date").alias("period_month"),
            "flag_category",
            "detection_method",
            "investigation_status",
        )
        .agg(
            F.count("*").alias("flag_count"),
            F.sum("flagged_amount").alias("total_flagged_amount"),
            F.sum("loss_amount").alias("total_confirmed_loss"),
            mean("loss_amount").value().alias("avg_loss_per_case"),
        )
        .select(
            "*",
            compute_row_rate(rules.is_false_positive()).alias(
                "false_positive_rate_pct"
            ),
            compute_row_rate(rules.is_confirmed()).alias("detection_precision_pct"),
            compute_group_rate(rules.is_false_positive()).alias(
                "group_false_positive_pct"
            ),
            compute_group_rate(rules.is_confirmed()).alias("group_precision_pct"),
        )
    )
