"""Monthly customer churn, computed from the customer master and its change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.dates import month_label
from tellermart.functions.derivations import indicator
from tellermart.functions.ratio import Ratio
from tellermart.operators.dedup import get_latest_versions
from tellermart.operators.history import as_initial_versions
from tellermart.operators.reshape import sum_by_keys, union_by_name, fill_missing_months

_GROUP_KEYS = ("breakdown", "region")


def churn_by_month(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute churn for each month of the feed: customers active at its start but not at its end.

    Each customer version emits a delta when it takes effect and when it is superseded, so the cost
    scales with the number of changes rather than with customers times months.
    """
    update_month = F.trunc(F.col("updated_at").cast("date"), "month")
    first_month, last_month = updates.agg(
        F.min(update_month), F.max(update_month)
    ).first()
    baseline_month = F.add_months(_date_literal(first_month), -1)
    versions = union_by_name([as_initial_versions(customers), updates]).select(
        "customer_id",
        F.coalesce(update_month, baseline_month).alias("since"),
        "updated_at",
        "created_at",
        F.when(rules.is_active(), F.col("region")).alias("active_in"),
    )
    changes = get_latest_versions(versions, "customer_id", "since").withColumn(
        "was_active_in",
        F.lag("active_in").over(Window.partitionBy("customer_id").orderBy("since")),
    )
    boundary_months = F.explode(
        F.array(_date_literal(first_month), _date_literal(last_month))
    ).alias("month")
    total_placeholders = customers.sparkSession.range(1).select(
        boundary_months,
        F.lit("total").alias("breakdown"),
        F.lit(policy.ALL).alias("region"),
    )
    monthly_deltas = sum_by_keys(
        union_by_name([_compute_churn_deltas(changes), total_placeholders]),
        *_GROUP_KEYS,
        "month",
    )
    opening_active = F.sum("joined").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("month")
    )
    churn_rate = Ratio.of("churned", "opening_active")
    return (
        fill_missing_months(
            monthly_deltas.where(F.col("month") <= _date_literal(last_month)),
            "month",
            *_GROUP_KEYS,
        )
        .withColumn("opening_active", opening_active)
        .where((F.col("opening_active") > 0) | (F.col("breakdown") == "total"))
        .select(
            month_label("month").alias("report_month"),
            *_GROUP_KEYS,
            "opening_active",
            "churned",
            churn_rate.percent().alias("churn_rate_pct"),
            churn_rate.at_most(policy.MONTHLY_CHURN_LIMIT).alias("on_target"),
        )
    )


def _compute_churn_deltas(changes: DataFrame) -> DataFrame:
    """Expand each change into deltas for next month's opening count and this month's churn."""

    def build_delta(
        region_col: str, month_offset: int, active_delta: int, churned: Column
    ) -> Column:
        return F.struct(
            F.col(region_col).alias("region"),
            F.add_months("since", month_offset).alias("month"),
            F.lit(active_delta).cast("long").alias("joined"),
            churned.cast("long").alias("churned"),
        )

    deltas = F.array(
        build_delta("active_in", 1, active_delta=1, churned=F.lit(0)),
        build_delta("was_active_in", 1, active_delta=-1, churned=F.lit(0)),
        build_delta(
            "was_active_in", 0, active_delta=0, churned=indicator(F.isnull("active_in"))
        ),
    )
    return (
        changes.select(F.inline(deltas), F.lit(policy.ALL).alias("total"))
        .where(F.isnotnull("region"))
        .unpivot(["month", "joined", "churned"], ["region", "total"], *_GROUP_KEYS)
    )


def _date_literal(day: date | None) -> Column:
    return F.lit(day).cast("date")
