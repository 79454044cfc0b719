"""The branch performance report."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions import ratings, rules
from tellermart.functions.aggregates import mean
from tellermart.functions.ratio import Ratio

_MONTH_PATTERN = re.compile(r"\d{4}-(0[1-9]|1[0-2])")


def branch_performance(
    performance: DataFrame,
    branches: DataFrame,
    start_month: str,
    end_month: str,
    region: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics per active branch over a month range, flagged by overall attainment.

    ``per`` adds grouping columns, producing a separate report for each group.
    """
    for month in (start_month, end_month):
        if not _MONTH_PATTERN.fullmatch(month):
            raise ValueError(f"expected a month like 2026-03, got {month!r}")

    attainment = Ratio(F.sum("actual_deposits"), F.sum("deposit_target"))
    metrics = {
        "months_reported": F.count("*"),
        "total_actual_deposits": attainment.numerator,
        "total_deposit_target": attainment.denominator,
        "overall_attainment_pct": attainment.rounded_percent(),
        "total_new_accounts": F.sum("new_accounts_opened"),
        "total_loan_originations": F.sum("loan_originations"),
        "total_opex": F.sum("operating_expenses"),
        "avg_csat_score": mean("csat_score").value(),
        "avg_sla_adherence_pct": mean("sla_adherence_rate").percent(),
        "avg_rev_per_employee": mean("revenue_per_employee").value(),
        "performance_flag": ratings.performance_flag(attainment),
    }
    return (
        performance.where(F.col("report_month").between(start_month, end_month))
        .where(rules.optional_filter("region", region))
        .groupBy(*per, "branch_id", "region")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(branches.where(rules.is_active()).drop("region"), "branch_id")
        .select(
            *per,
            "branch_id",
            "branch_name",
            "city",
            "state",
            "region",
            "branch_type",
            "num_employees",
            *metrics,
        )
    )
