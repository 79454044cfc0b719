"""Branch attainment, channel mix and transaction volume KPIs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import MONEY_TYPE, mean, money_total
from tellermart.functions.dates import month_label, months_before
from tellermart.functions.ratio import Ratio
from tellermart.mart import Mart
from tellermart.operators import ordering
from tellermart.operators.rollup import aggregate_by_customer_attributes
from tellermart.sources.schemas import TRANSACTIONS

# A branch that was reported under two regions or states is ranked once under each.
BRANCH_GROUP_KEYS = ("branch_id", "region", "state")


def branch_attainment(
    performance: DataFrame, branches: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Aggregate recent metrics for active branches, ranked by mean attainment within region."""
    metrics = {
        "avg_attainment_pct": mean("deposit_attainment").percent(),
        "total_actual_deposits": F.sum("actual_deposits"),
        "total_deposit_target": F.sum("deposit_target"),
        "total_new_accounts": F.sum("new_accounts_opened"),
        "total_loan_originations": F.sum("loan_originations"),
        "avg_csat": mean("csat_score").value(),
        "avg_sla_pct": mean("sla_adherence_rate").percent(),
    }
    active_branches = branches.where(rules.is_active()).select(
        "branch_id", "city", "state", "branch_type"
    )
    branch_metrics = (
        performance.where(rules.reported_since(as_of, months))
        .groupBy("branch_id", "region")
        .agg(
            _exact_attainment(),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .join(active_branches, "branch_id")
    )
    ranked = ordering.with_rank(
        branch_metrics, "attainment", ["branch_id"], within=["region"]
    )
    return ranked.select(
        "branch_id",
        "city",
        "state",
        "region",
        "branch_type",
        *metrics,
        ordering.rank().alias("regional_rank"),
    )


def aggregate_branch_metrics(
    performance: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Aggregate recent ``attainment``, CSAT and loan originations by ``BRANCH_GROUP_KEYS``."""
    return (
        performance.where(rules.reported_since(as_of, months))
        .groupBy(*BRANCH_GROUP_KEYS)
        .agg(
            _exact_attainment(),
            mean("csat_score").value().alias("avg_csat"),
            F.sum("loan_originations").alias("total_loan_originations"),
        )
    )


def branch_quartiles(performance: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Assign each branch a quartile (1 is best) and percentile (0 is best) by recent attainment."""
    branch_metrics = aggregate_branch_metrics(performance, as_of, months)
    return ordering.with_rank(branch_metrics, "attainment", BRANCH_GROUP_KEYS).select(
        *BRANCH_GROUP_KEYS,
        F.col("attainment").cast("double").alias("avg_attainment"),
        "avg_csat",
        "total_loan_originations",
        ordering.ntile(4).alias("performance_quartile"),
        ordering.percent_rank().alias("performance_percentile"),
    )


def digital_split_by_month(mart: Mart, as_of: date, months: int = 12) -> DataFrame:
    """Compute the monthly digital versus branch split of recent completed transactions."""
    is_recent = mart.dated(months_before(as_of, months))
    completed_transactions = mart.deduplicated().select(
        TRANSACTIONS,
        "amount",
        report_month=F.trunc("transaction_date", "month"),
        digital=rules.is_digital(),
        in_branch=F.col("channel").isin(*policy.BRANCH_CHANNELS),
        where=rules.is_completed() & is_recent,
    )
    digital_count = F.count_if("digital")
    return (
        completed_transactions.groupBy("report_month")
        .agg(
            digital_count.alias("digital_txn_count"),
            F.count_if("in_branch").alias("branch_txn_count"),
            F.count("*").alias("total_txn_count"),
            Ratio(digital_count, F.count("*"))
            .rounded_percent()
            .alias("digital_adoption_pct"),
            money_total("amount", F.col("digital")).alias("digital_txn_volume"),
            F.sum("amount").alias("total_txn_volume"),
        )
        .withColumn("report_month", month_label("report_month"))
    )


def rolling_volume_by_region(mart: Mart) -> DataFrame:
    """Compute monthly completed transaction volume by region, with its rolling mean and change.

    Months without completed transactions are skipped rather than treated as zero.
    """
    completed_transactions = mart.deduplicated().select(
        TRANSACTIONS,
        "customer_id",
        "amount",
        month=F.trunc("transaction_date", "month"),
        marked=rules.is_marked_fraud(),
        where=rules.is_completed(),
    )
    monthly_totals = aggregate_by_customer_attributes(
        completed_transactions,
        mart.deduplicated().customers,
        by=["region", "month"],
        txn_count=F.count("*"),
        txn_volume=F.sum("amount"),
        fraud_flags=F.count_if("marked"),
    )
    region_window = Window.partitionBy("region").orderBy("month")
    rolling_window = region_window.rowsBetween(-2, 0)
    rolling_avg = Ratio(
        F.sum("txn_volume").over(rolling_window), F.count("*").over(rolling_window)
    )
    prior_volume = F.lag("txn_volume").over(region_window)
    return monthly_totals.select(
        "region",
        month_label("month").alias("report_month"),
        "txn_count",
        "txn_volume",
        "fraud_flags",
        rolling_avg.value().alias("rolling_3mo_avg_volume"),
        prior_volume.alias("prior_month_volume"),
        (F.col("txn_volume") - prior_volume).cast(MONEY_TYPE).alias("mom_change"),
    )


def _exact_attainment() -> Column:
    """Compute mean attainment as a high-precision decimal; doubles could make ties unequal."""
    return (F.sum("deposit_attainment") / F.count("*")).alias("attainment")
