"""The weekly loan reports for risk and collections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import money_total
from tellermart.functions.derivations import delinquency_bucket
from tellermart.functions.ratio import Ratio
from tellermart.operators.joins import lookup
from tellermart.operators.reshape import sum_by_keys
from tellermart.operators.rollup import aggregate_by_customer_attributes

_GROUP_COLUMNS = ("loan_type", "region", "risk_tier", "delinquency_bucket")


def compute_loan_risk(
    loans: DataFrame, customers: DataFrame, as_of: date, loan_type: str | None = None
) -> DataFrame:
    """Aggregate exposure by loan type, region, risk tier and delinquency bucket.

    Only active loans originated on or before ``as_of`` are included.
    """
    filtered_loans = loans.where(
        (F.col("origination_date") <= as_of)
        & rules.optional_filter("loan_type", loan_type)
    )
    return _with_rates(_aggregate_exposure(filtered_loans, customers))


def compute_weekly_loan_risk(
    loans: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return :func:`compute_loan_risk` for each weekly ``due_date`` from ``start`` through ``end``.

    Loans are aggregated once, in the first week they appear. Only the aggregates are exploded
    across later weeks.
    """
    week_offset = F.greatest(
        F.ceil(F.datediff("origination_date", F.lit(start)) / 7), F.lit(0)
    )
    dated_loans = loans.withColumn(
        "due_date", F.date_add(F.lit(start), 7 * week_offset.cast("int"))
    )
    report_dates = F.sequence("due_date", F.lit(end), F.make_dt_interval(F.lit(7)))
    new_exposure = _aggregate_exposure(
        dated_loans.where(F.col("due_date") <= end), customers, "due_date"
    )
    weekly_exposure = new_exposure.withColumn("due_date", F.explode(report_dates))
    return _with_rates(
        sum_by_keys(weekly_exposure, "due_date", *_GROUP_COLUMNS), "due_date"
    )


def find_early_warning_loans(
    loans: DataFrame, customers: DataFrame, loan_type: str | None = None
) -> DataFrame:
    """Return active loans that are at least 15 days past due but not yet delinquent."""
    days_past_due = F.col("days_past_due")
    at_risk_loans = loans.where(
        rules.is_active_loan()
        & (days_past_due >= policy.EARLY_WARNING_DAYS)
        & ~rules.is_delinquent()
        & rules.optional_filter("loan_type", loan_type)
    )
    borrowers = customers.select("customer_id", "region", "risk_tier")
    return lookup(at_risk_loans, borrowers, "customer_id", how="left").select(
        "loan_id",
        "customer_id",
        "loan_type",
        "branch_originated",
        "outstanding_balance",
        "days_past_due",
        (policy.DELINQUENT_DAYS - days_past_due).alias("days_to_delinquency"),
        "region",
        "risk_tier",
    )


def _aggregate_exposure(
    loans: DataFrame, customers: DataFrame, *extra_keys: str
) -> DataFrame:
    return aggregate_by_customer_attributes(
        loans.where(rules.is_active_loan()).withColumn(
            "delinquency_bucket", delinquency_bucket()
        ),
        customers,
        by=[*extra_keys, *_GROUP_COLUMNS],
        loan_count=F.count("*"),
        total_outstanding=F.sum("outstanding_balance"),
        total_days=F.sum("days_past_due"),
        npl_exposure=money_total("outstanding_balance", rules.is_npl()),
    )


def _with_rates(exposure: DataFrame, *extra_keys: str) -> DataFrame:
    return exposure.select(
        *extra_keys,
        *_GROUP_COLUMNS,
        "loan_count",
        "total_outstanding",
        Ratio.of("total_outstanding", "loan_count").value().alias("avg_balance"),
        Ratio.of("total_days", "loan_count").value().alias("avg_dpd"),
        "npl_exposure",
        Ratio.of("npl_exposure", "total_outstanding")
        .rounded_percent()
        .alias("npl_ratio_pct"),
    )
