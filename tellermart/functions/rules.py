"""Business rules expressed as column predicates on the mart's tables."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.dates import month_label, months_before


def optional_filter(column: str, value: object | None) -> Column:
    """Match rows where ``column`` equals ``value``, or all rows if ``value`` is None."""
    return F.lit(True) if value is None else F.col(column) == value


def is_active() -> Column:
    """Match customers, branches or cards that are marked active."""
    return F.col("is_active") == 1


def is_high_risk() -> Column:
    """Match customers at or above the high-risk tier."""
    return F.col("risk_tier") >= policy.HIGH_RISK_TIER


def is_completed() -> Column:
    """Match completed transactions."""
    return F.col("status") == "Completed"


def is_deposit() -> Column:
    """Match completed deposits."""
    return is_completed() & F.col("transaction_type").isin(*policy.DEPOSIT_TYPES)


def is_withdrawal() -> Column:
    """Match completed withdrawals."""
    return is_completed() & F.col("transaction_type").isin(*policy.WITHDRAWAL_TYPES)


def is_digital() -> Column:
    """Match transactions made through a digital channel (app or online)."""
    return F.col("channel").isin(*policy.DIGITAL_CHANNELS)


def is_marked_fraud() -> Column:
    """Match transactions flagged by the upstream fraud system."""
    return F.col("is_fraud_flag") == 1


def is_outlier_amount() -> Column:
    """Match transactions above the outlier threshold, which need review."""
    return F.col("amount") > policy.OUTLIER_AMOUNT


def is_active_loan() -> Column:
    """Match loans that are not paid off. Written-off loans still count as exposure."""
    return F.col("loan_status") != "Paid Off"


def is_open_loan() -> Column:
    """Match loans that still accrue interest: neither paid off nor written off."""
    return ~F.col("loan_status").isin(*policy.CLOSED_LOAN_STATUSES)


def is_delinquent() -> Column:
    """Match loans that are at least 30 days past due, regardless of status."""
    return F.col("days_past_due") >= policy.DELINQUENT_DAYS


def is_npl() -> Column:
    """Match loans flagged as non-performing in the source data."""
    return F.col("is_npl") == 1


def is_open_card() -> Column:
    """Match active cards that are neither closed nor charged off."""
    return is_active() & ~F.col("payment_status").isin(*policy.CLOSED_CARD_STATUSES)


def is_high_utilization() -> Column:
    """Match cards with utilization above 80 percent."""
    return F.col("utilization_rate") > policy.HIGH_UTILIZATION


def is_over_limit() -> Column:
    """Match cards that exceed their credit limit."""
    return F.col("utilization_rate") > 1


def is_confirmed() -> Column:
    """Match flags whose investigation confirmed fraud."""
    return F.col("investigation_status") == "Confirmed Fraud"


def is_false_positive() -> Column:
    """Match flags whose investigation found no fraud."""
    return F.col("investigation_status") == "False Positive"


def reported_since(as_of: date, months: int) -> Column:
    """Match branch reports from ``months`` months before ``as_of`` onward, inclusive."""
    return F.col("report_month") >= month_label(months_before(as_of, months))
