"""Named queries for the operational reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.functions import rules
from tellermart.mart import Mart
from tellermart.reports import branches, customers, fraud, loans
from tellermart.sources.schemas import CUSTOMERS
from tellermart.sources.store import TableStore, open_output_store


def report_branch_performance(
    spark: SparkSession,
    data_dir: str,
    start_month: str = defaults.BRANCH_REPORT_START,
    end_month: str = defaults.BRANCH_REPORT_END,
    region: str | None = None,
) -> DataFrame:
    """Report branch metrics over a month range, flagging underperformers and outperformers."""
    mart = Mart.open(spark, data_dir)
    return branches.branch_performance(
        mart.performance, mart.branches, start_month, end_month, region
    )


def report_loan_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.AS_OF,
    loan_type: str | None = None,
) -> DataFrame:
    """Report loan exposure by type, region, risk tier and delinquency bucket."""
    mart = Mart.open(spark, data_dir).corrected()
    return loans.compute_loan_risk(mart.loans, mart.customers, as_of, loan_type)


def loan_early_warning_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loan_type: str | None = None,
) -> DataFrame:
    """Write the collections call list of loans approaching delinquency."""
    mart = Mart.open(spark, data_dir).corrected()
    at_risk_loans = loans.find_early_warning_loans(
        mart.loans, mart.customers, loan_type
    )
    return open_output_store(spark, output_dir).replace(
        "loan_early_warnings", at_risk_loans
    )


def report_fraud_summary(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.FRAUD_REPORT_START,
    end: date = defaults.AS_OF,
    detection_method: str | None = None,
) -> DataFrame:
    """Summarize fraud flags, losses and outcomes over a date range."""
    return fraud.summarize_fraud_flags(
        Mart.open(spark, data_dir).flags, start, end, detection_method
    )


def report_customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: str = defaults.PROFILE_CUSTOMER,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Return one customer's account review, writing its five sections if ``output_dir`` is set."""
    sections = customers.build_account_review(
        Mart.open(spark, data_dir), customer_id, as_of
    )
    if output_dir:
        with TableStore(spark, output_dir).commit() as commit:
            sections = commit.replace_all(customers.sort_review_sections(sections))
    return customers.build_review_overview(sections).drop("customer_id")


def report_high_risk_reviews(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the account reviews of all active high-risk customers in one DataFrame."""
    mart = Mart.open(spark, data_dir)
    is_at_risk = rules.is_active() & rules.is_high_risk()
    high_risk_ids = mart.deduplicated().select(
        CUSTOMERS, "customer_id", where=is_at_risk
    )
    return customers.build_review_overview(
        customers.account_reviews(mart, high_risk_ids, as_of)
    )


def customer_profiles_all(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Summarize tenure, loans, cards, activity and fraud history for each customer."""
    return customers.build_risk_profiles(Mart.open(spark, data_dir), as_of)


def customer_recent_transactions(
    spark: SparkSession, data_dir: str, count: int = customers.RECENT_TRANSACTIONS
) -> DataFrame:
    """Return the latest transactions for each customer."""
    return customers.get_recent_activity(
        Mart.open(spark, data_dir).corrected().transactions, count
    )
