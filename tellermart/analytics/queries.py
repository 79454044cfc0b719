"""Named analytics queries.

Most of them read deduplicated but uncorrected source records. Negative balances and out-of-range
ages are retained because analysts need to see them.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults, policy
from tellermart.analytics import (
    branches,
    correlation,
    credit,
    customer_value,
    customers,
    digital_campaign,
    flagged_accounts,
    forecast,
    fraud,
    income,
    loan_trends,
    sketches,
    velocity,
)
from tellermart.cleaning.impute import impute_unrounded
from tellermart.feeds.monthly_volume import monthly_volume
from tellermart.mart import Mart
from tellermart.sources.parquet import read_table
from tellermart.sources.schemas import CUSTOMER_UPDATES, LOAN_UPDATES
from tellermart.sources.store import open_output_store


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment, by risk tier and by both."""
    return customers.distribution(Mart.open(spark, data_dir).deduplicated().customers)


def income_histogram(
    spark: SparkSession, data_dir: str, bins: int = income.BINS
) -> DataFrame:
    """Build an income histogram per segment, with incomes capped at the 97th percentile."""
    return income.income_histogram(
        Mart.open(spark, data_dir).deduplicated().customers, bins
    )


def income_score_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = customers.SCATTER_POINTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return a reproducible customer sample for a scatter plot of income against credit score."""
    return customers.income_score_sample(
        Mart.open(spark, data_dir).cleaned().customers, size, seed
    )


def customer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between six customer attributes."""
    imputed = impute_unrounded(Mart.open(spark, data_dir).deduplicated().customers)
    return correlation.correlations(imputed, correlation.CUSTOMER_ATTRIBUTES)


def customer_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer attribute correlations as a square matrix."""
    imputed = impute_unrounded(Mart.open(spark, data_dir).deduplicated().customers)
    return correlation.correlation_matrix(imputed, correlation.CUSTOMER_ATTRIBUTES)


def customer_acquisition_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition and churn per region from the customer update feed."""
    snapshot = Mart.open(spark, data_dir).deduplicated().customers
    return customers.acquisition_and_churn(
        snapshot, read_table(spark, data_dir, CUSTOMER_UPDATES)
    )


def loan_portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active loan portfolio by product."""
    return credit.portfolio_mix(Mart.open(spark, data_dir).deduplicated().loans)


def loans_with_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active loan with its borrower attributes and days-past-due bucket."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return credit.loans_with_borrower(mart.loans, mart.customers)


def delinquency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delinquent and non-performing loans by product and risk tier."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return credit.delinquency_summary(mart.loans, mart.customers)


def delinquency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a matrix of delinquency rates by product and risk tier."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return credit.delinquency_heatmap(mart.loans, mart.customers)


def npl_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's non-performing loan balance with the regional limit."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return credit.npl_by_region(mart.loans, mart.customers)


def card_utilization_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of late payment for high-utilization cards."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return credit.utilization_payment_risk(mart.cards, mart.customers)


def weekly_delinquency_trend(
    spark: SparkSession,
    data_dir: str,
    first_week_end: date = defaults.FIRST_WEEK_END,
    weeks: int = defaults.TREND_WEEKS,
) -> DataFrame:
    """Compute weekly delinquency by product and region from the loan update feed."""
    mart = Mart.open(spark, data_dir).deduplicated()
    updates = read_table(spark, data_dir, LOAN_UPDATES)
    return loan_trends.weekly_delinquency(
        mart.loans, updates, mart.customers, first_week_end, weeks
    )


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between delinquency buckets from the loan update feed."""
    loans = Mart.open(spark, data_dir).corrected().loans
    return loan_trends.roll_rates(loans, read_table(spark, data_dir, LOAN_UPDATES))


def npl_change_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states where non-performing loans rose or fell over the loan update feed."""
    mart = Mart.open(spark, data_dir).deduplicated()
    updates = read_table(spark, data_dir, LOAN_UPDATES)
    return loan_trends.npl_change_by_state(mart.loans, updates, mart.customers)


def loan_vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency by product and origination quarter."""
    return credit.delinquency_by_vintage(Mart.open(spark, data_dir).corrected().loans)


def monthly_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count and volume of completed transactions in a single batch."""
    return monthly_volume(Mart.open(spark, data_dir).deduplicated().transactions)


def fraud_monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud flags, losses and outcomes by month and category."""
    return fraud.monthly_by_category(Mart.open(spark, data_dir).flags)


def fraud_loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed fraud losses by category."""
    return fraud.confirmed_loss_by_category(Mart.open(spark, data_dir).flags)


def fraud_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fraud detection methods by precision."""
    return fraud.detection_summary(Mart.open(spark, data_dir).flags)


def fraud_loss_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction type's share of fraud losses and of all transactions."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return fraud.loss_by_transaction_type(mart.transactions, mart.flags)


def fraud_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from transaction to fraud flag for each detection method."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return fraud.detection_lag(mart.flags, mart.transactions)


def velocity_opening_cohorts(
    spark: SparkSession, data_dir: str, threshold: int = policy.BURST_TRANSACTIONS
) -> DataFrame:
    """Count new accounts, and those with transaction bursts, per two-week opening cohort."""
    mart = Mart.open(spark, data_dir).deduplicated()
    return velocity.opening_cohorts(
        mart.customers, mart.transactions, mart.flags, threshold
    )


def branch_attainment_gaps(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute the spread of branch attainment within regions and between quartiles."""
    return branches.attainment_gaps(Mart.open(spark, data_dir).performance, as_of)


def branch_peer_divergence(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compare each branch's attainment, sales and lending with peers of the same type and size."""
    mart = Mart.open(spark, data_dir)
    return branches.compare_to_peers(mart.performance, mart.branches, as_of)


def branch_transaction_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each branch's monthly transactions against branches of the same type."""
    return branches.transaction_benchmark(Mart.open(spark, data_dir))


def deposit_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deposits with their linear trend and its goodness of fit."""
    return forecast.fit_trend(Mart.open(spark, data_dir))


def deposit_forecast(
    spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON_MONTHS
) -> DataFrame:
    """Forecast monthly deposits from the linear trend, with an error band."""
    return forecast.linear_forecast(Mart.open(spark, data_dir), horizon)


def deposit_forecast_seasonal(
    spark: SparkSession, data_dir: str, horizon: int = forecast.HORIZON_MONTHS
) -> DataFrame:
    """Forecast monthly deposits from trend and seasonality, with an error band."""
    return forecast.seasonal_forecast(Mart.open(spark, data_dir), horizon)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of transacting customers by month and channel."""
    return sketches.active_customers(Mart.open(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per transaction type."""
    return sketches.amount_percentiles(
        Mart.open(spark, data_dir).deduplicated().transactions
    )


def approx_segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate medians and income cap per customer segment."""
    return sketches.segment_percentiles(
        Mart.open(spark, data_dir).deduplicated().customers
    )


def fraud_flagged_accounts_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-day count of flagged accounts per day, and whether it is rising."""
    return flagged_accounts.rolling_flag_metrics(Mart.open(spark, data_dir).flags)


def customer_value_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Write each active customer's revenue and value tier, and a summary by value and risk."""
    tiers = customer_value.value_tiers(Mart.open(spark, data_dir), as_of)
    with open_output_store(spark, output_dir).commit() as commit:
        written = commit.replace("customer_value_tiers", tiers)
        commit.replace("value_by_risk", customer_value.value_by_risk(written))
    return written


def digital_onboarding_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = defaults.CAMPAIGN_START,
    end: date = defaults.AS_OF,
    target: Decimal = policy.DIGITAL_ADOPTION_TARGET,
    goal: Decimal = policy.DIGITAL_CAMPAIGN_GOAL,
) -> DataFrame:
    """Write the campaign list for regions below the digital adoption target."""
    mart = Mart.open(spark, data_dir)
    campaign = digital_campaign.onboarding_targets(mart, start, end, target, goal)
    return open_output_store(spark, output_dir).replace(
        "digital_onboarding_targets", campaign
    )
