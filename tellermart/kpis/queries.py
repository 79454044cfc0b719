"""Named queries for the key performance indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellermart.defaults import AS_OF
from tellermart.kpis import (
    churn,
    customers,
    efficiency,
    financial,
    geography,
    operations,
    risk,
    targets,
)
from tellermart.kpis.weighting import Weighting
from tellermart.mart import Mart
from tellermart.sources.parquet import read_table
from tellermart.sources.schemas import CUSTOMER_UPDATES


def kpi_ldr_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly loan-to-deposit ratio and whether it is within the target range."""
    return financial.loan_to_deposit_by_month(Mart.open(spark, data_dir))


def kpi_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual interest income and portfolio share for each loan product."""
    return financial.revenue_by_product(Mart.open(spark, data_dir).cleaned().loans)


def kpi_cost_to_income_region(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 12-month cost-to-income ratio for each region."""
    return financial.cost_to_income_by_region(
        Mart.open(spark, data_dir).performance, as_of
    )


def kpi_nim_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimated monthly net interest margin with the 3.2 percent target."""
    return financial.interest_margin_by_month(Mart.open(spark, data_dir))


def kpi_revenue_by_business_line(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down estimated annual revenue across loans, cards and deposits."""
    return financial.revenue_by_business_line(Mart.open(spark, data_dir), as_of)


def kpi_regional_efficiency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly per-employee revenue and cost, SLA and digital adoption by region."""
    return efficiency.regional_efficiency(Mart.open(spark, data_dir))


def branch_cost_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost-to-income limit breaches by branch, with their amount and duration."""
    mart = Mart.open(spark, data_dir)
    return efficiency.cost_overruns(mart.performance, mart.branches)


def kpi_delinquency_product_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delinquent loan counts and balances by product and borrower region."""
    mart = Mart.open(spark, data_dir).corrected()
    return risk.delinquency_by_product_and_region(mart.loans, mart.customers)


def kpi_npl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-performing loan ratio by product, with an alert if it exceeds the limit."""
    return risk.npl_ratio_by_product(Mart.open(spark, data_dir).corrected().loans)


def kpi_fraud_trend_12m(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return 12 months of fraud flags and losses by category and detection method."""
    return risk.fraud_trend(Mart.open(spark, data_dir).flags, as_of)


def kpi_high_risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active customers by risk tier, segment and region."""
    return risk.risk_concentration(Mart.open(spark, data_dir).cleaned().customers)


def kpi_fraud_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fraud loss with its year-to-date total and rank within the year."""
    return risk.fraud_loss_year_to_date(Mart.open(spark, data_dir).flags)


def kpi_branch_attainment_6m(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank active branches within their region by six-month deposit attainment."""
    mart = Mart.open(spark, data_dir)
    return operations.branch_attainment(mart.performance, mart.branches, as_of)


def kpi_branch_quartiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each branch's quartile and percentile by six-month deposit attainment."""
    return operations.branch_quartiles(Mart.open(spark, data_dir).performance, as_of)


def kpi_digital_split_monthly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly split of digital and branch transactions over 12 months."""
    return operations.digital_split_by_month(Mart.open(spark, data_dir), as_of)


def kpi_rolling_3m_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume by customer region, with its three-month rolling mean and change."""
    return operations.rolling_volume_by_region(Mart.open(spark, data_dir))


def kpi_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment summary weighted by loan-card pairs, to match legacy reports."""
    return customers.segment_summary(Mart.open(spark, data_dir), Weighting.PAIRED)


def kpi_segment_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment summary with each customer, loan and card counted once."""
    return customers.segment_summary(Mart.open(spark, data_dir), Weighting.ONCE)


def kpi_high_util_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return open cards with utilization above 80 percent, for outreach."""
    mart = Mart.open(spark, data_dir).corrected()
    return customers.high_utilization_cards(mart.cards, mart.customers, as_of)


def kpi_card_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return open cards approaching 80 percent utilization."""
    mart = Mart.open(spark, data_dir).corrected()
    return customers.cards_nearing_high_utilization(mart.cards, mart.customers, as_of)


def kpi_relationship_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare products per customer, cross-sell rate and customer default rate with targets."""
    mart = Mart.open(spark, data_dir).corrected()
    return customers.relationship_health(mart.customers, mart.loans)


def kpi_acquisition_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly customer acquisition by region with the 2 percent growth target."""
    return customers.acquisition_by_month(
        Mart.open(spark, data_dir).corrected().customers
    )


def kpi_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly customer churn by region with the 1.5 percent limit."""
    customer_master = Mart.open(spark, data_dir).deduplicated().customers
    return churn.churn_by_month(
        customer_master, read_table(spark, data_dir, CUSTOMER_UPDATES)
    )


def kpi_state_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state risk heatmap weighted by loan-transaction pairs, to match legacy reports."""
    return geography.state_heatmap(Mart.open(spark, data_dir), Weighting.PAIRED)


def kpi_state_heatmap_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state risk heatmap with each customer, loan and flag counted once."""
    return geography.state_heatmap(Mart.open(spark, data_dir), Weighting.ONCE)


def kpi_target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank's 11 headline KPIs and whether each meets its target."""
    return targets.target_scorecard(Mart.open(spark, data_dir))
