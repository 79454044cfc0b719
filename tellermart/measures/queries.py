"""Named queries for the measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellermart.mart import Mart
from tellermart.measures import tables
from tellermart.measures.definitions import MEASURES
from tellermart.measures.evaluation import evaluate
from tellermart.measures.model import Slicers


def measures_any_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = ("customer_region", "year_quarter"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Return the given measures (all by default), grouped by ``by`` and filtered by ``slicers``."""
    return evaluate(Mart.open(spark, data_dir), measures or list(MEASURES), by, slicers)


def measures_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction measures by customer region."""
    return tables.transactions_by_region(Mart.open(spark, data_dir))


def measures_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan measures and their status indicators by originating branch."""
    return tables.loans_by_branch(Mart.open(spark, data_dir))


def measures_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud case measures by category, with a grand total."""
    return tables.flags_by_category(Mart.open(spark, data_dir))


def measures_customers_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and card measures by segment."""
    return tables.customers_and_cards_by_segment(Mart.open(spark, data_dir))


def measures_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branch measures and their status indicators by region and branch type."""
    return tables.branches_by_region_and_type(Mart.open(spark, data_dir))


def measures_cross_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan-to-deposit ratio and net interest margin by region and quarter."""
    return tables.margin_by_region_and_quarter(Mart.open(spark, data_dir))


def calendar_daily_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar with daily deposits and their three-month rolling average."""
    return tables.deposits_by_day(Mart.open(spark, data_dir))


def deposit_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deposits with month-over-month, year-over-year and year-to-date measures."""
    return tables.deposits_by_month(Mart.open(spark, data_dir))


def fraud_loss_ytd_by_transaction_month(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return fraud losses by transaction month, with year-to-date totals."""
    return tables.fraud_loss_by_transaction_month(Mart.open(spark, data_dir))
