"""Named queries that clean, mask or inject faults into a single table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.cleaning import faults
from tellermart.cleaning.layout import MONTH_COLUMN, repartition_by_month_and_customer
from tellermart.cleaning.masking import mask_names
from tellermart.mart import Mart
from tellermart.sources.schemas import CARDS, CUSTOMERS, LOANS, TRANSACTIONS
from tellermart.sources.store import open_output_store


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = defaults.CLEANING_TIME,
) -> DataFrame:
    """Write the deduplicated customer master with missing values imputed and ages clamped."""
    customers = Mart.open(spark, data_dir).cleaned(run_time).whole(CUSTOMERS)
    return open_output_store(spark, output_dir).replace(CUSTOMERS.name, customers)


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated transactions with null channels filled, an outlier flag and the month."""
    mart = Mart.open(spark, data_dir)
    transactions = repartition_by_month_and_customer(
        mart.cleaned().whole(TRANSACTIONS), mart.transactions
    )
    return open_output_store(spark, output_dir).replace(
        TRANSACTIONS.name, transactions, MONTH_COLUMN
    )


def clean_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = defaults.CLEANING_TIME,
) -> DataFrame:
    """Write deduplicated loans with missing rates imputed and negative balances corrected."""
    loans = Mart.open(spark, data_dir).cleaned(run_time).whole(LOANS)
    return open_output_store(spark, output_dir).replace(LOANS.name, loans)


def clean_credit_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated credit cards with an over-limit flag."""
    cards = Mart.open(spark, data_dir).cleaned().whole(CARDS)
    return open_output_store(spark, output_dir).replace(CARDS.name, cards)


def customer_masked_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer master with names masked, for analytics and test systems."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    return open_output_store(spark, output_dir).replace(
        CUSTOMERS.name, mask_names(customers)
    )


def dq_inject_faults(
    spark: SparkSession,
    data_dir: str,
    copies: int = faults.CUSTOMER_DUPLICATE_COUNT,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return the customer master with injected nulls and duplicates, for data quality testing."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    return faults.inject_faults(
        customers, CUSTOMERS.key, faults.CUSTOMER_NULL_RATES, copies, seed
    )
