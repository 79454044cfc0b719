"""Named queries for the daily feeds. Reruns on the same output resume from the last commit."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.feeds import monthly_volume
from tellermart.feeds.arrivals import compute_batch_cutoffs
from tellermart.feeds.extract_lines import load_extract
from tellermart.feeds.fraud_cases import open_cases
from tellermart.feeds.transaction_merge import merge_files
from tellermart.feeds.upsert import UpsertJob
from tellermart.mart import Mart
from tellermart.sources import schemas
from tellermart.sources.parquet import read_table
from tellermart.sources.store import open_output_store
from tellermart.sources.text_lines import read_extract_lines


def transaction_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of the daily transaction files and quarantine the rest."""
    lines = read_extract_lines(spark, data_dir)
    return load_extract(open_output_store(spark, output_dir), lines)


def transaction_daily_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new, deduplicated transactions from the daily files and reconcile the line counts."""
    lines = read_extract_lines(spark, data_dir)
    return merge_files(
        open_output_store(spark, output_dir), Mart.open(spark, data_dir), lines
    )


def loan_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = defaults.FEED_BATCHES,
) -> DataFrame:
    """Upsert the loan feed into the stored loan table."""
    loans = Mart.open(spark, data_dir).deduplicated().loans
    feed = read_table(spark, data_dir, schemas.LOAN_UPDATES)
    job = UpsertJob(open_output_store(spark, output_dir), schemas.LOANS)
    return job.run(loans, feed, compute_batch_cutoffs(feed, batches))


def customer_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = defaults.FEED_BATCHES,
) -> DataFrame:
    """Upsert the valid rows of the customer feed into the stored customer table."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    feed = read_table(spark, data_dir, schemas.CUSTOMER_UPDATES)
    job = UpsertJob(
        open_output_store(spark, output_dir), schemas.CUSTOMERS, checked=True
    )
    return job.run(customers, feed, compute_batch_cutoffs(feed, batches))


def monthly_volume_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_cutoffs: Sequence[datetime] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Update the stored monthly volume with one batch per cutoff, plus one for remaining rows."""
    transactions = Mart.open(spark, data_dir).transactions
    [end] = compute_batch_cutoffs(transactions, 1)
    cutoffs = [*(cutoff for cutoff in load_cutoffs if cutoff < end), end]
    return monthly_volume.refresh(
        open_output_store(spark, output_dir), transactions, cutoffs
    )


def fraud_case_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open and store a pending case for each transaction marked as fraud that has no case yet."""
    return open_cases(open_output_store(spark, output_dir), Mart.open(spark, data_dir))
