"""Named queries that run a streaming job over all available data and then stop.

Each query replays the stored tables through ``<output_dir>/landing``. A rerun with the same output
directory resumes from the checkpoint and processes only new rows and landing files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellermart import policy
from tellermart.defaults import FEED_BATCHES
from tellermart.mart import Mart
from tellermart.sources.parquet import read_table
from tellermart.sources.schemas import FLAGS, LOAN_UPDATES, TRANSACTIONS
from tellermart.sources.store import open_output_store
from tellermart.streaming import flag_matching, fraud_rate, ingest, npl, velocity
from tellermart.streaming.backfill import backfill

LANDING_DIR = "landing"


def stream_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Stream transactions into a cleaned table, and return its daily totals per channel."""
    mart = Mart.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    start_job = partial(ingest.start_ingest, store=store)
    backfill(
        store.child(LANDING_DIR), {TRANSACTIONS: mart.transactions}, start_job, batches
    )
    return store.read(ingest.TOTALS_TABLE)


def stream_fraud_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Stream transactions, and return the days whose fraud rate exceeds the limit."""
    mart = Mart.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    start_job = partial(fraud_rate.start_fraud_rate_alerts, store=store)
    backfill(
        store.child(LANDING_DIR), {TRANSACTIONS: mart.transactions}, start_job, batches
    )
    return store.read(fraud_rate.ALERTS_TABLE)


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = FEED_BATCHES,
    threshold: int = policy.BURST_TRANSACTIONS,
) -> DataFrame:
    """Stream transactions, and return the bursts on accounts in their first 90 days."""
    mart = Mart.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    openings_df = velocity.write_account_openings(store, mart.deduplicated().customers)
    start_job = partial(
        velocity.start_velocity_alerts,
        openings=openings_df,
        store=store,
        threshold=threshold,
    )
    backfill(
        store.child(LANDING_DIR), {TRANSACTIONS: mart.transactions}, start_job, batches
    )
    return store.read(velocity.ALERTS_TABLE).drop(velocity.COHORT_COLUMN)


def stream_npl_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Stream loan updates, and return the days and products over the non-performing loan limit."""
    mart = Mart.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    start_job = partial(
        npl.start_npl_alerts, loans=mart.deduplicated().loans, store=store
    )
    updates_df = read_table(spark, data_dir, LOAN_UPDATES)
    backfill(store.child(LANDING_DIR), {LOAN_UPDATES: updates_df}, start_job, batches)
    return store.read(npl.ALERTS_TABLE)


def stream_flag_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = FEED_BATCHES,
    days: int = flag_matching.MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Stream flags and transactions, and return each flag joined to its transaction."""
    mart = Mart.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    start_job = partial(flag_matching.start_flag_matching, store=store, days=days)
    history = {FLAGS: mart.flags, TRANSACTIONS: mart.transactions}
    backfill(store.child(LANDING_DIR), history, start_job, batches)
    return store.read(flag_matching.MATCHES_TABLE)
