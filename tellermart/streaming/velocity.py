"""Alerts for bursts of transactions on new accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellermart import policy
from tellermart.analytics.velocity import (
    detect_bursts,
    daily_activity,
    filter_new_account_activity,
)
from tellermart.functions.dates import month_label, month_sequence
from tellermart.operators.reshape import sum_by_keys
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import cached, staged
from tellermart.sources.store import Commit, TableStore
from tellermart.streaming import runner
from tellermart.streaming.first_arrivals import deduplicate_batch, with_duplicate_counts

OPENINGS_TABLE = "account_openings"
ACTIVITY_TABLE = "new_account_activity"
ALERTS_TABLE = "velocity_alerts"
COHORT_COLUMN = "open_month"


def write_account_openings(store: TableStore, customers_df: DataFrame) -> DataFrame:
    """Write each customer's account opening date, partitioned by month, and return the table."""
    openings = customers_df.select(
        "customer_id",
        "account_open_date",
        month_label("account_open_date").alias(COHORT_COLUMN),
    )
    return store.replace(
        OPENINGS_TABLE, openings.hint("rebalance", COHORT_COLUMN), COHORT_COLUMN
    )


def start_velocity_alerts(
    transactions: DataFrame,
    openings: DataFrame,
    store: TableStore,
    threshold: int = policy.BURST_TRANSACTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain burst alerts. ``openings`` is a static table from :func:`write_account_openings`.

    Daily counts are retained only for an account's first days. Openings, counts and alerts are
    partitioned by account opening month, so a batch of one day's transactions reads and rewrites
    only the four partitions whose accounts were new on that day.
    """
    key = TRANSACTIONS.key

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with (
            staged(batch_df, store.location) as staged_df,
            cached(daily_activity(deduplicate_batch(staged_df, key))) as activity_df,
        ):
            cohorts = _get_new_account_cohorts(activity_df)
            is_affected_cohort = F.col(COHORT_COLUMN).isin(cohorts)
            new_account_activity_df = filter_new_account_activity(
                activity_df, openings.where(is_affected_cohort)
            )
            increments_df = _with_cohort(
                new_account_activity_df, "transaction_date"
            ).hint("rebalance", COHORT_COLUMN)
            commit.append(ACTIVITY_TABLE, increments_df, COHORT_COLUMN)
        history_df = (
            commit.read(ACTIVITY_TABLE).where(is_affected_cohort).drop(COHORT_COLUMN)
        )
        daily_totals_df = sum_by_keys(
            history_df, "customer_id", "transaction_date", "account_age_days"
        )
        alerts_df = _with_cohort(
            detect_bursts(daily_totals_df, threshold), "alert_date"
        )
        commit.replace_partitions(ALERTS_TABLE, alerts_df, COHORT_COLUMN, cohorts)

    counted_df = with_duplicate_counts(
        transactions, key, ["customer_id", "transaction_date", "amount"]
    )
    return runner.start(counted_df, store, process_batch, interval)


def _get_new_account_cohorts(activity_df: DataFrame) -> list[str]:
    """Return the opening months of accounts that count as new on any date in ``activity_df``."""
    earliest_month = F.trunc(
        F.date_sub("transaction_date", policy.NEW_ACCOUNT_DAYS), "month"
    )
    months_df = activity_df.select(
        F.explode(month_sequence(earliest_month, "transaction_date")).alias("month")
    )
    return [
        month for [month] in months_df.distinct().select(month_label("month")).collect()
    ]


def _with_cohort(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn(
        COHORT_COLUMN, month_label(F.date_sub(date_column, F.col("account_age_days")))
    )
