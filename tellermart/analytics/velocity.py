"""Velocity checks for transaction bursts on new accounts, a pattern typical of fraud rings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions.aggregates import MONEY_TYPE, total, global_window
from tellermart.functions.ratio import Ratio

COHORT_DAYS = 14


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and amount per customer and day.

    This limits downstream skew, as even the busiest customer has at most one row per day.
    """
    return transactions.groupBy("customer_id", "transaction_date").agg(
        F.count("*").alias("txn_count"), F.sum("amount").alias("txn_amount")
    )


def filter_new_account_activity(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter :func:`daily_activity` output to days when the account was new, and add its age."""
    return (
        activity.join(
            customers.select("customer_id", "account_open_date"), "customer_id"
        )
        .withColumn(
            "account_age_days", F.datediff("transaction_date", "account_open_date")
        )
        .where(F.col("account_age_days").between(0, policy.NEW_ACCOUNT_DAYS))
        .drop("account_open_date")
    )


def detect_bursts(new_account_activity: DataFrame, threshold: int) -> DataFrame:
    """Return days with at least ``threshold`` transactions in a customer's trailing 3-day window.

    Expects the output of :func:`filter_new_account_activity`.
    """
    burst_window = (
        Window.partitionBy("customer_id")
        .orderBy("account_age_days")
        .rangeBetween(1 - policy.BURST_DAYS, 0)
    )
    return new_account_activity.select(
        "customer_id",
        F.col("transaction_date").alias("alert_date"),
        "account_age_days",
        F.sum("txn_count").over(burst_window).alias("txn_count"),
        F.sum("txn_amount").over(burst_window).cast(MONEY_TYPE).alias("txn_amount"),
    ).where(F.col("txn_count") >= threshold)


def opening_cohorts(
    customers: DataFrame, transactions: DataFrame, flags: DataFrame, threshold: int
) -> DataFrame:
    """Summarize accounts opened, accounts with a burst and the latter's fraud losses per cohort.

    Each opening date starts a cohort of the accounts opened in the two weeks from that date.
    """
    new_account_activity = filter_new_account_activity(
        daily_activity(transactions), customers
    )
    burst_counts = (
        detect_bursts(new_account_activity, threshold).groupBy("customer_id").count()
    )
    losses = flags.groupBy("customer_id").agg(F.sum("loss_amount").alias("loss"))
    has_burst = F.col("count").isNotNull()
    daily_totals = (
        customers.join(burst_counts, "customer_id", "left")
        .join(losses, "customer_id", "left")
        .groupBy(F.col("account_open_date").alias("window_start"))
        .agg(
            F.count("*").alias("opened"),
            F.count_if(has_burst).alias("spiking"),
            total("loss", has_burst).alias("loss"),
        )
    )

    window = (
        global_window()
        .orderBy(F.unix_date("window_start"))
        .rangeBetween(0, COHORT_DAYS - 1)
    )
    burst_share = Ratio(F.sum("spiking").over(window), F.sum("opened").over(window))
    return daily_totals.select(
        "window_start",
        burst_share.denominator.alias("accounts"),
        burst_share.numerator.alias("spiking_accounts"),
        burst_share.value().alias("spiking_share"),
        F.sum("loss").over(window).cast(MONEY_TYPE).alias("spiking_fraud_loss"),
    )
