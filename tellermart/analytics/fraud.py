"""Fraud loss breakdowns and detection performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import (
    mean,
    money_total,
    percent_of_total,
    total,
    weighted_mean,
    global_window,
)
from tellermart.functions.dates import month_label
from tellermart.functions.ratio import Ratio
from tellermart.operators.joins import sparse_lookup


def monthly_by_category(flags: DataFrame) -> DataFrame:
    """Aggregate flags and outcomes by month and category, summing losses across all statuses."""
    return (
        flags.groupBy(month_label("flag_date").alias("flag_month"), "flag_category")
        .agg(
            F.count("*").alias("flag_count"),
            F.sum("flagged_amount").alias("total_flagged"),
            F.sum("loss_amount").alias("confirmed_loss"),
            F.count_if(rules.is_confirmed()).alias("confirmed_count"),
            F.count_if(rules.is_false_positive()).alias("fp_count"),
        )
        .withColumn(
            "precision_pct", Ratio.of("confirmed_count", "flag_count").percent()
        )
    )


def confirmed_loss_by_category(flags: DataFrame) -> DataFrame:
    """Aggregate losses from confirmed cases by category."""
    return (
        flags.where(rules.is_confirmed())
        .groupBy("flag_category")
        .agg(
            F.sum("loss_amount").alias("total_loss"),
            F.count("*").alias("case_count"),
            mean("loss_amount").value().alias("avg_loss"),
        )
    )


def detection_summary(flags: DataFrame) -> DataFrame:
    """Summarise case outcomes by detection method and rank the methods by precision."""
    cases = F.col("cases")
    confirmed = F.col("confirmed")
    non_confirmed_rate = Ratio(cases - confirmed, cases)
    exact_precision = confirmed.cast("decimal(14,0)") / cases
    return (
        flags.groupBy("detection_method")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(rules.is_confirmed()).alias("confirmed"),
            F.sum("loss_amount").alias("loss"),
            F.count_if(rules.is_false_positive()).alias("false_positives"),
        )
        .select(
            "detection_method",
            "cases",
            "confirmed",
            "loss",
            Ratio(confirmed, cases).percent().alias("precision_pct"),
            non_confirmed_rate.percent().alias("non_confirmed_pct"),
            Ratio.of("false_positives", "cases").percent().alias("false_positive_pct"),
            non_confirmed_rate.at_most(policy.NON_CONFIRMED_LIMIT).alias(
                "within_target"
            ),
            F.rank()
            .over(global_window().orderBy(exact_precision.desc()))
            .alias("precision_rank"),
        )
    )


def loss_by_transaction_type(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute each transaction type's share of confirmed losses, transaction count and volume."""
    confirmed_by_txn = (
        flags.where(rules.is_confirmed())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("cases"), F.sum("loss_amount").alias("loss"))
    )
    return (
        transactions.join(confirmed_by_txn, "transaction_id", "left")
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("txn_volume"),
            total("cases").alias("confirmed_cases"),
            money_total("loss").alias("confirmed_loss"),
        )
        .select(
            "*",
            percent_of_total("txn_count").alias("txn_share_pct"),
            percent_of_total("txn_volume").alias("volume_share_pct"),
            percent_of_total("confirmed_loss").alias("loss_share_pct"),
        )
    )


def detection_lag(flags: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarise the lag in days from transaction to flag for each detection method.

    Flags dated before their transaction are counted but excluded from the lag statistics.
    Flags are pre-aggregated by lag so that the exact median needs little memory.
    """
    txn_dates = transactions.select("transaction_id", "transaction_date")
    lag_days = F.datediff("flag_date", "transaction_date")
    lag_counts = (
        sparse_lookup(flags, txn_dates, "transaction_id")
        .groupBy("detection_method", F.when(lag_days >= 0, lag_days).alias("lag"))
        .agg(F.count("*").alias("flags"))
    )
    lag, flag_count = F.col("lag"), F.col("flags")
    within_target_rate = Ratio(
        total(flag_count, lag <= policy.DETECTION_DAYS_TARGET),
        total(flag_count, lag.isNotNull()),
    )
    return lag_counts.groupBy("detection_method").agg(
        F.sum(flag_count).alias("flag_count"),
        total(flag_count, lag.isNull()).alias("misdated_flags"),
        weighted_mean("lag", flag_count).value().alias("avg_lag_days"),
        F.percentile(lag, 0.5, flag_count).alias("median_lag_days"),
        F.max(lag).alias("max_lag_days"),
        within_target_rate.percent().alias("within_target_pct"),
    )
