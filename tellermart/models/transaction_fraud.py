"""The chance that a transaction turns out to be confirmed fraud."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.models.classifier import (
    MAX_ROWS_PER_CLASS,
    ScoringResult,
    fit_probability,
    log_amount,
    one_hot,
    evaluate_auc,
)
from tellermart.operators.joins import lookup
from tellermart.sources.scratch import materialize

# The only transaction columns available to the model. The upstream fraud flag is excluded.
TRANSACTION_COLUMNS = (
    "customer_id",
    "transaction_date",
    "transaction_type",
    "channel",
    "amount",
)


def score_transactions(
    transactions: DataFrame,
    flags: DataFrame,
    customers: DataFrame,
    score_from: date,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> ScoringResult:
    """Train on transactions before ``score_from`` and score those on or after it.

    Features are computed from all transactions. Training is capped at about ``max_rows_per_class``
    rows per class, which in practice keeps every confirmed fraud and a weighted sample of the rest.
    """
    confirmed_ids = (
        flags.where(rules.is_confirmed()).select("transaction_id").distinct()
    )
    labelled = (
        transactions.select("transaction_id", *TRANSACTION_COLUMNS)
        .join(
            confirmed_ids.withColumn("is_confirmed", F.lit(1)), "transaction_id", "left"
        )
        .fillna({"is_confirmed": 0})
    )
    daily_features = _build_daily_customer_features(labelled, customers)
    examples = materialize(
        lookup(labelled, daily_features, "customer_id", "transaction_date")
    )

    is_training = F.col("transaction_date") < score_from
    probability = fit_probability(
        examples.where(is_training),
        _build_features(),
        "is_confirmed",
        "transaction_id",
        max_rows_per_class,
    )
    scored = examples.where(~is_training).withColumn("score", probability)
    return ScoringResult(
        scored.select("transaction_id", "transaction_type", "is_confirmed", "score"),
        evaluate_auc(scored, "is_confirmed", "score", "amount"),
    )


def _build_daily_customer_features(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute end-of-day features for each customer and transaction date.

    The windows run over daily aggregates rather than transactions, so high-volume customers do
    not cause skew.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("transaction_date")
    )
    trailing_window = customer_window.rangeBetween(1 - policy.BURST_DAYS, 0)
    return (
        transactions.groupBy("customer_id", "transaction_date")
        .agg(F.count("*").alias("count"), F.sum(log_amount("amount")).alias("size"))
        .join(customers, "customer_id", "left")
        .select(
            "customer_id",
            "transaction_date",
            "risk_tier",
            F.datediff("transaction_date", "account_open_date").alias(
                "account_age_days"
            ),
            F.sum("count").over(trailing_window).alias("recent_count"),
            (
                F.sum("size").over(customer_window)
                / F.sum("count").over(customer_window)
            ).alias("usual_size"),
        )
    )


def _build_features() -> list[Column]:
    log_txn_amount = log_amount("amount")
    is_new_account = F.col("account_age_days").between(0, policy.NEW_ACCOUNT_DAYS)
    log_velocity = F.log("recent_count")
    return [
        log_txn_amount,
        log_txn_amount - F.col("usual_size"),
        log_velocity,
        is_new_account,
        F.when(is_new_account, log_velocity),
        F.col("risk_tier"),
        *one_hot("transaction_type", policy.TRANSACTION_TYPES),
        *one_hot("channel", policy.CHANNELS),
    ]
