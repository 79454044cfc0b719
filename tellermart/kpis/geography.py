"""Credit and fraud risk by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.aggregates import total, weighted_mean
from tellermart.functions.ratio import Ratio
from tellermart.kpis.weighting import Weighting
from tellermart.mart import Mart, Stage
from tellermart.operators.joins import prefilter, split_by_keys
from tellermart.operators.reshape import union_by_name

_WIDE_MONEY_TYPE = "decimal(38,2)"


def state_heatmap(mart: Mart, weighting: Weighting) -> DataFrame:
    """Summarize active customers, their loans and transaction fraud flags by state and region."""
    mart = mart.corrected()
    active_customers = mart.cleaned().customers.where(rules.is_active())
    loan_totals = mart.loans.groupBy("customer_id").agg(
        F.count("*").alias("loans"),
        F.sum("outstanding_balance").alias("balance"),
        total("outstanding_balance", rules.is_npl()).alias("non_performing"),
    )

    loan_weight = weighting.repeats("entries")
    flag_weight = weighting.repeats("loans")
    customer_weight = loan_weight * flag_weight
    npl_ratio = Ratio(
        total(F.col("non_performing") * loan_weight),
        F.sum(F.col("balance") * loan_weight),
    )
    return (
        active_customers.join(loan_totals, "customer_id", "left")
        .join(_aggregate_customer_activity(mart, weighting), "customer_id", "left")
        .groupBy("state", "region")
        .agg(
            F.count("*").alias("total_customers"),
            total("loans").alias("total_loans"),
            npl_ratio.numerator.cast(_WIDE_MONEY_TYPE).alias("npl_balance"),
            npl_ratio.denominator.cast(_WIDE_MONEY_TYPE).alias("total_loan_balance"),
            npl_ratio.rounded_percent().alias("npl_ratio_pct"),
            total("flags").alias("fraud_flags"),
            F.sum(F.col("loss") * flag_weight)
            .cast(_WIDE_MONEY_TYPE)
            .alias("total_fraud_loss"),
            weighted_mean("risk_tier", customer_weight).value().alias("avg_risk_tier"),
            weighted_mean("credit_score", customer_weight)
            .value()
            .alias("avg_credit_score"),
        )
    )


def _aggregate_customer_activity(mart: Mart, weighting: Weighting) -> DataFrame:
    """Sum fraud flags, losses and ``entries`` (flags plus unflagged transactions) per customer."""
    join_key = "transaction_id"
    transactions = mart.transactions.select(join_key, "customer_id")
    unflagged_dfs = []
    if weighting is Weighting.ONCE:
        transactions = prefilter(transactions, mart.flags, join_key)
    elif mart.stored_stage >= Stage.DEDUPLICATED:
        # The stored data is already deduplicated, so there is no shuffle for the join to reuse.
        transactions, *unflagged_dfs = split_by_keys(transactions, mart.flags, join_key)
    flag_totals = mart.flags.groupBy(join_key).agg(
        F.count("*").alias("flags"), F.sum("loss_amount").alias("loss")
    )
    return (
        union_by_name(
            [transactions.join(flag_totals, join_key, "left"), *unflagged_dfs]
        )
        .groupBy("customer_id")
        .agg(
            F.sum(F.coalesce("flags", F.lit(1))).alias("entries"),
            F.sum("flags").alias("flags"),
            F.sum("loss").alias("loss"),
        )
    )
