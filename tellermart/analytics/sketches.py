"""Approximate aggregates that use mergeable sketches to avoid an extra fact table shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.dates import month_label
from tellermart.mart import Mart
from tellermart.sources.schemas import TRANSACTIONS

# 2^14 registers give a standard error of about 0.8 percent.
HLL_REGISTER_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 10_000

AMOUNT_PERCENTILES = {"p50": 0.50, "p90": 0.90, "p97": 0.97, "p99": 0.99}


def active_customers(mart: Mart) -> DataFrame:
    """Estimate the number of distinct customers with a completed transaction.

    One HyperLogLog sketch is built per month and channel. The monthly and grand total rollups
    merge those sketches.
    """
    month = F.trunc("transaction_date", "month")
    sketches = (
        mart.corrected()
        .select(
            TRANSACTIONS,
            "customer_id",
            "channel",
            month=month,
            where=rules.is_completed(),
        )
        .groupBy("month", "channel")
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("customers"),
        )
    )
    grouping_level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("channel") == 1, "month")
        .otherwise("month_channel")
    )
    return (
        sketches.rollup("month", "channel")
        .agg(
            grouping_level.alias("breakdown"),
            F.sum("txn_count").alias("txn_count"),
            F.hll_union_agg("customers").alias("customers"),
        )
        .select(
            "breakdown",
            F.coalesce(month_label("month"), F.lit(policy.ALL)).alias("report_month"),
            F.coalesce("channel", F.lit(policy.ALL)).alias("channel"),
            "txn_count",
            F.hll_sketch_estimate("customers").alias("approx_customers"),
        )
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate amount percentiles and the outlier count per transaction type."""
    quantiles = list(AMOUNT_PERCENTILES.values())
    return (
        transactions.groupBy("transaction_type")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(rules.is_outlier_amount()).alias("outlier_count"),
            F.percentile_approx("amount", quantiles, PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .withColumns(
            {name: F.col("amounts")[i] for i, name in enumerate(AMOUNT_PERCENTILES)}
        )
        .drop("amounts")
    )


def segment_percentiles(customers: DataFrame) -> DataFrame:
    """Estimate the median credit score, median income and 97th percentile income per segment."""
    income_percentiles = F.percentile_approx(
        "annual_income", [0.50, 0.97], PERCENTILE_ACCURACY
    )
    return customers.groupBy("customer_segment").agg(
        F.count("credit_score").alias("score_count"),
        F.count("annual_income").alias("income_count"),
        F.percentile_approx("credit_score", 0.50, PERCENTILE_ACCURACY).alias(
            "median_credit_score"
        ),
        income_percentiles[0].alias("median_income"),
        income_percentiles[1].alias("p97_income"),
    )
