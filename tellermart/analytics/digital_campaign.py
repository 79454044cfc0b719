"""Customer targeting for digital onboarding in regions below the adoption target."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.ratio import Ratio
from tellermart.mart import Mart
from tellermart.operators.joins import lookup_category
from tellermart.operators.ordering import with_position
from tellermart.sources.schemas import TRANSACTIONS
from tellermart.sources.scratch import materialize

_TXN_LEVEL_KEYS = ("region", "branch_txns")


def onboarding_targets(
    mart: Mart, start: date, end: date, threshold: Decimal, goal: Decimal
) -> DataFrame:
    """Select the fewest active customers needed to raise each region's digital share to ``goal``.

    Assumes that all of their branch transactions move to digital channels. Only regions with a
    digital share below ``threshold`` are included.
    """
    usage = materialize(_aggregate_channel_usage(mart.deduplicated(), start, end))
    branch_users = usage.where(F.col("branch_txns") > 0).select(
        "customer_id", *_TXN_LEVEL_KEYS
    )
    candidates = lookup_category(
        branch_users,
        _select_target_txn_levels(usage, threshold, goal),
        *_TXN_LEVEL_KEYS,
    ).dropna()
    converted_before = F.col("txns_above") + F.col("rows_before") * F.col("branch_txns")
    projected_digital = F.col("digital") + converted_before + F.col("branch_txns")
    return (
        with_position(candidates, ["customer_id"], _TXN_LEVEL_KEYS)
        .where(converted_before < F.col("shortfall"))
        .select(
            "customer_id",
            "region",
            (F.col("customers_above") + F.col("rows_before") + 1).alias("priority"),
            "branch_txns",
            Ratio.of("digital", "completed").value().alias("region_adoption"),
            "shortfall",
            Ratio(projected_digital, F.col("completed"))
            .value()
            .alias("projected_adoption"),
        )
    )


def _aggregate_channel_usage(mart: Mart, start: date, end: date) -> DataFrame:
    """Count transactions by channel per known customer. ``branch_txns`` is 0 for inactive ones."""
    completed_txns = mart.select(
        TRANSACTIONS,
        "customer_id",
        is_digital=rules.is_digital(),
        in_branch=F.col("channel") == "Branch",
        where=rules.is_completed() & mart.dated(start, end),
    )
    return (
        completed_txns.groupBy("customer_id")
        .agg(
            F.count("*").alias("completed"),
            F.count_if("is_digital").alias("digital"),
            F.count_if("in_branch").alias("branch_txns"),
        )
        .join(mart.customers["customer_id", "region", "is_active"], "customer_id")
        .withColumn(
            "branch_txns", F.when(rules.is_active(), F.col("branch_txns")).otherwise(0)
        )
    )


def _select_target_txn_levels(
    usage: DataFrame, threshold: Decimal, goal: Decimal
) -> DataFrame:
    """Select the branch transaction counts to target, with running totals over higher counts.

    The windows run over distinct counts, and n transactions produce fewer than sqrt(2n) of those.
    """
    region_window = Window.partitionBy("region")
    preceding_window = region_window.orderBy(F.desc("branch_txns")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    convertible_txns = F.col("customers") * F.col("branch_txns")
    return (
        usage.groupBy(*_TXN_LEVEL_KEYS)
        .agg(
            F.count("*").alias("customers"),
            F.sum("completed").alias("completed"),
            F.sum("digital").alias("digital"),
        )
        .select(
            *_TXN_LEVEL_KEYS,
            F.sum("completed").over(region_window).alias("completed"),
            F.sum("digital").over(region_window).alias("digital"),
            F.zeroifnull(F.sum("customers").over(preceding_window)).alias(
                "customers_above"
            ),
            F.zeroifnull(F.sum(convertible_txns).over(preceding_window)).alias(
                "txns_above"
            ),
        )
        .withColumn(
            "shortfall",
            F.ceil(F.col("completed") * goal).cast("long") - F.col("digital"),
        )
        .where(~Ratio.of("digital", "completed").at_least(threshold))
        .where((F.col("branch_txns") > 0) & (F.col("txns_above") < F.col("shortfall")))
    )
