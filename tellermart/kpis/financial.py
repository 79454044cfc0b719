"""Liquidity, interest income and efficiency KPIs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import ratings, rules
from tellermart.functions.aggregates import (
    MONEY_TYPE,
    mean,
    percent_of_total,
    total,
    global_window,
)
from tellermart.functions.dates import month_label, months_before
from tellermart.functions.derivations import estimated_revenue, yearly_interest
from tellermart.functions.ratio import Ratio
from tellermart.mart import Mart
from tellermart.operators.reshape import (
    sum_by_keys,
    union_by_name,
    union_with_source,
    fill_missing_months,
)
from tellermart.sources.schemas import LOANS, TRANSACTIONS

REVENUE_TYPE = "decimal(38,6)"


def monthly_deposits(mart: Mart) -> DataFrame:
    """Return ``total_deposits`` by ``month`` (its first day), omitting months without deposits."""
    return (
        mart.deduplicated()
        .select(TRANSACTIONS, "transaction_date", "amount", where=rules.is_deposit())
        .groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("amount").alias("total_deposits"))
    )


def loan_to_deposit_by_month(mart: Mart) -> DataFrame:
    """Divide the balance of open loans originated in each month by that month's deposits."""
    monthly_loans = (
        mart.corrected()
        .select(
            LOANS, "origination_date", "outstanding_balance", where=rules.is_open_loan()
        )
        .groupBy(F.trunc("origination_date", "month").alias("month"))
        .agg(F.sum("outstanding_balance").alias("total_outstanding_loans"))
    )
    ratio = Ratio.of("total_outstanding_loans", "total_deposits")
    return monthly_loans.join(monthly_deposits(mart), "month").select(
        month_label("month").alias("report_month"),
        "total_outstanding_loans",
        "total_deposits",
        ratio.rounded_percent().alias("ldr_pct"),
        ratings.liquidity_status(ratio).alias("ldr_status"),
    )


def revenue_by_product(loans: DataFrame) -> DataFrame:
    """Compute annual interest and portfolio share by product for open loans with a known rate."""
    return (
        loans.where(rules.is_open_loan() & F.col("interest_rate").isNotNull())
        .groupBy(F.col("loan_type").alias("product_line"))
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("loan_amount").alias("total_originated"),
            F.sum("outstanding_balance").alias("total_outstanding"),
            mean("interest_rate").value().alias("avg_interest_rate"),
            F.sum(yearly_interest())
            .cast(REVENUE_TYPE)
            .alias("est_annual_interest_income"),
        )
        .withColumn("portfolio_share_pct", percent_of_total("total_outstanding"))
    )


def cost_to_income_by_region(
    performance: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute each region's ratio of operating expenses to revenue estimated from deposits."""
    ratio = Ratio.of("total_opex", "est_net_interest_income")
    return (
        performance.where(rules.reported_since(as_of, months))
        .groupBy("region")
        .agg(
            F.sum("operating_expenses").alias("total_opex"),
            estimated_revenue(F.sum("actual_deposits")).alias(
                "est_net_interest_income"
            ),
        )
        .select(
            "*",
            ratio.rounded_percent().alias("cost_to_income_ratio_pct"),
            ratings.efficiency_status(ratio).alias("efficiency_status"),
        )
    )


def interest_margin_by_month(mart: Mart) -> DataFrame:
    """Estimate the net interest margin (NIM) by month.

    NIM is the annual interest on loans originated to date, divided by the sum of their balance
    and the month's deposits.
    """
    deposits = fill_missing_months(monthly_deposits(mart), "month").withColumn(
        "shown", F.lit(1)
    )
    monthly_loans = (
        mart.cleaned()
        .loans.where(rules.is_active_loan())
        .groupBy(F.trunc("origination_date", "month").alias("month"))
        .agg(
            F.sum("outstanding_balance").alias("lent"),
            total(yearly_interest()).alias("interest"),
        )
    )
    cumulative_window = global_window().orderBy("month")

    def compute_margin(window: WindowSpec) -> Ratio:
        assets = F.sum("lent").over(window) + F.col("total_deposits")
        return Ratio(F.sum("interest").over(window), assets).or_zero()

    monthly_margins = sum_by_keys(
        union_by_name([deposits, monthly_loans]), "month"
    ).select(
        "month",
        "shown",
        "total_deposits",
        F.sum("lent").over(cumulative_window).cast(MONEY_TYPE).alias("loan_balance"),
        F.sum("interest")
        .over(cumulative_window)
        .cast(REVENUE_TYPE)
        .alias("interest_income"),
        compute_margin(cumulative_window).value().alias("est_nim"),
        compute_margin(cumulative_window)
        .at_least(policy.NET_INTEREST_MARGIN_TARGET)
        .alias("on_target"),
        compute_margin(global_window()).value().alias("whole_book_nim"),
    )
    return monthly_margins.where(F.col("shown") > 0).select(
        month_label("month").alias("report_month"),
        "total_deposits",
        "loan_balance",
        "interest_income",
        "est_nim",
        "on_target",
        F.lag("est_nim").over(cumulative_window).alias("prior_month_nim"),
        "whole_book_nim",
    )


def revenue_by_business_line(mart: Mart, as_of: date) -> DataFrame:
    """Estimate annual revenue by product: loan interest, card fees and 12-month deposit margin."""

    def sum_by_product(
        df: DataFrame, product: Column, volume_col: str, revenue: Column
    ) -> DataFrame:
        return df.groupBy(product.alias("product")).agg(
            F.sum(volume_col).cast(MONEY_TYPE).alias("volume"),
            revenue.cast(REVENUE_TYPE).alias("est_revenue"),
        )

    mart = mart.cleaned()
    loans = mart.loans.where(rules.is_open_loan() & F.isnotnull("interest_rate"))
    cards = mart.cards.where(rules.is_open_card())
    month_range = month_label(months_before(as_of, 11)), month_label(F.lit(as_of))
    recent_performance = mart.performance.where(
        F.col("report_month").between(*month_range)
    )
    deposit_revenue = estimated_revenue(F.sum("actual_deposits"))
    business_lines = {
        "loans": sum_by_product(
            loans, F.col("loan_type"), "outstanding_balance", F.sum(yearly_interest())
        ),
        "cards": sum_by_product(
            cards, F.col("card_type"), "current_balance", F.sum("annual_fee")
        ),
        "deposits": sum_by_product(
            recent_performance, F.lit(policy.ALL), "actual_deposits", deposit_revenue
        ),
    }
    line_revenue = F.sum("est_revenue").over(Window.partitionBy("business_line"))
    return union_with_source(business_lines, "business_line").withColumns(
        {
            "line_revenue": line_revenue,
            "product_share_pct": percent_of_total("est_revenue"),
            "line_share_pct": Ratio(
                line_revenue, F.sum("est_revenue").over(global_window())
            ).percent(),
        }
    )
