"""Credit risk and fraud KPIs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions import ratings, rules
from tellermart.functions.aggregates import (
    MONEY_TYPE,
    mean,
    money_total,
    percent_of_total,
)
from tellermart.functions.dates import month_label, months_before
from tellermart.functions.ratio import Ratio
from tellermart.operators.rollup import aggregate_by_customer_attributes


def delinquency_by_product_and_region(
    loans: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute delinquency rates for active loans, by count and by balance."""
    rate_by_count = Ratio.of("delinquent_loans", "total_loans")
    rate_by_balance = Ratio.of("delinquent_balance", "total_outstanding")
    return aggregate_by_customer_attributes(
        loans.where(rules.is_active_loan()),
        customers,
        by=["loan_type", "region"],
        total_loans=F.count("*"),
        delinquent_loans=F.count_if(rules.is_delinquent()),
        delinquent_balance=money_total("outstanding_balance", rules.is_delinquent()),
        total_outstanding=F.sum("outstanding_balance"),
    ).select(
        "*",
        rate_by_count.rounded_percent().alias("delinquency_rate_pct"),
        rate_by_balance.rounded_percent().alias("delinquent_balance_pct"),
    )


def npl_ratio_by_product(loans: DataFrame) -> DataFrame:
    """Compute the non-performing share of each product's balance across all loan statuses."""
    ratio = Ratio.of("npl_balance", "total_outstanding")
    return (
        loans.groupBy("loan_type")
        .agg(
            F.count("*").alias("total_loans"),
            F.sum("loan_amount").alias("total_originated"),
            F.sum("outstanding_balance").alias("total_outstanding"),
            money_total("outstanding_balance", rules.is_npl()).alias("npl_balance"),
        )
        .select(
            "*",
            ratio.rounded_percent().alias("npl_ratio_pct"),
            ratings.npl_alert(ratio).alias("npl_status"),
        )
    )


def risk_concentration(customers: DataFrame) -> DataFrame:
    """Compute the distribution of active customers across all risk tiers, segments and regions."""
    return (
        customers.where(rules.is_active())
        .groupBy("risk_tier", "customer_segment", "region")
        .agg(
            F.count("*").alias("customer_count"),
            mean("credit_score").value().alias("avg_credit_score"),
            mean("annual_income").value().alias("avg_annual_income"),
        )
        .withColumn("pct_of_total_customers", percent_of_total("customer_count"))
    )


def fraud_trend(flags: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Aggregate recent fraud flags by month, category and detection method.

    Losses are included regardless of investigation status.
    """
    confirmation_rate = Ratio.of("confirmed_fraud_count", "total_flags")
    return (
        flags.where(F.col("flag_date") >= months_before(as_of, months))
        .groupBy(
            month_label("flag_date").alias("flag_month"),
            "flag_category",
            "detection_method",
        )
        .agg(
            F.count("*").alias("total_flags"),
            F.count_if(rules.is_confirmed()).alias("confirmed_fraud_count"),
            F.sum("flagged_amount").alias("total_flagged_amount"),
            F.sum("loss_amount").alias("total_confirmed_loss"),
            mean("loss_amount").value().alias("avg_loss_per_case"),
        )
        .withColumn("fraud_confirmation_rate_pct", confirmation_rate.rounded_percent())
    )


def fraud_loss_year_to_date(flags: DataFrame) -> DataFrame:
    """Compute monthly fraud loss with its year-to-date total and rank within the year."""
    year_window = Window.partitionBy("flag_year")
    ytd_loss = F.sum("monthly_loss").over(year_window.orderBy("flag_month"))
    return (
        flags.groupBy(
            month_label("flag_date").alias("flag_month"),
            F.year("flag_date").alias("flag_year"),
        )
        .agg(
            F.count("*").alias("flag_count"),
            F.count_if(rules.is_confirmed()).alias("confirmed_count"),
            F.sum("loss_amount").alias("monthly_loss"),
        )
        .select(
            "*",
            ytd_loss.cast(MONEY_TYPE).alias("ytd_cumulative_loss"),
            F.rank()
            .over(year_window.orderBy(F.desc("monthly_loss")))
            .alias("loss_rank_in_year"),
        )
    )
