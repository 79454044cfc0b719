"""Composition and credit quality of the loan and card portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import money_total, percent_of_group
from tellermart.functions.dates import quarter_label
from tellermart.functions.derivations import delinquency_bucket
from tellermart.functions.ratio import Ratio
from tellermart.operators.joins import lookup
from tellermart.operators.reshape import with_total_row
from tellermart.operators.rollup import aggregate_by_customer_attributes


def portfolio_mix(loans: DataFrame) -> DataFrame:
    """Summarise active loans by loan type and overall, with the non-performing share by count."""
    by_type = (
        loans.where(rules.is_active_loan())
        .groupBy("loan_type")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("outstanding_balance").alias("total_outstanding"),
            F.count_if(rules.is_npl()).alias("npl_count"),
        )
    )
    return with_total_row(by_type, "loan_type", "type").select(
        "breakdown",
        "loan_type",
        "loan_count",
        "total_outstanding",
        percent_of_group("total_outstanding", "breakdown").alias("share_pct"),
        "npl_count",
        Ratio.of("npl_count", "loan_count").percent().alias("npl_count_pct"),
    )


def loans_with_borrower(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich active loans with a days-past-due bucket and, where available, borrower attributes."""
    borrower_cols = ["customer_segment", "risk_tier", "region", "state"]
    active_loans = loans.where(rules.is_active_loan())
    borrowers = customers.select("customer_id", *borrower_cols)
    return lookup(active_loans, borrowers, "customer_id", how="left").select(
        "loan_id",
        "customer_id",
        "loan_type",
        "loan_status",
        "outstanding_balance",
        "days_past_due",
        "is_npl",
        *borrower_cols,
        delinquency_bucket(negative="1-29 DPD", worst="90+ DPD / Default").alias(
            "dpd_bucket"
        ),
    )


def delinquency_summary(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise delinquent and non-performing active loans by loan type and borrower risk tier."""
    return aggregate_by_customer_attributes(
        loans.where(rules.is_active_loan()),
        customers,
        by=["loan_type", "risk_tier"],
        total_loans=F.count("*"),
        delinquent_30plus=F.count_if(rules.is_delinquent()),
        npl_count=F.count_if(rules.is_npl()),
        total_outstanding=F.sum("outstanding_balance"),
        npl_balance=money_total("outstanding_balance", rules.is_npl()),
    ).select(
        "*",
        Ratio.of("delinquent_30plus", "total_loans")
        .percent()
        .alias("delinquency_rate"),
        Ratio.of("npl_balance", "total_outstanding").percent().alias("npl_ratio"),
    )


def delinquency_heatmap(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Pivot delinquency rates to one row per loan type and one column per valid risk tier."""
    min_tier, max_tier = policy.RISK_TIER_RANGE
    return (
        delinquency_summary(loans, customers)
        .withColumn("tier", F.format_string("tier_%d", "risk_tier"))
        .groupBy("loan_type")
        .pivot("tier", [f"tier_{tier}" for tier in range(min_tier, max_tier + 1)])
        .agg(F.first("delinquency_rate"))
        .fillna(0.0)
    )


def delinquency_by_vintage(loans: DataFrame) -> DataFrame:
    """Compare active-loan delinquency per origination quarter with the loan type's overall rate."""
    window = Window.partitionBy("loan_type")
    vintage_rate = Ratio.of("delinquent_loans", "active_loans").percent()
    baseline = Ratio(
        F.sum("delinquent_loans").over(window), F.sum("active_loans").over(window)
    )
    return (
        loans.where(rules.is_active_loan())
        .groupBy("loan_type", quarter_label("origination_date").alias("vintage"))
        .agg(
            F.count("*").alias("active_loans"),
            F.count_if(rules.is_delinquent()).alias("delinquent_loans"),
            money_total("outstanding_balance", rules.is_delinquent()).alias(
                "delinquent_balance"
            ),
        )
        .select(
            "*",
            vintage_rate.alias("delinquency_rate_pct"),
            (vintage_rate - baseline.percent()).alias("excess_pct_points"),
        )
    )


def npl_by_region(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate non-performing active loans by borrower region and flag regions over the limit."""
    return aggregate_by_customer_attributes(
        loans.where(rules.is_active_loan() & rules.is_npl()),
        customers,
        by=["region"],
        npl_balance=F.sum("outstanding_balance"),
        npl_count=F.count("*"),
    ).withColumn("over_limit", F.col("npl_balance") > policy.REGIONAL_NPL_LIMIT)


def utilization_payment_risk(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the relative delinquency risk of high-utilization cards in each customer segment."""
    is_high_utilization = rules.is_high_utilization()
    is_delinquent = F.col("payment_status").isin(*policy.DELINQUENT_CARD_STATUSES)
    relative_risk = F.try_divide(
        Ratio.of("high_behind", "high_cards").value(),
        Ratio.of("other_behind", "other_cards").value(),
    )
    return aggregate_by_customer_attributes(
        cards.where(rules.is_active() & F.col("utilization_rate").isNotNull()),
        customers,
        by=["customer_segment"],
        high_cards=F.count_if(is_high_utilization),
        high_behind=F.count_if(is_high_utilization & is_delinquent),
        other_cards=F.count_if(~is_high_utilization),
        other_behind=F.count_if(~is_high_utilization & is_delinquent),
    ).withColumn("risk_multiple", relative_risk)
