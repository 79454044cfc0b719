"""Customer segment, relationship and card utilization KPIs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import mean, weighted_mean
from tellermart.functions.dates import month_label
from tellermart.functions.ratio import Ratio
from tellermart.kpis.weighting import Weighting
from tellermart.mart import Mart
from tellermart.operators.joins import lookup
from tellermart.operators.reshape import fill_missing_months


def segment_summary(mart: Mart, weighting: Weighting) -> DataFrame:
    """Summarize active customers, their open loans and active cards by segment and risk tier."""
    mart = mart.corrected()
    active_customers = mart.cleaned().customers.where(rules.is_active())
    loan_totals = (
        mart.loans.where(rules.is_open_loan())
        .groupBy("customer_id")
        .agg(F.count("*").alias("loans"), F.sum("outstanding_balance").alias("balance"))
    )
    card_totals = (
        mart.cards.where(rules.is_active())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("cards"),
            F.sum("utilization_rate").alias("utilization"),
            F.count("utilization_rate").alias("rated_cards"),
        )
    )
    loan_weight = weighting.repeats("cards")
    card_weight = weighting.repeats("loans")
    customer_weight = loan_weight * card_weight
    avg_balance = Ratio(
        F.sum(F.col("balance") * loan_weight), F.sum(F.col("loans") * loan_weight)
    )
    avg_utilization = Ratio(
        F.sum(F.col("utilization") * card_weight),
        F.sum(F.col("rated_cards") * card_weight),
    )
    digital_adoption = weighted_mean("is_digital_customer", customer_weight)
    return (
        active_customers.join(loan_totals, "customer_id", "left")
        .join(card_totals, "customer_id", "left")
        .groupBy("customer_segment", "risk_tier")
        .agg(
            F.count("*").alias("customer_count"),
            weighted_mean("annual_income", customer_weight).value().alias("avg_income"),
            weighted_mean("credit_score", customer_weight)
            .value()
            .alias("avg_credit_score"),
            weighted_mean("num_products", customer_weight)
            .value()
            .alias("avg_products_held"),
            avg_balance.numerator.cast("decimal(38,2)").alias("total_loan_exposure"),
            avg_balance.value().alias("avg_loan_balance"),
            avg_utilization.percent().alias("avg_cc_utilization_pct"),
            digital_adoption.percent().alias("digital_adoption_pct"),
        )
    )


def card_outreach_list(
    cards: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the open cards held by active customers, enriched with cardholder attributes."""
    cardholders = customers.where(rules.is_active()).select(
        "customer_id", "customer_segment", "risk_tier", "region"
    )
    return lookup(cards.where(rules.is_open_card()), cardholders, "customer_id").select(
        "card_id",
        *cardholders.columns,
        "card_type",
        "credit_limit",
        "current_balance",
        (F.col("utilization_rate") * 100)
        .cast("decimal(18,2)")
        .alias("utilization_pct"),
        "payment_status",
        F.datediff(F.lit(as_of), "open_date").alias("account_age_days"),
    )


def high_utilization_cards(
    cards: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the outreach list for cards with utilization above 80 percent."""
    return card_outreach_list(
        cards.where(rules.is_high_utilization()), customers, as_of
    )


def cards_nearing_high_utilization(
    cards: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the outreach list for cards with utilization above 70 and at most 80 percent."""
    above_threshold = F.col("utilization_rate") > policy.WATCHLIST_UTILIZATION
    return card_outreach_list(
        cards.where(above_threshold & ~rules.is_high_utilization()), customers, as_of
    )


def relationship_health(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute cross-sell and default rates for active customers by region and segment."""
    default_counts = (
        loans.where(F.col("loan_status") == "Default").groupBy("customer_id").count()
    )
    avg_products = mean("num_products")
    cross_sell_rate = Ratio(F.count_if(F.col("num_products") > 1), F.count("*"))
    default_rate = Ratio(F.count("count"), F.count("*"))
    return (
        customers.where(rules.is_active())
        .join(default_counts, "customer_id", "left")
        .groupBy("region", "customer_segment")
        .agg(
            F.count("*").alias("active_customers"),
            avg_products.value().alias("avg_products"),
            avg_products.at_least(policy.PRODUCTS_PER_CUSTOMER_TARGET).alias(
                "products_on_target"
            ),
            cross_sell_rate.percent().alias("cross_sell_rate_pct"),
            default_rate.numerator.alias("defaulted_customers"),
            default_rate.percent().alias("default_rate_pct"),
            default_rate.at_most(policy.CUSTOMER_DEFAULT_LIMIT).alias(
                "defaults_on_target"
            ),
        )
    )


def acquisition_by_month(customers: DataFrame) -> DataFrame:
    """Compute monthly acquisition rates by region: new accounts divided by all earlier accounts.

    Missing months after a region's first account are filled in and count as missing the target.
    """
    cumulative_customers = F.sum("new_customers").over(
        Window.partitionBy("region").orderBy("open_month")
    )
    acquisition_rate = Ratio.of("new_customers", "earlier_customers")
    month = F.trunc("account_open_date", "month").alias("open_month")
    monthly_counts = customers.groupBy("region", month).agg(
        F.count("*").alias("new_customers")
    )
    return (
        fill_missing_months(monthly_counts, "open_month", "region")
        .withColumn("open_month", month_label("open_month"))
        .withColumn("earlier_customers", cumulative_customers - F.col("new_customers"))
        .select(
            "*",
            acquisition_rate.percent().alias("acquisition_rate_pct"),
            acquisition_rate.at_least(policy.MONTHLY_ACQUISITION_TARGET).alias(
                "on_target"
            ),
        )
    )
