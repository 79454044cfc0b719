"""Customer revenue, lifetime value and value tiers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.aggregates import MONEY_TYPE
from tellermart.functions.dates import count_month_boundaries, months_before
from tellermart.functions.derivations import estimated_revenue, yearly_interest
from tellermart.kpis.financial import REVENUE_TYPE
from tellermart.mart import Mart
from tellermart.operators.joins import lookup
from tellermart.operators.ordering import with_position
from tellermart.operators.reshape import sum_by_keys, union_by_name
from tellermart.sources.schemas import CARDS, LOANS, TRANSACTIONS
from tellermart.sources.scratch import materialize

VALUE_TIERS = 4


def value_tiers(mart: Mart, as_of: date) -> DataFrame:
    """Compute each active customer's annual revenue, lifetime value, rank and tier (1 is highest).

    Only distinct revenue values are ranked, so the many zero-revenue customers collapse to one row.
    """
    customers = materialize(_compute_customer_revenue(mart, as_of))
    revenue_counts = customers.groupBy("annual_revenue").count()
    ranked = with_position(revenue_counts, [F.desc("annual_revenue")], weight="count")
    customers_below = F.col("group_rows") - F.col("rows_before") - F.col("count")
    tier = VALUE_TIERS - F.call_function(
        "div", VALUE_TIERS * customers_below, F.col("group_rows")
    )
    return lookup(customers, ranked, "annual_revenue").select(
        *customers.columns,
        (F.col("annual_revenue").cast("double") * F.col("tenure_months") / 12).alias(
            "lifetime_value"
        ),
        (F.col("rows_before") + 1).alias("value_rank"),
        tier.cast("int").alias("value_tier"),
    )


def value_by_risk(tiers: DataFrame) -> DataFrame:
    """Summarise the output of :func:`value_tiers` by value tier and risk tier."""
    return tiers.groupBy("value_tier", "risk_tier").agg(
        F.count("*").alias("customer_count"),
        F.sum("annual_revenue").alias("annual_revenue"),
        F.avg("lifetime_value").alias("avg_lifetime_value"),
    )


def _compute_customer_revenue(mart: Mart, as_of: date) -> DataFrame:
    cleaned_mart = mart.cleaned()
    mart = mart.deduplicated()
    in_trailing_year = mart.dated(F.date_add(months_before(as_of, 12), 1), as_of)
    interest = yearly_interest()
    fee = F.col("annual_fee")
    amount = F.col("amount")
    revenue_sources = [
        cleaned_mart.select(
            LOANS,
            "customer_id",
            where=rules.is_open_loan(),
            interest=interest.cast(REVENUE_TYPE),
        ),
        mart.select(
            CARDS, "customer_id", where=rules.is_open_card(), fees=fee.cast(MONEY_TYPE)
        ),
        mart.select(
            TRANSACTIONS,
            "customer_id",
            where=rules.is_deposit() & in_trailing_year,
            deposits=amount.cast(MONEY_TYPE),
        ),
    ]
    revenue_components = {
        "loan_interest": F.zeroifnull("interest"),
        "card_fees": F.zeroifnull("fees"),
        "deposit_margin": estimated_revenue(F.zeroifnull("deposits")),
    }
    tenure = F.greatest(
        count_month_boundaries("account_open_date", F.lit(as_of)), F.lit(0)
    )
    return (
        mart.customers.where(rules.is_active())
        .join(
            sum_by_keys(union_by_name(revenue_sources), "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "customer_segment",
            "risk_tier",
            *(component.alias(name) for name, component in revenue_components.items()),
            sum(revenue_components.values()).cast(REVENUE_TYPE).alias("annual_revenue"),
            tenure.alias("tenure_months"),
        )
    )
