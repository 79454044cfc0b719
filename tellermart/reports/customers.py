"""Customer account reviews, recent activity and risk profiles."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.cleaning.masking import NAME_COLUMNS
from tellermart.functions import rules
from tellermart.functions.aggregates import money_total
from tellermart.functions.dates import count_month_boundaries
from tellermart.mart import Mart
from tellermart.operators.dedup import top_per_key
from tellermart.operators.joins import lookup
from tellermart.operators.reshape import union_with_source
from tellermart.sources import schemas
from tellermart.sources.schemas import Table
from tellermart.sources.scratch import materialize

RECENT_TRANSACTIONS = 10

# Maps each review section to its source columns for record ID, date, kind, amount and detail.
_OVERVIEW_COLUMNS = {
    "customer": (
        "customer_id",
        "account_open_date",
        "customer_segment",
        "annual_income",
        "region",
    ),
    "loan": (
        "loan_id",
        "origination_date",
        "loan_type",
        "outstanding_balance",
        "loan_status",
    ),
    "card": ("card_id", "open_date", "card_type", "current_balance", "payment_status"),
    "transaction": (
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        "status",
    ),
    "flag": (
        "flag_id",
        "flag_date",
        "flag_category",
        "loss_amount",
        "investigation_status",
    ),
}


def get_latest_transactions(
    transactions: DataFrame, count: int = RECENT_TRANSACTIONS
) -> DataFrame:
    """Return each customer's latest transactions, ranked from 1 in the ``recency`` column."""
    newest_first = [F.desc("transaction_date"), "transaction_id"]
    return top_per_key(transactions, ["customer_id"], newest_first, count, "recency")


def get_recent_activity(
    transactions: DataFrame, count: int = RECENT_TRANSACTIONS
) -> DataFrame:
    """Select the account statement columns from :func:`get_latest_transactions`."""
    return get_latest_transactions(transactions, count).select(
        "customer_id",
        "recency",
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "channel",
        "amount",
        "status",
        "is_fraud_flag",
    )


def build_account_review(
    mart: Mart, customer_id: str, as_of: date
) -> dict[str, DataFrame]:
    """Build the five account review sections for one customer."""
    customer_filter = F.col("customer_id") == customer_id
    get_records = partial(mart.corrected().find, condition=customer_filter)
    return _build_review_sections(
        mart.cleaned().customers.where(customer_filter), get_records, as_of
    )


def account_reviews(
    mart: Mart, selected_customers: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the five review sections for every ``customer_id`` in ``selected_customers``."""
    ids = materialize(selected_customers.select("customer_id").distinct())
    corrected = mart.corrected()

    def filter_by_customer_ids(df: DataFrame) -> DataFrame:
        return lookup(df, ids, "customer_id", how="left_semi").select(*df.columns)

    def get_records(table: Table) -> DataFrame:
        if table is schemas.TRANSACTIONS:
            return corrected.transactions_of(ids)
        return filter_by_customer_ids(corrected[table])

    return _build_review_sections(
        filter_by_customer_ids(mart.cleaned().customers), get_records, as_of
    )


def sort_review_sections(sections: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Sort each review section for output by customer, with the newest records first."""

    def sort_section(section: str) -> DataFrame:
        id_column, date_column, *_ = _OVERVIEW_COLUMNS[section]
        return sections[section].orderBy("customer_id", F.desc(date_column), id_column)

    return {section: sort_section(section) for section in sections}


def build_review_overview(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union all review sections into one DataFrame with a common schema."""

    def normalize_section(section: str) -> DataFrame:
        section_df = sections[section].select(
            "customer_id", *_OVERVIEW_COLUMNS[section]
        )
        renamed_df = section_df.toDF(
            "customer_id", "record_id", "record_date", "kind", "amount", "detail"
        )
        return renamed_df.withColumn("amount", F.col("amount").cast("decimal(18,2)"))

    return union_with_source(
        {section: normalize_section(section) for section in sections}, "section"
    )


def build_risk_profiles(mart: Mart, as_of: date) -> DataFrame:
    """Return one row per customer with tenure and loan, card, transaction and flag aggregates.

    Each table is pre-aggregated to one row per customer, so the joins add no shuffle or skew.
    """
    mart = mart.corrected()
    loans = mart.loans.groupBy("customer_id").agg(
        F.count("*").alias("loan_count"),
        F.sum("outstanding_balance").alias("loan_balance"),
        F.count_if(rules.is_npl()).alias("npl_count"),
        F.max("days_past_due").alias("max_days_past_due"),
    )
    active_cards = mart.cards.where(rules.is_active())
    cards = active_cards.groupBy("customer_id").agg(
        F.count("*").alias("active_cards"),
        money_total("credit_limit").alias("card_limit"),
        money_total("current_balance").alias("card_balance"),
    )
    transactions = mart.transactions.groupBy("customer_id").agg(
        F.count("*").alias("txn_count"),
        F.max("transaction_date").alias("last_txn_date"),
    )
    flags = mart.flags.groupBy("customer_id").agg(
        F.count("*").alias("flag_count"), F.sum("loss_amount").alias("fraud_loss")
    )

    profiles = mart.customers.select(
        "customer_id",
        "customer_segment",
        "risk_tier",
        "region",
        count_month_boundaries("account_open_date", F.lit(as_of)).alias(
            "tenure_months"
        ),
    )
    for totals in (loans, cards, transactions, flags):
        profiles = profiles.join(totals, "customer_id", "left")
    return profiles.fillna(
        0, [name for name in profiles.columns if name != "max_days_past_due"]
    )


def _build_review_sections(
    customers: DataFrame, get_records: Callable[[Table], DataFrame], as_of: date
) -> dict[str, DataFrame]:
    tenure = count_month_boundaries("account_open_date", F.lit(as_of))
    cards = get_records(schemas.CARDS).where(rules.is_active())
    return {
        "customer": customers.drop(*NAME_COLUMNS).withColumn("tenure_months", tenure),
        "loan": get_records(schemas.LOANS),
        "card": cards.withColumn("utilization_pct", F.col("utilization_rate") * 100),
        "transaction": get_latest_transactions(get_records(schemas.TRANSACTIONS)),
        "flag": get_records(schemas.FLAGS),
    }
