"""Corrections that prepare a deduplicated table for reporting.

All corrections are idempotent and never drop rows. If ``run_time`` is given and the table has an
``updated_at`` column, that column is set to ``run_time`` on changed rows.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.cleaning.impute import with_segment_stats, with_mean_rate_by_type
from tellermart.functions import rules
from tellermart.functions.dates import month_label, quarter_label, timestamp_literal
from tellermart.functions.derivations import indicator
from tellermart.sources.schemas import CARDS, CUSTOMERS, LOANS, TRANSACTIONS, Table

IMPUTED_TABLES = (CUSTOMERS, LOANS)


def correct(
    table: Table, rows: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Apply row-level corrections and add derived columns."""
    corrections = {
        CUSTOMERS: _customer_corrections,
        TRANSACTIONS: _transaction_corrections,
        LOANS: _loan_corrections,
        CARDS: _card_corrections,
    }
    return _apply_corrections(table, rows, corrections[table](), run_time)


def fill_gaps(
    table: Table, rows: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Impute null credit scores and incomes by customer segment, or interest rates by loan type."""
    if table is CUSTOMERS:
        with_stats = with_segment_stats(rows)
        imputations = {
            "credit_score": F.coalesce(
                "credit_score", F.col("median_score").cast("int")
            ),
            "annual_income": F.coalesce("annual_income", "mean_income_cents"),
        }
    else:
        with_stats = with_mean_rate_by_type(rows)
        imputations = {"interest_rate": F.coalesce("interest_rate", "mean_rate")}
    return _apply_corrections(table, with_stats, imputations, run_time).select(
        *rows.columns
    )


def _customer_corrections() -> dict[str, Column]:
    min_age, max_age = policy.AGE_RANGE
    age = F.col("age")
    return {
        "occupation": F.coalesce("occupation", F.lit(policy.UNKNOWN_OCCUPATION)),
        "age": F.when(age < min_age, min_age)
        .when(age > max_age, max_age)
        .otherwise(age),
    }


def _transaction_corrections() -> dict[str, Column]:
    return {
        "channel": F.coalesce("channel", F.lit(policy.UNKNOWN_CHANNEL)),
        "is_outlier_amount": indicator(rules.is_outlier_amount()),
        "txn_month": month_label("transaction_date"),
        "txn_year": F.year("transaction_date"),
        "txn_quarter": quarter_label("transaction_date"),
    }


def _loan_corrections() -> dict[str, Column]:
    return {
        "outstanding_balance": F.abs("outstanding_balance"),
        "orig_month": month_label("origination_date"),
    }


def _card_corrections() -> dict[str, Column]:
    """Flag over-limit cards but keep their values, since over-limit spending does occur."""
    return {"is_over_limit": indicator(rules.is_over_limit())}


def _apply_corrections(
    table: Table,
    rows: DataFrame,
    exprs: Mapping[str, Column],
    run_time: datetime | None,
) -> DataFrame:
    columns = dict(exprs)
    if run_time is not None and "updated_at" in table.columns:
        source_cols = [name for name in exprs if name in table.columns]
        has_changed = reduce(
            or_, (~F.col(name).eqNullSafe(exprs[name]) for name in source_cols)
        )
        update_timestamp = F.when(has_changed, timestamp_literal(run_time))
        columns["updated_at"] = F.coalesce(update_timestamp, "updated_at")
    return rows.withColumns(columns)
