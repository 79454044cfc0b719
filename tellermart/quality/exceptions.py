"""Record-level exception reports for data steward review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tellermart import policy
from tellermart.functions import derivations, rules
from tellermart.mart import Mart
from tellermart.operators.joins import lookup, sparse_lookup
from tellermart.operators.reshape import union_by_name, union_with_source
from tellermart.sources import schemas
from tellermart.sources.schemas import Table
from tellermart.sources.scratch import materialize


def account_anomalies(mart: Mart) -> DataFrame:
    """Find out-of-range ages, negative loan balances and over-limit cards."""
    is_invalid_age = ~F.col("age").between(*policy.AGE_RANGE)
    is_negative_balance = F.col("outstanding_balance") < 0
    violations = {
        "bad_age": _find_violations(mart, schemas.CUSTOMERS, "age", is_invalid_age),
        "negative_balance": _find_violations(
            mart, schemas.LOANS, "outstanding_balance", is_negative_balance
        ),
        "over_limit": _find_violations(
            mart, schemas.CARDS, "utilization_rate", rules.is_over_limit()
        ),
    }
    return union_with_source(violations, "rule")


def find_value_anomalies(mart: Mart) -> DataFrame:
    """Return :func:`account_anomalies` plus transactions with outlier amounts."""
    outliers_df = _find_violations(
        mart, schemas.TRANSACTIONS, "amount", rules.is_outlier_amount()
    )
    return union_by_name(
        [
            account_anomalies(mart),
            outliers_df.withColumn("rule", F.lit("outlier_amount")),
        ]
    )


def loans_without_active_customer(mart: Mart) -> DataFrame:
    """Find loans whose customer is missing or inactive."""
    mart = mart.deduplicated()
    customers_df = mart.select(schemas.CUSTOMERS, "customer_id", "is_active")
    loans_df = lookup(mart.loans, customers_df, "customer_id", how="left")
    rule = F.when(F.col("is_active").isNull(), "loan_missing_customer").when(
        F.col("is_active") == 0, "loan_inactive_customer"
    )
    return _format_referential_exceptions(
        loans_df.where(rule.isNotNull()), rule, "loan_id", "customer_id"
    )


def find_orphan_transactions(mart: Mart) -> DataFrame:
    """Find transactions with no matching customer."""
    mart = mart.deduplicated()
    customer_ids_df = mart.select(schemas.CUSTOMERS, "customer_id")
    referenced_ids_df = mart.as_stored().transactions.select("customer_id").distinct()
    orphans_df = mart.transactions_of(
        materialize(referenced_ids_df.join(customer_ids_df, "customer_id", "left_anti"))
    )
    rule = F.lit("transaction_missing_customer")
    return _format_referential_exceptions(
        orphans_df, rule, "transaction_id", "customer_id"
    )


def flags_without_transaction(mart: Mart) -> DataFrame:
    """Find fraud flags with no matching transaction."""
    mart = mart.deduplicated()
    transaction_ids_df = mart.select(schemas.TRANSACTIONS, "transaction_id")
    orphans_df = sparse_lookup(
        mart.flags, transaction_ids_df, "transaction_id", how="left_anti"
    )
    return _format_referential_exceptions(
        orphans_df, F.lit("flag_missing_transaction"), "flag_id", "transaction_id"
    )


def find_referential_exceptions(mart: Mart) -> DataFrame:
    """Find all loans, transactions and flags that reference a missing or inactive record."""
    return union_by_name(
        [
            loans_without_active_customer(mart),
            find_orphan_transactions(mart),
            flags_without_transaction(mart),
        ]
    )


def find_derived_column_mismatches(mart: Mart) -> DataFrame:
    """Records with a stored value that isn't what its rule gives from the other columns."""
    derived_cols = [
        (schemas.LOANS, "is_npl", derivations.npl_of_status()),
        (schemas.CARDS, "utilization_rate", derivations.card_utilization()),
        (schemas.PERFORMANCE, "deposit_attainment", derivations.deposit_attainment()),
        (
            schemas.PERFORMANCE,
            "revenue_per_employee",
            derivations.revenue_per_employee(),
        ),
        (schemas.CUSTOMERS, "region", derivations.region_of_state()),
    ]
    return union_by_name(
        _find_mismatches(mart, table, column, expected)
        for table, column, expected in derived_cols
    )


def _find_violations(
    mart: Mart, table: Table, column: str, is_violation: Column
) -> DataFrame:
    violations_df = mart.as_stored().deduplicated().find(table, is_violation)
    return violations_df.select(
        F.col(table.key).alias("record_id"),
        F.col(column).cast("decimal(20,4)").alias("found_value"),
    )


def _format_referential_exceptions(
    df: DataFrame, rule: Column, key: str, foreign_key: str
) -> DataFrame:
    return df.select(
        rule.alias("rule"),
        F.col(key).alias("record_id"),
        F.col(foreign_key).alias("referenced_id"),
    )


def _find_mismatches(
    mart: Mart, table: Table, column: str, expected: Column
) -> DataFrame:
    if isinstance(table.columns[column], StringType):
        expected_col = expected.alias("expected_text")
    else:
        expected_col = expected.cast("decimal(28,4)").alias("expected_number")
    mismatches_df = mart.deduplicated()[table].where(F.col(column) != expected)
    return mismatches_df.select(
        F.lit(column).alias("column_name"),
        F.col(table.key).cast("string").alias("record_id"),
        expected_col,
    )
