"""Column-level checks for declared constraints, data dictionary rules and missing values.

Each report scans a table once and counts all stored rows, including duplicates.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tellermart import policy
from tellermart.mart import Mart
from tellermart.operators.reshape import union_with_source
from tellermart.sources import schemas
from tellermart.sources.schemas import Table

# Check constraints by table and column. Nulls never count as violations.
CHECKS: Mapping[Table, Mapping[str, Callable[[Column], Column]]] = {
    schemas.CUSTOMERS: {
        "risk_tier": lambda tier: tier.between(*policy.RISK_TIER_RANGE),
        "credit_score": lambda score: score.between(*policy.CREDIT_SCORE_RANGE),
        "age": lambda age: age.between(*policy.AGE_RANGE),
    },
    schemas.BRANCHES: {
        "branch_type": lambda branch_type: branch_type.isin(*policy.BRANCH_TYPES),
    },
    schemas.TRANSACTIONS: {
        "amount": lambda amount: amount > 0,
        "status": lambda status: status.isin(*policy.TRANSACTION_STATUSES),
    },
    schemas.LOANS: {
        "loan_status": lambda status: status.isin(*policy.LOAN_STATUSES),
        "days_past_due": lambda days: days >= 0,
        "loan_amount": lambda amount: amount > 0,
    },
    schemas.CARDS: {
        "utilization_rate": lambda rate: rate.between(0, 1),
        "credit_limit": lambda limit: limit > 0,
        "payment_status": lambda status: status.isin(*policy.CARD_STATUSES),
    },
    schemas.FLAGS: {
        "investigation_status": lambda status: status.isin(
            *policy.INVESTIGATION_STATUSES
        ),
        "loss_amount": lambda loss: loss >= 0,
    },
}

# Allowed values listed in the data dictionary but not enforced by a check constraint.
DOMAINS: Mapping[Table, Mapping[str, tuple[str, ...]]] = {
    schemas.CUSTOMERS: {"customer_segment": policy.SEGMENTS},
    schemas.TRANSACTIONS: {
        "transaction_type": policy.TRANSACTION_TYPES,
        "channel": policy.CHANNELS,
        "currency": policy.CURRENCIES,
    },
    schemas.LOANS: {"loan_type": policy.LOAN_TYPES},
    schemas.CARDS: {"card_type": policy.CARD_TYPES},
    schemas.FLAGS: {
        "flag_category": policy.FLAG_CATEGORIES,
        "detection_method": policy.DETECTION_METHODS,
    },
}

# Maximum character length of each string column, from the data dictionary.
MAX_LENGTHS = {
    "customer_id": 15,
    "first_name": 50,
    "last_name": 50,
    "state": 2,
    "region": 20,
    "occupation": 50,
    "customer_segment": 25,
    "branch_id": 12,
    "branch_name": 100,
    "city": 50,
    "branch_type": 20,
    "transaction_id": 18,
    "transaction_type": 25,
    "channel": 20,
    "status": 15,
    "currency": 3,
    "loan_id": 15,
    "loan_type": 25,
    "loan_status": 20,
    "branch_originated": 12,
    "card_id": 15,
    "card_type": 15,
    "payment_status": 15,
    "report_month": 7,
    "flag_id": 15,
    "flag_category": 35,
    "investigation_status": 20,
    "detection_method": 20,
}


def broken_checks(table: Table) -> Column:
    """Return an array of the names of the columns whose check constraint a row violates."""
    return F.array_compact(
        F.array(
            *(
                F.when(~predicate(F.col(name)), name)
                for name, predicate in CHECKS[table].items()
            )
        )
    )


def count_check_violations(mart: Mart) -> DataFrame:
    """Count the rows that violate each check constraint."""

    def build_aggregates(table: Table) -> dict[str, list[Column]]:
        return {
            name: [F.count_if(~predicate(F.col(name))).alias("violations")]
            for name, predicate in CHECKS[table].items()
        }

    reports = {
        table.name: _aggregate_per_column(mart[table], build_aggregates(table))
        for table in CHECKS
    }
    return union_with_source(reports, "table_name")


def find_out_of_domain_values(mart: Mart) -> DataFrame:
    """Find values outside the data dictionary, which reports would omit or show as extra groups."""

    def find_invalid_values(table: Table) -> DataFrame:
        invalid_exprs = [
            F.when(~F.col(name).isin(*allowed), F.col(name)).alias(name)
            for name, allowed in DOMAINS[table].items()
        ]
        invalid_df = mart[table].select(*invalid_exprs).dropna(how="all")
        return invalid_df.unpivot([], None, "column_name", "found_value").dropna()

    violations_df = union_with_source(
        {table.name: find_invalid_values(table) for table in DOMAINS}, "table_name"
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("row_count")
    )


def profile_text_lengths(mart: Mart) -> DataFrame:
    """Return each string column's maximum observed length and count of values over its limit."""

    def build_aggregates(name: str) -> list[Column]:
        length = F.char_length(name)
        limit = MAX_LENGTHS[name]
        return [
            F.lit(limit).alias("max_length"),
            F.max(length).alias("longest"),
            F.count_if(length > limit).alias("violations"),
        ]

    def profile_table(table: Table) -> DataFrame:
        string_cols = [name for name in table.columns if name in MAX_LENGTHS]
        return _aggregate_per_column(
            mart[table], {name: build_aggregates(name) for name in string_cols}
        )

    return union_with_source(
        {table.name: profile_table(table) for table in schemas.MART_TABLES},
        "table_name",
    )


def profile_nulls(mart: Mart) -> DataFrame:
    """Count null and blank values per column, and check that required columns have no nulls."""

    def build_aggregates(table: Table, name: str) -> list[Column]:
        is_blank = (
            f"trim({name}) = ''"
            if isinstance(table.columns[name], StringType)
            else "false"
        )
        return [
            F.expr(f"count_if({name} IS NULL) AS null_count"),
            F.expr(f"count_if({is_blank}) AS blank_count"),
        ]

    def profile_table(table: Table) -> DataFrame:
        counts_df = _aggregate_per_column(
            mart[table], {name: build_aggregates(table, name) for name in table.columns}
        )
        return counts_df.withColumn(
            "is_required", ~F.col("column_name").isin(*table.optional)
        )

    reports = {table.name: profile_table(table) for table in schemas.MART_TABLES}
    passed = ~F.col("is_required") | (F.col("null_count") == 0)
    return union_with_source(reports, "table_name").withColumn("passed", passed)


def _aggregate_per_column(
    df: DataFrame, aggregates_by_column: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            *aggregates,
        )
        for name, aggregates in aggregates_by_column.items()
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))
