"""Data quality scorecard summarizing cleaning results and remaining issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import total
from tellermart.mart import Mart
from tellermart.operators.repeats import partition_if_large
from tellermart.operators.reshape import union_by_name, union_with_source
from tellermart.sources import schemas


def build_quality_scorecard(loaded_mart: Mart, cleaned_mart: Mart) -> DataFrame:
    """Return one row per cleaned table and metric, with the number of matching records."""
    customer_counts = _counts(
        null_credit_score=F.col("credit_score").isNull(),
        null_income=F.col("annual_income").isNull(),
        unknown_occupation=F.col("occupation") == policy.UNKNOWN_OCCUPATION,
    )
    loan_counts = _counts(
        null_interest_rate=F.col("interest_rate").isNull(),
        npl_loans=rules.is_npl(),
        default_loans=F.col("loan_status") == "Default",
    )
    metrics = {
        schemas.CUSTOMERS: cleaned_mart.customers.agg(*customer_counts),
        schemas.TRANSACTIONS: _compute_transaction_metrics(cleaned_mart),
        schemas.LOANS: cleaned_mart.loans.agg(*loan_counts),
        schemas.CARDS: cleaned_mart.cards.agg(*_counts()),
    }
    scorecards = {
        table.name: _unpivot_metrics(df, loaded_mart[table])
        for table, df in metrics.items()
    }
    return union_with_source(scorecards, "table_name")


def _counts(**conditions: Column) -> list[Column]:
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return [F.count("*").alias("total_rows"), *counts]


def _compute_transaction_metrics(cleaned_mart: Mart) -> DataFrame:
    """Compute transaction metrics, pre-aggregating by customer to find orphans in the same scan.

    Customers are unioned and grouped with their transactions. The task count scales with row count.
    """
    key = "customer_id"
    stored_mart = cleaned_mart.as_stored()
    indicators = {
        "total_rows": F.lit(True),
        "unknown_channel": F.col("channel") == policy.UNKNOWN_CHANNEL,
        "outlier_amount": rules.is_outlier_amount(),
        "fraud_flagged": rules.is_marked_fraud(),
    }
    indicators_df = cleaned_mart.transactions.withColumns(indicators).select(
        key, *indicators
    )
    customers_df = cleaned_mart.customers.select(
        key, F.col(key).isNotNull().alias("known")
    )
    stored_keys_df = union_by_name(
        [stored_mart.transactions.select(key), stored_mart.customers.select(key)]
    )
    per_customer_df = union_by_name(
        part_df.groupBy(key).agg(
            *(F.count_if(name).alias(name) for name in [*indicators, "known"])
        )
        for part_df in partition_if_large(
            union_by_name([indicators_df, customers_df]), key, stored_keys_df
        )
    )
    return per_customer_df.agg(
        *(total(name).alias(name) for name in indicators),
        total("total_rows", F.col("known") == 0).alias("orphan_customer"),
    )


def _unpivot_metrics(metrics_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    loaded_count = loaded_df.agg(F.count("*")).scalar()
    all_metrics_df = metrics_df.withColumn(
        "duplicates_removed", loaded_count - F.col("total_rows")
    )
    return all_metrics_df.unpivot([], None, "metric", "row_count")
