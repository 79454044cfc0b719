"""Named queries that fit and apply the models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellermart import defaults
from tellermart.mart import Mart
from tellermart.models import segmentation
from tellermart.models.classifier import MAX_ROWS_PER_CLASS
from tellermart.models.loan_default import score_loans
from tellermart.models.transaction_fraud import score_transactions
from tellermart.sources.store import open_output_store


def customer_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized features used for customer clustering."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    return segmentation.scale_features(customers).select(
        "customer_id", *segmentation.SCALED_FEATURES
    )


def customer_cluster_sweep(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Return inertia and silhouette scores for k = 2 to 8, to help choose the cluster count."""
    return segmentation.sweep_cluster_counts(
        Mart.open(spark, data_dir).deduplicated().customers, seed
    )


def customer_cluster_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Assign each customer to one of four clusters and write the assignments."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    assignments = segmentation.cluster_assignments(
        segmentation.cluster_customers(customers, seed)
    )
    return open_output_store(spark, output_dir).replace(
        "cluster_assignments", assignments
    )


def customer_cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write the size and feature means of the four customer clusters."""
    customers = Mart.open(spark, data_dir).deduplicated().customers
    profiles = segmentation.cluster_profiles(
        segmentation.cluster_customers(customers, seed)
    )
    return open_output_store(spark, output_dir).replace("cluster_profiles", profiles)


def customer_cluster_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers deterministically, initializing centroids from the business segments."""
    return segmentation.refit_segments(
        Mart.open(spark, data_dir).deduplicated().customers
    )


def loan_default_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    test_from: date = defaults.LOAN_TEST_FROM,
) -> DataFrame:
    """Write each active loan's default probability and the model's out-of-time ranking metrics."""
    mart = Mart.open(spark, data_dir).deduplicated()
    results = score_loans(mart.loans, mart.customers, as_of, test_from)
    with open_output_store(spark, output_dir).commit() as commit:
        commit.replace("loan_model_quality", results.quality)
        return commit.replace("loan_scores", results.scores)


def transaction_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = defaults.FRAUD_SCORE_FROM,
    rows_per_outcome: int = MAX_ROWS_PER_CLASS,
) -> DataFrame:
    """Write a fraud score for every recent transaction and the model's ranking metrics.

    The model is fitted to a weighted sample if a class has more than ``rows_per_outcome`` rows.
    """
    mart = Mart.open(spark, data_dir).deduplicated()
    results = score_transactions(
        mart.transactions, mart.flags, mart.customers, score_from, rows_per_outcome
    )
    with open_output_store(spark, output_dir).commit() as commit:
        commit.replace("fraud_model_quality", results.quality)
        return commit.replace("fraud_scores", results.scores)
