"""Named queries that report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from tellermart.mart import Mart
from tellermart.quality import exceptions, keys, values
from tellermart.quality.scorecard import build_quality_scorecard


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct ids and duplicate rows in each table."""
    return keys.count_keys(Mart.open(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and count the distinct row versions for each."""
    return keys.find_all_duplicate_keys(Mart.open(spark, data_dir))


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan records for each of the eight foreign keys."""
    return keys.count_all_orphans(Mart.open(spark, data_dir))


def dq_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the fourteen check constraints."""
    return values.count_check_violations(Mart.open(spark, data_dir))


def dq_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are not listed in the data dictionary."""
    return values.find_out_of_domain_values(Mart.open(spark, data_dir))


def dq_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed the length limits of downstream systems."""
    return values.profile_text_lengths(Mart.open(spark, data_dir))


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column."""
    return values.profile_nulls(Mart.open(spark, data_dir))


def dq_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with an implausible amount, age, balance or utilization."""
    return exceptions.find_value_anomalies(Mart.open(spark, data_dir))


def dq_referential_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans, transactions and flags that reference a missing or inactive record."""
    return exceptions.find_referential_exceptions(Mart.open(spark, data_dir))


def dq_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose derived columns are inconsistent with their source columns."""
    return exceptions.find_derived_column_mismatches(Mart.open(spark, data_dir))


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality gate's scorecard without writing any tables."""
    loaded_mart = Mart.open(spark, data_dir)
    return build_quality_scorecard(loaded_mart, loaded_mart.cleaned())
