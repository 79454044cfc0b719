"""Customer segmentation, acquisition and churn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.functions import rules
from tellermart.functions.aggregates import percent_of_group
from tellermart.functions.ratio import Ratio
from tellermart.operators.dedup import get_latest_versions
from tellermart.operators.sampling import sample_rows

SCATTER_POINTS = 2000


def distribution(customers: DataFrame) -> DataFrame:
    """Count customers by segment, by risk tier and by both in a single scan."""

    def build_label(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(policy.ALL)).alias(column)

    segment, tier = "customer_segment", "risk_tier"
    breakdown = (
        F.when(F.grouping(tier) == 1, "segment")
        .when(F.grouping(segment) == 1, "tier")
        .otherwise("segment_tier")
    )
    return (
        customers.groupingSets([[segment], [tier], [segment, tier]], segment, tier)
        .agg(breakdown.alias("breakdown"), F.count("*").alias("customer_count"))
        .select("breakdown", build_label(segment), build_label(tier), "customer_count")
        .withColumn("share_pct", percent_of_group("customer_count", "breakdown"))
    )


def income_score_sample(customers: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic sample of customers with both an income and a credit score."""
    points = customers.select(
        "customer_id", "customer_segment", "annual_income", "credit_score"
    )
    return sample_rows(points.dropna(), "customer_id", size, seed)


def acquisition_and_churn(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute acquisition, reactivation and churn from the change feed, by latest region."""
    opening = customers.select(
        "customer_id",
        F.col("region").alias("old_region"),
        rules.is_active().alias("was_active"),
    )
    closing = get_latest_versions(updates, "customer_id").select(
        "customer_id", "region", rules.is_active().alias("now_active")
    )
    was_active = F.col("was_active")
    is_active = F.coalesce("now_active", "was_active")
    return (
        opening.join(closing, "customer_id", "full")
        .groupBy(F.coalesce("region", "old_region").alias("region"))
        .agg(
            F.count_if(was_active).alias("opening_active"),
            F.count_if(was_active.isNull() & is_active).alias("acquired"),
            F.count_if(~was_active & is_active).alias("reactivated"),
            F.count_if(was_active & ~is_active).alias("churned"),
            F.count_if(is_active).alias("closing_active"),
        )
        .select(
            "*",
            Ratio.of("acquired", "opening_active")
            .percent()
            .alias("acquisition_rate_pct"),
            Ratio.of("churned", "opening_active").percent().alias("churn_rate_pct"),
        )
    )
