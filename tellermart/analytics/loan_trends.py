"""Delinquency trends and transitions over the period covered by the loan change feed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions import rules
from tellermart.functions.aggregates import percent_of_group, total
from tellermart.functions.derivations import delinquency_bucket
from tellermart.functions.ratio import Ratio
from tellermart.operators.dedup import get_latest_versions
from tellermart.operators.history import as_initial_versions, build_validity_intervals
from tellermart.operators.reshape import union_by_name
from tellermart.operators.rollup import aggregate_by_customer_attributes

# Weeks are zero-indexed. Earlier records form the baseline that week 0 is compared against.
_BEFORE_FIRST_WEEK = -1


def weekly_delinquency(
    loans: DataFrame,
    updates: DataFrame,
    customers: DataFrame,
    first_week_end: date,
    weeks: int,
) -> DataFrame:
    """Count active, delinquent and newly delinquent loans at week end, by loan type and region.

    Each loan's history is a few validity intervals, measured in weeks. The intervals are aggregated
    first, so only the resulting counts are exploded to one row per week.
    """
    week = F.ceil(
        F.datediff(F.col("updated_at").cast("date"), F.lit(first_week_end)) / 7
    )
    versions = (
        union_by_name([as_initial_versions(loans), updates])
        .withColumn("since", F.greatest(week, F.lit(_BEFORE_FIRST_WEEK)).cast("int"))
        .where(F.col("since") < weeks)
    )
    is_delinquent = rules.is_active_loan() & rules.is_delinquent()
    loan_window = Window.partitionBy("loan_id").orderBy("since")
    loan_intervals = build_validity_intervals(versions, "loan_id").withColumn(
        "was_delinquent", F.lag(is_delinquent, default=False).over(loan_window)
    )
    interval_counts = aggregate_by_customer_attributes(
        loan_intervals.where(rules.is_active_loan()),
        customers,
        by=["loan_type", "region", "since", "until"],
        active=F.count("*"),
        delinquent=F.count_if(is_delinquent),
        fell_behind=F.count_if(is_delinquent & ~F.col("was_delinquent")),
    )

    covered_weeks = F.sequence("since", F.coalesce("until", F.lit(weeks)) - 1)
    week_end = F.date_add(F.lit(first_week_end), F.col("week") * 7)
    return (
        interval_counts.withColumn("week", F.explode(covered_weeks))
        .where(F.col("week") > _BEFORE_FIRST_WEEK)
        .groupBy(week_end.alias("week_end"), "loan_type", "region")
        .agg(
            F.sum("active").alias("active_loans"),
            F.sum("delinquent").alias("delinquent_loans"),
            total("fell_behind", F.col("week") == F.col("since")).alias(
                "newly_delinquent"
            ),
        )
        .withColumn(
            "delinquency_rate_pct",
            Ratio.of("delinquent_loans", "active_loans").percent(),
        )
    )


def roll_rates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute roll rates between delinquency buckets by loan type after applying the updates."""
    bucket = F.when(rules.is_open_loan(), delinquency_bucket()).otherwise(
        F.col("loan_status")
    )
    opening = loans.where(rules.is_open_loan()).withColumn("from_bucket", bucket)
    closing = get_latest_versions(updates, "loan_id").select(
        "loan_id", bucket.alias("to_bucket")
    )
    to_bucket = F.coalesce("to_bucket", "from_bucket").alias("to_bucket")
    return (
        opening.join(closing, "loan_id", "left")
        .groupBy("loan_type", "from_bucket", to_bucket)
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("outstanding_balance").alias("from_balance"),
        )
        .withColumn(
            "roll_rate_pct", percent_of_group("loan_count", "loan_type", "from_bucket")
        )
    )


def npl_change_by_state(
    loans: DataFrame, updates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare each state's non-performing share of active loans before and after the updates."""
    loan_struct = F.struct("customer_id", "loan_status", "is_npl")
    opening = loans.select("loan_id", loan_struct.alias("opening"))
    closing = get_latest_versions(updates, "loan_id").select(
        "loan_id", loan_struct.alias("closing")
    )
    snapshots = (
        opening.join(closing, "loan_id", "full")
        .select("opening", F.coalesce("closing", "opening").alias("closing"))
        .unpivot([], None, "moment", "loan")
        .select("moment", "loan.*")
    )
    is_opening = F.col("moment") == "opening"
    opening_share = Ratio.of("opening_npl", "opening_loans").percent()
    closing_share = Ratio.of("closing_npl", "closing_loans").percent()
    return aggregate_by_customer_attributes(
        snapshots.where(rules.is_active_loan()),
        customers,
        by=["state"],
        opening_loans=F.count_if(is_opening),
        opening_npl=F.count_if(is_opening & rules.is_npl()),
        closing_loans=F.count_if(~is_opening),
        closing_npl=F.count_if(~is_opening & rules.is_npl()),
    ).select(
        "*",
        opening_share.alias("opening_npl_pct"),
        closing_share.alias("closing_npl_pct"),
        (closing_share - opening_share).alias("change_pct_points"),
    )
