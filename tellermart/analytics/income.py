"""Customer income distribution."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart import policy
from tellermart.cleaning.impute import impute_unrounded
from tellermart.functions.aggregates import global_window
from tellermart.operators.ordering import quantile, value_distribution

BINS = 40
CAP_QUANTILE = Decimal("0.97")


def income_histogram(customers: DataFrame, bins: int = BINS) -> DataFrame:
    """Build an equal-width income histogram for each segment.

    Bins span the minimum to the exact 97th percentile; higher incomes fall in the last bin. Binning
    uses decimal arithmetic, so an income on a bin edge is always assigned to the upper bin.
    """
    segment = F.col("customer_segment")
    groups = F.array(F.when(segment.isin(*policy.SEGMENTS), segment), F.lit(policy.ALL))
    incomes = impute_unrounded(customers).select(
        F.explode(F.array_compact(groups)).alias("customer_segment"),
        F.col("annual_income").cast("decimal(22,10)").alias("income"),
    )
    distribution = value_distribution(incomes, "income", ["customer_segment"])
    # Safe to broadcast: at most one row per segment in the data dictionary.
    bin_ranges = _compute_bin_ranges(distribution)

    bin_index = F.call_function(
        "div", (F.col("income") - F.col("low")) * bins, F.col("width")
    )
    bin_counts = (
        distribution.join(F.broadcast(bin_ranges), "customer_segment")
        .groupBy(segment, F.least(bin_index, F.lit(bins - 1)).alias("bin_no"))
        .agg(F.sum("copies").alias("customer_count"))
    )

    def get_bin_edge(bin_no: Column) -> Column:
        return (
            F.col("low").cast("double") + F.col("width").cast("double") * bin_no / bins
        )

    return (
        bin_ranges.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        .join(bin_counts, ["customer_segment", "bin_no"], "left")
        .select(
            "customer_segment",
            "bin_no",
            get_bin_edge(F.col("bin_no")).alias("bin_lower"),
            get_bin_edge(F.col("bin_no") + 1).alias("bin_upper"),
            F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
            "overall_median",
        )
    )


def _compute_bin_ranges(distribution: DataFrame) -> DataFrame:
    """Compute the lower bound and total width of each segment's histogram."""
    segment = F.col("customer_segment")
    min_income = F.col("lowest")
    cap = F.col("cap")
    padding = F.when(min_income == cap, Decimal("0.5")).otherwise(0)
    overall_median = F.max(F.when(segment == policy.ALL, F.col("median"))).over(
        global_window()
    )
    return (
        distribution.groupBy(segment)
        .agg(
            F.min("income").alias("lowest"),
            quantile("income", CAP_QUANTILE).alias("cap"),
            quantile("income", Decimal("0.5")).alias("median"),
        )
        .select(
            segment,
            (min_income - padding).alias("low"),
            (cap - min_income + 2 * padding).alias("width"),
            overall_median.cast("double").alias("overall_median"),
        )
        .where(segment != policy.ALL)
    )
