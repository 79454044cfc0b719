"""Pearson correlations between attributes."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = (
    "credit_score",
    "annual_income",
    "num_products",
    "risk_tier",
    "is_digital_customer",
    "age",
)

# Correlations below this magnitude are floating-point noise, so their sign is meaningless.
_VARIANCE_TOLERANCE = 1e-14


def correlations(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the correlation for each ordered pair of attributes in a single pass.

    Rows missing any attribute are dropped. ``r`` is null if either attribute is constant.
    """
    # Compare min and max, since rounding error can give a constant a slightly positive variance.
    has_variance = {name: F.min(name) < F.max(name) for name in attributes}
    pairs = [
        list(pair) for pair in combinations_with_replacement(sorted(attributes), 2)
    ]
    cov_exprs = [
        F.when(has_variance[a] & has_variance[b], F.covar_pop(a, b)) for a, b in pairs
    ]
    covariances = df.dropna(subset=list(attributes)).agg(
        F.map_from_arrays(F.lit(pairs), F.array(*cov_exprs)).alias("covariances")
    )

    def get_covariance(col_a: str, col_b: str) -> Column:
        return F.col("covariances")[F.sort_array(F.array(col_a, col_b))]

    stddev_product = F.sqrt(
        get_covariance("col_a", "col_a") * get_covariance("col_b", "col_b")
    )
    raw_r = F.try_divide(get_covariance("col_a", "col_b"), stddev_product)
    r = (
        F.when(F.abs(raw_r) < _VARIANCE_TOLERANCE, 0.0)
        .when(F.abs(raw_r) > 1, F.signum(raw_r))
        .otherwise(raw_r)
    )
    attribute_names = F.explode(F.lit(list(attributes)))
    return (
        covariances.withColumn("col_a", attribute_names)
        .withColumn("col_b", attribute_names)
        .select("col_a", "col_b", r.alias("r"))
        .withColumn(
            "direction", F.when(F.col("r") > 0, "up").when(F.col("r") <= 0, "down")
        )
    )


def correlation_matrix(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Pivot :func:`correlations` into a matrix with one row and one column per attribute."""
    grouped = correlations(df, attributes).groupBy(F.col("col_a").alias("attribute"))
    return grouped.pivot("col_b", list(attributes)).agg(F.first("r"))
