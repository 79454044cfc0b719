"""Fault injection for testing the data quality gate at full scale."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.operators.sampling import sample_rows, uniform

# Typical faults in a customer extract: per-column null rates and duplicate rows.
CUSTOMER_NULL_RATES = {
    "occupation": 0.025,
    "annual_income": 0.025,
    "credit_score": 0.015,
}
CUSTOMER_DUPLICATE_COUNT = 12


def inject_faults(
    df: DataFrame,
    key: str,
    null_rates: Mapping[str, float],
    duplicate_count: int,
    seed: int,
) -> DataFrame:
    """Randomly null values at the given per-column rates, then append duplicate rows."""
    with_nulls = df.withColumns(
        {
            name: F.when(uniform(seed, F.lit(name), key) > rate, F.col(name))
            for name, rate in null_rates.items()
        }
    )
    return with_nulls.unionByName(sample_rows(with_nulls, key, duplicate_count, seed))
