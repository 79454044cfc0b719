"""Missing value imputation based on group statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellermart.functions.aggregates import mean
from tellermart.functions.ratio import Ratio
from tellermart.operators.joins import lookup_category
from tellermart.sources.schemas import CUSTOMERS, LOANS, Table


def with_segment_stats(customers: DataFrame) -> DataFrame:
    """Add the segment's ``median_score``, ``mean_income`` and ``mean_income_cents``.

    The median is computed from score frequencies, as there are only a few hundred distinct scores.
    """
    per_score = customers.groupBy("customer_segment", "credit_score").agg(
        F.count("*").alias("holders"),
        F.sum("annual_income").alias("income"),
        F.count("annual_income").alias("earners"),
    )
    mean_income = Ratio(F.sum("income"), F.sum("earners"))
    segment_stats = per_score.groupBy("customer_segment").agg(
        F.percentile("credit_score", 0.5, F.col("holders")).alias("median_score"),
        mean_income.rounded(10).cast("double").alias("mean_income"),
        mean_income.rounded(2)
        .cast(CUSTOMERS.columns["annual_income"])
        .alias("mean_income_cents"),
    )
    return lookup_category(customers, segment_stats, "customer_segment")


def with_mean_rate_by_type(loans: DataFrame) -> DataFrame:
    """Add ``mean_rate``, the mean interest rate per loan type rounded to four decimal places."""
    mean_rates = loans.groupBy("loan_type").agg(
        mean("interest_rate")
        .rounded(4)
        .cast(LOANS.columns["interest_rate"])
        .alias("mean_rate")
    )
    return lookup_category(loans, mean_rates, "loan_type")


def impute_unrounded(customers: DataFrame) -> DataFrame:
    """Cast credit score and income to double and impute nulls without rounding, for statistics."""
    imputed = with_segment_stats(customers).withColumns(
        {
            "credit_score": F.coalesce(
                F.col("credit_score").cast("double"), "median_score"
            ),
            "annual_income": F.coalesce(
                F.col("annual_income").cast("double"), "mean_income"
            ),
        }
    )
    return imputed.select(*customers.columns)


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Replace nulls with the table's declared defaults."""
    return df.fillna(dict(table.defaults))
