"""Trend fitting and forecasting for monthly deposits.

Transactions are aggregated to one row per month in a single pass. All later steps use only those
monthly rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellermart.functions.aggregates import global_window
from tellermart.functions.dates import month_label
from tellermart.kpis.financial import monthly_deposits
from tellermart.mart import Mart

HORIZON_MONTHS = 6
BAND_DEVIATIONS = 1.5


def fit_trend(mart: Mart) -> DataFrame:
    """Fit a least-squares trend to monthly deposits and return actual and fitted values."""
    window = global_window()
    unexplained_variance_ratio = F.try_divide(
        F.var_pop("residual").over(window), F.var_pop("observed").over(window)
    )
    return _fit_monthly_trend(mart).select(
        month_label("month").alias("report_month"),
        "month_idx",
        "total_deposits",
        _predict_trend(F.col("month_idx")).alias("fitted_deposits"),
        "slope",
        "intercept",
        (1 - unexplained_variance_ratio).alias("r_squared"),
        F.avg("observed").over(window).alias("avg_monthly_deposits"),
    )


def linear_forecast(mart: Mart, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Extrapolate the trend for ``horizon`` months, with an error band, rounded to the cent."""
    monthly_df = _fit_monthly_trend(mart).withColumn("adjustment", F.lit(0.0))
    forecast_cols = ["forecast_deposits", "lower_bound", "upper_bound"]
    return _forecast_months(monthly_df, horizon).select(
        "forecast_month",
        *(F.round(name, 2).alias(name) for name in forecast_cols),
        F.round(F.avg("forecast_deposits").over(global_window()), 2).alias(
            "avg_forecast"
        ),
    )


def seasonal_forecast(mart: Mart, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Extrapolate the trend, adding each calendar month's mean residual as a seasonal term."""
    mean_residual = F.avg("residual").over(Window.partitionBy(F.month("month")))
    return _forecast_months(
        _fit_monthly_trend(mart).withColumn("adjustment", mean_residual), horizon
    )


def _predict_trend(month_idx: Column) -> Column:
    return F.col("intercept") + F.col("slope") * month_idx


def _fit_monthly_trend(mart: Mart) -> DataFrame:
    """Index the months with deposits from 0 and add the trend coefficients and residuals."""
    window = global_window()
    slope = F.regr_slope("observed", "month_idx").over(window)
    intercept = F.regr_intercept("observed", "month_idx").over(window)
    return (
        monthly_deposits(mart)
        .withColumn("month_idx", F.row_number().over(window.orderBy("month")) - 1)
        .withColumn("observed", F.col("total_deposits").cast("double"))
        .withColumns(
            # The regression is undefined for a single month, so fall back to a flat trend.
            {
                "slope": F.coalesce(slope, F.lit(0.0)),
                "intercept": F.coalesce(intercept, "observed"),
            }
        )
        .withColumn("residual", F.col("observed") - _predict_trend(F.col("month_idx")))
    )


def _forecast_months(monthly_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast the next ``horizon`` months from the trend and calendar-month adjustments."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, got {horizon}")
    adjustments = [
        F.max(F.when(F.month("month") == number, F.col("adjustment")))
        for number in range(1, 13)
    ]
    model = monthly_df.groupBy("slope", "intercept").agg(
        F.max("month").alias("last_month"),
        F.max("month_idx").alias("last_idx"),
        F.array(*adjustments).alias("adjustments"),
        F.stddev_pop(F.col("residual") - F.col("adjustment")).alias("deviation"),
    )
    month = F.add_months("last_month", "step")
    trend = _predict_trend(F.col("last_idx") + F.col("step"))
    forecast = trend + F.coalesce(
        F.element_at("adjustments", F.month(month)), F.lit(0.0)
    )
    error_margin = BAND_DEVIATIONS * F.col("deviation")
    return model.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        month_label(month).alias("forecast_month"),
        trend.alias("trend_deposits"),
        forecast.alias("forecast_deposits"),
        (forecast - error_margin).alias("lower_bound"),
        (forecast + error_margin).alias("upper_bound"),
    )
