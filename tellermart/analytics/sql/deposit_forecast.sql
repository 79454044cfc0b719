SELECT
    strftime(future, '%Y-%m') AS forecast_month,
    round(trend, 2) AS forecast_deposits,
    round(trend - (SELECT 1.5 * stddev_pop(residual) FROM deposit_trend), 2) AS lower_bound,
    round(trend + (SELECT 1.5 * stddev_pop(residual) FROM deposit_trend), 2) AS upper_bound,
    round(avg(trend) OVER (), 2) AS avg_forecast
FROM coming_months
