WITH seasons AS (
    SELECT month(month) AS season, avg(residual) AS adjustment FROM deposit_trend GROUP BY ALL
),
band AS (
    SELECT 1.5 * stddev_pop(residual - adjustment)
    FROM deposit_trend JOIN seasons ON season = month(month)
)
SELECT
    strftime(future, '%Y-%m') AS forecast_month,
    trend AS trend_deposits,
    trend + coalesce(adjustment, 0) AS forecast_deposits,
    forecast_deposits - (FROM band) AS lower_bound,
    forecast_deposits + (FROM band) AS upper_bound
FROM coming_months LEFT JOIN seasons ON season = month(future)
