SELECT
    strftime(month, '%Y-%m') AS report_month,
    month_idx::INT AS month_idx,
    total_deposits,
    intercept + slope * month_idx AS fitted_deposits,
    slope,
    intercept,
    (
        SELECT 1 - avg(residual * residual) / nullif(var_pop(total_deposits), 0) FROM deposit_trend
    ) AS r_squared,
    (SELECT avg(total_deposits) FROM deposit_trend) AS avg_monthly_deposits
FROM deposit_trend
