WITH months AS (
    SELECT
        month,
        sum(amount) AS deposits,
        sum(deposits) OVER (PARTITION BY year(month) ORDER BY month) AS ytd_deposits,
        lag(deposits, 12) OVER (ORDER BY month) AS py_deposits,
        nullif(lag(deposits) OVER (ORDER BY month), 0) AS prior,
        coalesce(round(1000 * (coalesce(deposits, 0) - prior) / prior), 0) AS per_mille
    FROM generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) calendar (month)
    LEFT JOIN completed_deposits ON date_trunc('month', transaction_date) = month
    GROUP BY month
)
SELECT
    strftime(month, '%Y-%m') AS year_month,
    deposits,
    ytd_deposits,
    py_deposits,
    coalesce((coalesce(deposits, 0) - prior) / prior, 0) AS mom_growth,
    if(per_mille = 0, '0.0%', printf('%+.1f%%', per_mille / 10)) AS mom_growth_text,
    coalesce((coalesce(deposits, 0) - py_deposits) / nullif(py_deposits, 0), 0) AS yoy_growth
FROM months
