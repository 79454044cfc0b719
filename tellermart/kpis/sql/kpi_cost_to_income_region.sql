SELECT
    region,
    sum(operating_expenses) AS total_opex,
    0.032 * sum(actual_deposits) AS est_net_interest_income,
    (round(10000 * total_opex / nullif(est_net_interest_income, 0)) / 100)::DECIMAL(18, 2)
        AS cost_to_income_ratio_pct,
    if(
        total_opex / nullif(est_net_interest_income, 0) <= 0.58,
        'Efficient',
        'Above Threshold — Investigate'
    ) AS efficiency_status
FROM branch_performance
WHERE report_month >= '2025-03'
GROUP BY region
