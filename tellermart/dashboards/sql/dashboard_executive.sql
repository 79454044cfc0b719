WITH active AS (FROM corrected_loans WHERE loan_status <> 'Paid Off')
SELECT 'cards' AS tile, 'total_deposits' AS label, coalesce(sum(amount), 0)::DOUBLE AS value
FROM completed_deposits
UNION ALL
SELECT 'cards', 'loan_balance', coalesce(sum(outstanding_balance), 0) FROM active
UNION ALL
SELECT
    'cards',
    'npl_ratio',
    coalesce(sum(outstanding_balance) / (SELECT nullif(sum(outstanding_balance), 0) FROM active), 0)
FROM corrected_loans
WHERE is_npl = 1
UNION ALL
SELECT 'cards', 'fraud_loss', coalesce(sum(loss_amount), 0) FROM risk_fraud_flags
UNION ALL
SELECT 'cards', 'csat', avg(csat_score) FROM branch_performance
UNION ALL
SELECT 'monthly_actual', report_month, sum(actual_deposits) FROM branch_performance GROUP BY 2
UNION ALL
SELECT 'monthly_target', report_month, sum(deposit_target) FROM branch_performance GROUP BY 2
UNION ALL
SELECT 'loans_by_type', loan_type, sum(outstanding_balance) FROM active GROUP BY 2
UNION ALL
SELECT
    'attainment_by_region',
    region,
    coalesce(sum(actual_deposits) / nullif(sum(deposit_target), 0), 0)
FROM branch_performance
GROUP BY 2
UNION ALL
SELECT 'risk_tiers', risk_tier::VARCHAR, count(*) FROM first_customers GROUP BY 2
