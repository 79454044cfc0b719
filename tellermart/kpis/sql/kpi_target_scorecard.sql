WITH active AS (FROM corrected_loans WHERE loan_status <> 'Paid Off'),
completed AS (FROM first_transactions WHERE status = 'Completed'),
balance AS (SELECT coalesce(sum(outstanding_balance), 0) FROM active),
deposits AS (SELECT coalesce(sum(amount), 0) FROM completed_deposits),
ratios (kpi, top, bottom) AS (
    SELECT
        'nim',
        sum(outstanding_balance::DECIMAL(30, 2) * interest_rate)::DOUBLE,
        ((FROM balance) + (FROM deposits))::DOUBLE
    FROM active
    UNION ALL SELECT 'ldr', (FROM balance), (FROM deposits)
    UNION ALL SELECT 'cost_to_income', sum(operating_expenses), 0.032 * sum(actual_deposits)
        FROM branch_performance
    UNION ALL SELECT 'npl_ratio', sum(outstanding_balance), (FROM balance)
        FROM corrected_loans WHERE is_npl = 1
    UNION ALL SELECT 'delinquency', count_if(days_past_due >= 30), count(*) FROM active
    UNION ALL SELECT 'fraud_rate', count_if(is_fraud_flag = 1), count_if(status = 'Completed')
        FROM first_transactions
    UNION ALL SELECT 'high_risk', count_if(risk_tier >= 4), count(*)
        FROM first_customers WHERE is_active = 1
    UNION ALL SELECT 'attainment', sum(actual_deposits), sum(deposit_target) FROM branch_performance
    UNION ALL SELECT 'digital', count_if(channel IN ('Mobile App', 'Online Banking')), count(*)
        FROM completed
),
figures AS (
    SELECT kpi, coalesce(top / nullif(bottom, 0), 0) AS value FROM ratios
    UNION ALL SELECT 'sla', avg(sla_adherence_rate) FROM branch_performance
    UNION ALL SELECT 'csat', avg(csat_score) FROM branch_performance
)
SELECT
    *,
    CASE kpi
        WHEN 'nim' THEN value >= 0.032
        WHEN 'ldr' THEN value BETWEEN 0.70 AND 0.80
        WHEN 'cost_to_income' THEN value <= 0.58
        WHEN 'npl_ratio' THEN value <= 0.018
        WHEN 'delinquency' THEN value <= 0.025
        WHEN 'fraud_rate' THEN value <= 0.0008
        WHEN 'high_risk' THEN value <= 0.08
        WHEN 'attainment' THEN value >= 1
        WHEN 'digital' THEN value >= 0.65
        WHEN 'sla' THEN value >= 0.92
        WHEN 'csat' THEN value >= 4
    END AS on_target
FROM figures
