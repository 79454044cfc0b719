SELECT
    branch_id,
    branch_name,
    city,
    branches.state,
    branch_performance.region,
    branch_type,
    branches.num_employees,
    count(*) AS months_reported,
    sum(actual_deposits) AS total_actual_deposits,
    sum(deposit_target) AS total_deposit_target,
    (round(10000 * total_actual_deposits / nullif(total_deposit_target, 0)) / 100)::DECIMAL(18, 2)
        AS overall_attainment_pct,
    sum(new_accounts_opened)::BIGINT AS total_new_accounts,
    sum(loan_originations)::BIGINT AS total_loan_originations,
    sum(operating_expenses) AS total_opex,
    avg(csat_score) AS avg_csat_score,
    100 * avg(sla_adherence_rate) AS avg_sla_adherence_pct,
    avg(revenue_per_employee) AS avg_rev_per_employee,
    CASE
        WHEN total_actual_deposits / nullif(total_deposit_target, 0) < 0.90 THEN 'Underperforming'
        WHEN total_actual_deposits / nullif(total_deposit_target, 0) <= 1.05 THEN 'On Track'
        ELSE 'Outperforming'
    END AS performance_flag
FROM branch_performance JOIN branches USING (branch_id)
WHERE is_active = 1 AND report_month BETWEEN '2025-10' AND '2026-03'
GROUP BY 1, 2, 3, 4, 5, 6, 7
