SELECT
    branches.region,
    branch_type,
    coalesce(sum(operating_expenses), 0) AS total_opex,
    coalesce(sum(actual_deposits), 0) AS total_actual_deposits,
    coalesce(sum(deposit_target), 0) AS total_deposit_target,
    coalesce(sum(new_accounts_opened), 0)::BIGINT AS total_new_accounts,
    coalesce(sum(loan_originations), 0)::BIGINT AS total_loan_originations,
    0.032 * total_actual_deposits AS est_revenue,
    coalesce(total_opex / nullif(est_revenue, 0), 0) AS cost_to_income,
    est_revenue / count(DISTINCT branch_id) AS revenue_per_branch,
    coalesce(est_revenue / nullif(sum(branch_performance.num_employees), 0), 0)
        AS revenue_per_employee,
    coalesce(total_actual_deposits / nullif(total_deposit_target, 0), 0) AS attainment,
    sum(10 * csat_score) / (10 * count(csat_score)) AS avg_csat,
    avg(sla_adherence_rate) AS avg_sla,
    if(attainment >= 1.05, '#1E8449', if(attainment >= 0.90, '#D4A017', '#C0392B'))
        AS attainment_color,
    if(avg_csat >= 4.3, '#1E8449', if(avg_csat >= 3.8, '#D4A017', '#C0392B')) AS csat_color,
    CASE
        WHEN avg_csat >= 4.3 THEN '✅ Excellent'
        WHEN avg_csat >= 3.8 THEN '👍 Good'
        WHEN avg_csat >= 3.0 THEN '⚠️ Needs Improvement'
        ELSE '🔴 Critical'
    END AS csat_status
FROM branches LEFT JOIN branch_performance USING (branch_id)
GROUP BY 1, 2
