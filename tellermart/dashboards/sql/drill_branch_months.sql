SELECT
    branch_id,
    city AS branch_city,
    branches.state AS branch_state,
    branch_type,
    report_month,
    sum(actual_deposits) AS total_actual_deposits,
    sum(deposit_target) AS total_deposit_target,
    coalesce(total_actual_deposits / nullif(total_deposit_target, 0), 0) AS attainment,
    if(attainment >= 1.05, '#1E8449', if(attainment >= 0.90, '#D4A017', '#C0392B'))
        AS attainment_color,
    sum(new_accounts_opened)::BIGINT AS total_new_accounts,
    sum(loan_originations)::BIGINT AS total_loan_originations,
    coalesce(sum(operating_expenses) / nullif(0.032 * total_actual_deposits, 0), 0)
        AS cost_to_income,
    coalesce(0.032 * total_actual_deposits / nullif(sum(branch_performance.num_employees), 0), 0)
        AS revenue_per_employee,
    avg(csat_score) AS avg_csat,
    avg(sla_adherence_rate) AS avg_sla
FROM branches JOIN branch_performance USING (branch_id)
GROUP BY 1, 2, 3, 4, 5
