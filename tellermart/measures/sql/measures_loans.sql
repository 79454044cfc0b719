SELECT
    coalesce(branch_id, '(Blank)') AS branch_id,
    count(*) FILTER (active) AS active_loans,
    coalesce(sum(outstanding_balance) FILTER (active), 0) AS loan_balance,
    count(*) FILTER (active AND days_past_due >= 30) AS delinquent_loans,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1), 0) AS npl_balance,
    coalesce(npl_balance / nullif(loan_balance, 0), 0) AS npl_ratio,
    printf('%.2f%%', coalesce(round(10000 * npl_balance / nullif(loan_balance, 0)), 0) / 100)
        AS npl_ratio_text,
    coalesce(delinquent_loans / nullif(active_loans, 0), 0) AS delinquency_rate,
    printf('%.2f%%', coalesce(round(10000 * delinquent_loans / nullif(active_loans, 0)), 0) / 100)
        AS delinquency_rate_text,
    ['✅ Within Target', '⚠️ Approaching Limit', '🔴 Exceeds Threshold']
        [1 + (npl_ratio > 0.018)::INT + (npl_ratio > 0.025)::INT] AS npl_status,
    ['#1E8449', '#D4A017', '#C0392B']
        [1 + (npl_ratio > 0.018)::INT + (npl_ratio > 0.025)::INT] AS npl_color
FROM (SELECT *, loan_status <> 'Paid Off' AS active FROM corrected_loans)
LEFT JOIN branches ON branch_id = branch_originated
GROUP BY 1
