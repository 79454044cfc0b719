SELECT
    loan_type,
    count(*) AS total_loans,
    sum(loan_amount) AS total_originated,
    sum(abs(outstanding_balance)) AS total_outstanding,
    coalesce(sum(abs(outstanding_balance)) FILTER (is_npl = 1), 0) AS npl_balance,
    (round(10000 * npl_balance / nullif(total_outstanding, 0)) / 100)::DECIMAL(18, 2)
        AS npl_ratio_pct,
    if(
        npl_balance / nullif(total_outstanding, 0) <= 0.018,
        'Within Threshold',
        'ALERT — Exceeds 1.8% NPL Target'
    ) AS npl_status
FROM first_loans
GROUP BY loan_type
