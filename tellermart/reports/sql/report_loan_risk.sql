SELECT
    loan_type,
    region,
    risk_tier,
    CASE sign(days_past_due)
        WHEN -1 THEN 'Unknown'
        WHEN 0 THEN 'Current'
        ELSE ['1-29 DPD', '30-59 DPD', '60-89 DPD', '90+ DPD'][least(days_past_due // 30, 3) + 1]
    END AS delinquency_bucket,
    count(*) AS loan_count,
    sum(outstanding_balance) AS total_outstanding,
    total_outstanding / loan_count AS avg_balance,
    sum(days_past_due) / loan_count AS avg_dpd,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1), 0) AS npl_exposure,
    (round(10000 * npl_exposure / nullif(total_outstanding, 0)) / 100)::DECIMAL(18, 2)
        AS npl_ratio_pct
FROM corrected_loans JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off' AND origination_date <= '2026-03-31'
GROUP BY 1, 2, 3, 4
