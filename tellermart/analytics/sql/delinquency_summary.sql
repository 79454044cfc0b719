SELECT
    loan_type,
    risk_tier,
    count(*) AS total_loans,
    count(*) FILTER (days_past_due >= 30) AS delinquent_30plus,
    count(*) FILTER (is_npl = 1) AS npl_count,
    sum(outstanding_balance) AS total_outstanding,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1), 0) AS npl_balance,
    100 * delinquent_30plus / total_loans AS delinquency_rate,
    100 * npl_balance / nullif(total_outstanding, 0) AS npl_ratio
FROM first_loans JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off'
GROUP BY loan_type, risk_tier
