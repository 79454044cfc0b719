SELECT
    loan_type,
    region,
    count(*) AS total_loans,
    count(*) FILTER (days_past_due >= 30) AS delinquent_loans,
    coalesce(sum(outstanding_balance) FILTER (days_past_due >= 30), 0) AS delinquent_balance,
    sum(outstanding_balance) AS total_outstanding,
    (round(10000 * delinquent_loans / total_loans) / 100)::DECIMAL(18, 2) AS delinquency_rate_pct,
    (round(10000 * delinquent_balance / nullif(total_outstanding, 0)) / 100)::DECIMAL(18, 2)
        AS delinquent_balance_pct
FROM corrected_loans JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off'
GROUP BY loan_type, region
