SELECT
    region,
    sum(outstanding_balance) AS npl_balance,
    count(*) AS npl_count,
    npl_balance > 5000000 AS over_limit
FROM first_loans JOIN first_customers USING (customer_id)
WHERE is_npl = 1 AND loan_status <> 'Paid Off'
GROUP BY region
