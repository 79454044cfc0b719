SELECT
    loan_type,
    coalesce(avg(points) FILTER (risk_tier = 1), 0) AS tier_1,
    coalesce(avg(points) FILTER (risk_tier = 2), 0) AS tier_2,
    coalesce(avg(points) FILTER (risk_tier = 3), 0) AS tier_3,
    coalesce(avg(points) FILTER (risk_tier = 4), 0) AS tier_4,
    coalesce(avg(points) FILTER (risk_tier = 5), 0) AS tier_5
FROM (SELECT *, if(days_past_due >= 30, 100, 0) AS points FROM first_loans)
JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off'
GROUP BY loan_type
