SELECT
    risk_tier,
    customer_segment,
    region,
    count(*) AS customer_count,
    sum(credit_score) / count(credit_score) AS avg_credit_score,
    sum(annual_income) / count(annual_income) AS avg_annual_income,
    100 * customer_count / (SELECT count(*) FROM first_customers WHERE is_active = 1)
        AS pct_of_total_customers
FROM filled_customers
WHERE is_active = 1
GROUP BY 1, 2, 3
