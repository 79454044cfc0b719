SELECT
    region,
    customer_segment,
    count(*) AS active_customers,
    sum(num_products) / active_customers AS avg_products,
    avg_products >= 2.5 AS products_on_target,
    100 * count(*) FILTER (num_products >= 2) / active_customers AS cross_sell_rate_pct,
    count(*) FILTER (
        customer_id IN (SELECT customer_id FROM first_loans WHERE loan_status = 'Default')
    ) AS defaulted_customers,
    100 * defaulted_customers / active_customers AS default_rate_pct,
    100 * defaulted_customers <= active_customers AS defaults_on_target
FROM first_customers
WHERE is_active = 1
GROUP BY region, customer_segment
