SELECT
    *,
    count(*) AS customer_count,
    100 * count(*) / (SELECT count(*) FROM first_customers) AS share_pct
FROM (
    SELECT 'segment' AS breakdown, customer_segment, 'All' AS risk_tier FROM first_customers
    UNION ALL SELECT 'tier', 'All', risk_tier::VARCHAR FROM first_customers
    UNION ALL SELECT 'segment_tier', customer_segment, risk_tier::VARCHAR FROM first_customers
)
GROUP BY 1, 2, 3
