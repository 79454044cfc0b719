WITH chosen AS (FROM filled_customers WHERE is_digital_customer = 1),
cards AS (FROM first_cards SEMI JOIN chosen USING (customer_id) WHERE is_active = 1)
SELECT 'cards' AS tile, 'customers' AS label, count(*)::DOUBLE AS value FROM chosen
UNION ALL
SELECT 'cards', 'avg_credit_score', avg(credit_score) FROM chosen
UNION ALL
SELECT 'cards', 'avg_products', avg(num_products) FROM chosen
UNION ALL
SELECT 'cards', 'high_util_rate', coalesce(avg(if(utilization_rate > 0.80, 1, 0)), 0) FROM cards
UNION ALL
SELECT
    'cards',
    'digital_adoption',
    coalesce(avg(if(channel IN ('Mobile App', 'Online Banking'), 1, 0)), 0)
FROM first_transactions SEMI JOIN chosen USING (customer_id)
WHERE status = 'Completed'
UNION ALL
SELECT 'segments', customer_segment, count(*) FROM chosen GROUP BY 2
UNION ALL
SELECT 'utilization', (10 * floor(10 * utilization_rate))::INT::VARCHAR, count(*)
FROM cards
WHERE utilization_rate IS NOT NULL
GROUP BY 2
