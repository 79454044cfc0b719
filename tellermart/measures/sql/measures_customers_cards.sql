WITH records AS (
    SELECT customer_id, is_active, risk_tier, credit_score, num_products FROM filled_customers
    UNION ALL BY NAME
    SELECT customer_id, card_id, utilization_rate, credit_limit, current_balance
    FROM first_cards
    WHERE is_active = 1
)
SELECT
    customer_segment,
    count(*) FILTER (is_active = 1) AS active_customers,
    count(*) FILTER (is_active = 1 AND risk_tier >= 4) AS high_risk_customers,
    high_risk_customers / greatest(active_customers, 1) AS high_risk_share,
    avg(credit_score) AS avg_credit_score,
    avg(num_products) AS avg_products,
    count(card_id) AS active_cards,
    count(*) FILTER (utilization_rate > 0.80) AS high_util_cards,
    high_util_cards / greatest(active_cards, 1) AS high_util_rate,
    avg(credit_limit) AS avg_credit_limit,
    avg(current_balance) AS avg_card_balance
FROM records NATURAL JOIN (SELECT customer_id, customer_segment FROM first_customers)
GROUP BY customer_segment
