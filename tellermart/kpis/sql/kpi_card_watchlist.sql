SELECT
    card_id,
    customer_id,
    customer_segment,
    risk_tier,
    region,
    card_type,
    credit_limit,
    current_balance,
    (100 * utilization_rate)::DECIMAL(18, 2) AS utilization_pct,
    payment_status,
    (DATE '2026-03-31' - open_date)::INT AS account_age_days
FROM first_cards JOIN first_customers USING (customer_id, is_active)
WHERE is_active = 1
    AND utilization_rate BETWEEN 0.7001 AND 0.80
    AND payment_status NOT IN ('Charge-Off', 'Closed')
