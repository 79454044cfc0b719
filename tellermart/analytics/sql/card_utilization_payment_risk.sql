WITH cards AS (
    SELECT
        customer_id,
        utilization_rate > 0.80 AS high,
        payment_status IN ('30 DPD', '60 DPD', '90+ DPD', 'Charge-Off') AS behind
    FROM first_cards
    WHERE is_active = 1 AND utilization_rate IS NOT NULL
)
SELECT
    customer_segment,
    count(*) FILTER (high) AS high_cards,
    count(*) FILTER (high AND behind) AS high_behind,
    count(*) FILTER (NOT high) AS other_cards,
    count(*) FILTER (NOT high AND behind) AS other_behind,
    high_behind * other_cards / nullif(high_cards * other_behind, 0) AS risk_multiple
FROM cards JOIN first_customers USING (customer_id)
GROUP BY customer_segment
