WITH winners AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customer_updates
    WHERE (
        risk_tier BETWEEN 1 AND 5 AND credit_score BETWEEN 300 AND 850 AND age BETWEEN 18 AND 100
    ) IS NOT FALSE
    ORDER BY updated_at DESC, created_at DESC
)
SELECT
    *,
    if(customer_id IN (SELECT customer_id FROM bank_customers), 'updated', 'inserted')
        AS merge_action
FROM winners
UNION ALL
SELECT *, 'kept' FROM first_customers ANTI JOIN winners USING (customer_id)
