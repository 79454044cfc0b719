FROM review_records
WHERE customer_id IN (SELECT customer_id FROM first_customers WHERE is_active = 1 AND risk_tier > 3)
