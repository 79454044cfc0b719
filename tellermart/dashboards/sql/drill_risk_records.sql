WITH holders AS (
    SELECT customer_id, customer_segment, risk_tier, state
    FROM first_customers
    WHERE region = 'Southeast' AND risk_tier BETWEEN 3 AND 5
)
SELECT
    'delinquency_by_type' AS tile,
    loan_type AS label,
    loan_id AS record_id,
    outstanding_balance AS amount,
    loan_status AS status,
    holders.*
FROM corrected_loans JOIN holders USING (customer_id)
WHERE loan_status <> 'Paid Off' AND days_past_due >= 30
UNION ALL
SELECT 'state_npl', state, loan_id, outstanding_balance, loan_status, holders.*
FROM corrected_loans JOIN holders USING (customer_id)
WHERE is_npl = 1
UNION ALL
SELECT 'loss_by_category', flag_category, flag_id, loss_amount, investigation_status, holders.*
FROM risk_fraud_flags JOIN holders USING (customer_id)
WHERE transaction_id IN (
    SELECT transaction_id FROM first_transactions
    WHERE transaction_date BETWEEN '2025-01-01' AND '2026-03-31'
)
UNION ALL
SELECT 'high_util_by_segment', customer_segment, card_id, current_balance, payment_status, holders.*
FROM first_cards JOIN holders USING (customer_id)
WHERE is_active = 1 AND utilization_rate > 0.80
