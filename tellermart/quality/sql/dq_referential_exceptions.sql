SELECT 'loan_missing_customer' AS rule, loan_id AS record_id, customer_id AS referenced_id
FROM first_loans ANTI JOIN bank_customers USING (customer_id)
UNION ALL
SELECT 'loan_inactive_customer', loan_id, customer_id
FROM first_loans JOIN first_customers USING (customer_id)
WHERE is_active = 0
UNION ALL
SELECT 'transaction_missing_customer', transaction_id, customer_id
FROM first_transactions ANTI JOIN bank_customers USING (customer_id)
UNION ALL
SELECT 'flag_missing_transaction', flag_id, transaction_id
FROM risk_fraud_flags ANTI JOIN bank_transactions USING (transaction_id)
