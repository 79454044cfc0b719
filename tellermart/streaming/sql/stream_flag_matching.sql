SELECT
    flag_id,
    transaction_id,
    flag_date,
    flag_category,
    txn.customer_id,
    transaction_date,
    transaction_type,
    amount,
    txn.customer_id = flag.customer_id AS same_customer
FROM risk_fraud_flags flag JOIN first_transactions txn USING (transaction_id)
WHERE flag.created_at
    BETWEEN txn.created_at - INTERVAL 720 HOUR AND txn.created_at + INTERVAL 720 HOUR
