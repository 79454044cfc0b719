SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id))
        ::INT AS recency,
    transaction_id,
    transaction_date,
    transaction_type,
    coalesce(channel, 'Unknown Channel') AS channel,
    amount,
    status,
    is_fraud_flag
FROM first_transactions
QUALIFY recency <= 10
