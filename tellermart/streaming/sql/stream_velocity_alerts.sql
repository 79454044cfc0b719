SELECT DISTINCT
    customer_id,
    transaction_date AS alert_date,
    (transaction_date - account_open_date)::INT AS account_age_days,
    count(*) OVER three_days AS txn_count,
    sum(amount) OVER three_days AS txn_amount
FROM first_transactions JOIN first_customers USING (customer_id)
WHERE account_age_days BETWEEN 0 AND 90
WINDOW three_days AS (
    PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 2 DAY PRECEDING
)
QUALIFY txn_count >= 5
