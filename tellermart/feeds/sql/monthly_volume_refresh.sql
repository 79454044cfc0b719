SELECT
    strftime(transaction_date, '%Y-%m') AS txn_month,
    count(*) AS txn_count,
    sum(amount) AS txn_volume,
    count(*) FILTER (created_at::DATE > date_trunc('month', transaction_date) + INTERVAL 1 MONTH)
        AS late_count
FROM first_transactions
WHERE status = 'Completed'
GROUP BY 1
