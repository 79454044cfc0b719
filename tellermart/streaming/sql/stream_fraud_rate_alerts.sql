SELECT
    transaction_date,
    count(*) FILTER (is_fraud_flag = 1) AS flagged_txns,
    count(*) FILTER (status = 'Completed') AS completed_txns,
    flagged_txns / nullif(completed_txns, 0) AS fraud_rate
FROM first_transactions
GROUP BY transaction_date
HAVING completed_txns > 0 AND 10000 * flagged_txns > 8 * completed_txns
