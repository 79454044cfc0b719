SELECT
    strftime(transaction_date, '%Y-%m') AS report_month,
    count(*) FILTER (digital) AS digital_txn_count,
    count(*) FILTER (channel IN ('Branch', 'ATM')) AS branch_txn_count,
    count(*) AS total_txn_count,
    (round(10000 * digital_txn_count / total_txn_count) / 100)::DECIMAL(18, 2)
        AS digital_adoption_pct,
    coalesce(sum(amount) FILTER (digital), 0) AS digital_txn_volume,
    sum(amount) AS total_txn_volume
FROM (SELECT *, channel IN ('Mobile App', 'Online Banking') AS digital FROM first_transactions)
WHERE status = 'Completed' AND transaction_date >= '2025-03-31'
GROUP BY 1
