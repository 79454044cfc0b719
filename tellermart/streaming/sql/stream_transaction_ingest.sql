SELECT
    transaction_date,
    coalesce(channel, 'Unknown Channel') AS channel,
    count(*) AS txn_count,
    count(*) FILTER (status = 'Completed') AS completed_count,
    coalesce(sum(amount) FILTER (status = 'Completed'), 0) AS completed_volume,
    count(*) FILTER (amount > 500000) AS outlier_count
FROM first_transactions
GROUP BY 1, 2
