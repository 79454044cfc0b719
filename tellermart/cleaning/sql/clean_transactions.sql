SELECT
    * REPLACE (coalesce(channel, 'Unknown Channel') AS channel),
    (amount > 500000)::INT AS is_outlier_amount,
    strftime(transaction_date, '%Y-%m') AS txn_month,
    year(transaction_date)::INT AS txn_year,
    year(transaction_date) || 'Q' || quarter(transaction_date) AS txn_quarter
FROM first_transactions
