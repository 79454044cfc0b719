SELECT
    coalesce(region, '(Blank)') AS region,
    coalesce(sum(settled) FILTER (transaction_type IN ('Deposit', 'Direct Deposit')), 0)
        AS total_deposits,
    coalesce(sum(settled) FILTER (transaction_type IN ('Withdrawal', 'ATM Withdrawal')), 0)
        AS total_withdrawals,
    total_deposits - total_withdrawals AS net_cash_flow,
    count(settled) AS completed_txns,
    count(settled) FILTER (channel IN ('Mobile App', 'Online Banking')) AS digital_txns,
    coalesce(digital_txns / nullif(completed_txns, 0), 0) AS digital_adoption_rate,
    printf('%.1f%%', coalesce(round(1000 * digital_txns / nullif(completed_txns, 0)), 0) / 10)
        AS digital_adoption_text,
    coalesce(count(*) FILTER (is_fraud_flag = 1) / nullif(completed_txns, 0), 0) AS fraud_txn_rate
FROM (SELECT *, if(status = 'Completed', amount, NULL) AS settled FROM first_transactions)
LEFT JOIN first_customers USING (customer_id)
GROUP BY 1
