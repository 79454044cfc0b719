SELECT
    strftime(month, '%Y-%m') AS year_month,
    count(flag_id) AS flag_count,
    sum(loss_amount) AS fraud_loss,
    sum(fraud_loss) OVER (PARTITION BY year(month) ORDER BY month) AS ytd_fraud_loss
FROM generate_series(DATE '2023-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) calendar (month)
LEFT JOIN (risk_fraud_flags JOIN first_transactions USING (transaction_id))
    ON date_trunc('month', transaction_date) = month
GROUP BY month
