SELECT
    *,
    avg(txn_volume) OVER (history ROWS 2 PRECEDING) AS rolling_3mo_avg_volume,
    lag(txn_volume) OVER history AS prior_month_volume,
    txn_volume - prior_month_volume AS mom_change
FROM (
    SELECT
        region,
        strftime(transaction_date, '%Y-%m') AS report_month,
        count(*) AS txn_count,
        sum(amount) AS txn_volume,
        count(*) FILTER (is_fraud_flag = 1) AS fraud_flags
    FROM first_transactions JOIN first_customers USING (customer_id)
    WHERE status = 'Completed'
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY region ORDER BY report_month)
