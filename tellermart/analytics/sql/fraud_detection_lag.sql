SELECT
    detection_method,
    count(*) AS flag_count,
    count(*) FILTER (days < 0) AS misdated_flags,
    avg(days) FILTER (days >= 0) AS avg_lag_days,
    median(days) FILTER (days >= 0) AS median_lag_days,
    max(days) FILTER (days >= 0) AS max_lag_days,
    avg(if(days <= 5, 100, 0)) FILTER (days >= 0) AS within_target_pct
FROM (
    SELECT detection_method, (flag_date - transaction_date)::INT AS days
    FROM risk_fraud_flags JOIN first_transactions USING (transaction_id)
)
GROUP BY detection_method
