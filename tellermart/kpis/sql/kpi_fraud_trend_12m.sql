SELECT
    strftime(flag_date, '%Y-%m') AS flag_month,
    flag_category,
    detection_method,
    count(*) AS total_flags,
    count(*) FILTER (investigation_status = 'Confirmed Fraud') AS confirmed_fraud_count,
    sum(flagged_amount) AS total_flagged_amount,
    sum(loss_amount) AS total_confirmed_loss,
    total_confirmed_loss / total_flags AS avg_loss_per_case,
    (round(10000 * confirmed_fraud_count / total_flags) / 100)::DECIMAL(18, 2)
        AS fraud_confirmation_rate_pct
FROM risk_fraud_flags
WHERE flag_date >= '2025-03-31'
GROUP BY 1, 2, 3
