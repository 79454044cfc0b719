SELECT
    strftime(flag_date, '%Y-%m') AS flag_month,
    flag_category,
    count(*) AS flag_count,
    sum(flagged_amount) AS total_flagged,
    sum(loss_amount) AS confirmed_loss,
    count(*) FILTER (investigation_status = 'Confirmed Fraud') AS confirmed_count,
    count(*) FILTER (investigation_status = 'False Positive') AS fp_count,
    100 * confirmed_count / flag_count AS precision_pct
FROM risk_fraud_flags
GROUP BY 1, 2
