SELECT
    flag_category,
    sum(loss_amount) AS total_loss,
    count(*) AS case_count,
    total_loss / case_count AS avg_loss
FROM risk_fraud_flags
WHERE investigation_status = 'Confirmed Fraud'
GROUP BY flag_category
