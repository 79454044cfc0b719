SELECT *, (rank() OVER (ORDER BY precision_pct DESC))::INT AS precision_rank
FROM (
    SELECT
        detection_method,
        count(*) AS cases,
        count(*) FILTER (investigation_status = 'Confirmed Fraud') AS confirmed,
        sum(loss_amount) AS loss,
        100 * confirmed / cases AS precision_pct,
        100 * (cases - confirmed) / cases AS non_confirmed_pct,
        100 * count(*) FILTER (investigation_status = 'False Positive') / cases
            AS false_positive_pct,
        100 * (cases - confirmed) <= 22 * cases AS within_target
    FROM risk_fraud_flags
    GROUP BY detection_method
)
