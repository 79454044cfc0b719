WITH outcomes AS (
    SELECT
        *,
        strftime(flag_date, '%Y-%m') AS period_month,
        10000 * (investigation_status = 'False Positive')::INT AS false_points,
        10000 * (investigation_status = 'Confirmed Fraud')::INT AS true_points,
        avg(false_points) OVER siblings AS group_false_points,
        avg(true_points) OVER siblings AS group_true_points
    FROM risk_fraud_flags
    WHERE flag_date BETWEEN '2025-01-01' AND '2026-03-31'
    WINDOW siblings AS (PARTITION BY period_month, flag_category, detection_method)
)
SELECT
    period_month,
    flag_category,
    detection_method,
    investigation_status,
    count(*) AS flag_count,
    sum(flagged_amount) AS total_flagged_amount,
    sum(loss_amount) AS total_confirmed_loss,
    total_confirmed_loss / flag_count AS avg_loss_per_case,
    (round(avg(false_points)) / 100)::DECIMAL(18, 2) AS false_positive_rate_pct,
    (round(avg(true_points)) / 100)::DECIMAL(18, 2) AS detection_precision_pct,
    (round(max(group_false_points)) / 100)::DECIMAL(18, 2) AS group_false_positive_pct,
    (round(max(group_true_points)) / 100)::DECIMAL(18, 2) AS group_precision_pct
FROM outcomes
GROUP BY 1, 2, 3, 4
