SELECT
    *,
    if(breakdown = 'total', NULL, rank() OVER (PARTITION BY breakdown ORDER BY total_flags DESC))
        ::INT AS volume_rank
FROM (
    SELECT
        if(grouping(flags.flag_category) = 1, 'total', 'category') AS breakdown,
        coalesce(flags.flag_category, 'All') AS flag_category,
        count(*) AS total_flags,
        count(*) FILTER (investigation_status = 'Confirmed Fraud') AS confirmed_cases,
        coalesce(sum(loss_amount), 0) AS total_fraud_loss,
        confirmed_cases / greatest(total_flags, 1) AS detection_precision,
        printf('%.1f%%', round(1000 * confirmed_cases / greatest(total_flags, 1)) / 10)
            AS detection_precision_text,
        count(*) FILTER (investigation_status = 'False Positive') / greatest(total_flags, 1)
            AS false_positive_rate
    FROM risk_fraud_flags flags
    GROUP BY ROLLUP (flags.flag_category)
)
