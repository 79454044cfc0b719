SELECT
    transaction_id,
    printf(
        'FC%013d',
        row_number() OVER (ORDER BY transaction_date, transaction_id) + (
            SELECT coalesce(max(flag_id[3:]::BIGINT), 0)
            FROM risk_fraud_flags
            WHERE regexp_full_match(flag_id, 'FC\d{13}')
        )
    ) AS flag_id,
    customer_id,
    transaction_date AS flag_date,
    amount AS flagged_amount,
    'Pending' AS investigation_status,
    0::DECIMAL(18, 2) AS loss_amount
FROM first_transactions ANTI JOIN risk_fraud_flags USING (transaction_id)
WHERE is_fraud_flag = 1
