SELECT
    *,
    100 * txn_count / sum(txn_count) OVER () AS txn_share_pct,
    100 * txn_volume / nullif(sum(txn_volume) OVER (), 0) AS volume_share_pct,
    100 * confirmed_loss / nullif(sum(confirmed_loss) OVER (), 0) AS loss_share_pct
FROM (
    SELECT
        transaction_type,
        count(amount) AS txn_count,
        sum(amount) AS txn_volume,
        count(loss_amount) AS confirmed_cases,
        coalesce(sum(loss_amount), 0) AS confirmed_loss
    FROM (
        SELECT transaction_type, amount FROM first_transactions
        UNION ALL BY NAME
        SELECT transaction_type, loss_amount
        FROM first_transactions JOIN risk_fraud_flags USING (transaction_id)
        WHERE investigation_status = 'Confirmed Fraud'
    )
    GROUP BY transaction_type
)
