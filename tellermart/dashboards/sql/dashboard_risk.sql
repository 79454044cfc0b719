WITH book AS (
    SELECT
        *,
        if(is_npl = 1, outstanding_balance, 0) AS bad,
        if(loan_status = 'Paid Off', NULL, nullif(outstanding_balance, 0)) AS owed,
        if(loan_status = 'Paid Off', NULL, (days_past_due >= 30)::INT) AS late
    FROM corrected_loans
)
SELECT tile, label, coalesce(value, 0) AS value
FROM (
    SELECT 'cards' AS tile, 'npl_ratio' AS label, sum(bad) / sum(owed) AS value FROM book
    UNION ALL
    SELECT 'cards', 'delinquency_rate', avg(late) FROM book
    UNION ALL
    SELECT 'cards', 'flags_30d', count(*)
    FROM risk_fraud_flags
    WHERE flag_date BETWEEN '2026-03-02' AND '2026-03-31'
    UNION ALL
    SELECT 'cards', 'fraud_loss_ytd', sum(loss_amount)
    FROM risk_fraud_flags JOIN first_transactions USING (transaction_id)
    WHERE transaction_date BETWEEN '2026-01-01' AND '2026-03-31'
    UNION ALL
    SELECT 'cards', 'high_risk_share', avg((risk_tier >= 4)::INT)
    FROM first_customers
    WHERE is_active = 1
    UNION ALL
    SELECT 'delinquency_by_type', loan_type, avg(late) FROM book WHERE late IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'loss_by_category', flag_category, sum(loss_amount) FROM risk_fraud_flags GROUP BY 2
    UNION ALL
    SELECT 'fraud_trend', strftime(flag_date, '%Y-%m/') || flag_category, count(*)
    FROM risk_fraud_flags
    GROUP BY 2
    UNION ALL
    SELECT 'state_npl', state, sum(bad) / sum(owed)
    FROM book JOIN first_customers USING (customer_id)
    GROUP BY 2
    UNION ALL
    SELECT 'high_util_by_segment', customer_segment, count(*)
    FROM first_cards JOIN first_customers USING (customer_id)
    WHERE first_cards.is_active = 1 AND utilization_rate > 0.80
    GROUP BY 2
)
