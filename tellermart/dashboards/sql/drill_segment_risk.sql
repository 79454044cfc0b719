WITH records AS (
    SELECT customer_id, is_active FROM first_customers
    UNION ALL BY NAME
    SELECT
        customer_id, outstanding_balance, is_npl, days_past_due, loan_status <> 'Paid Off' AS owed
    FROM corrected_loans
    UNION ALL BY NAME
    SELECT customer_id, if(utilization_rate > 0.80, 1, 0) AS high
    FROM first_cards
    WHERE is_active = 1
    UNION ALL BY NAME
    SELECT customer_id, loss_amount FROM risk_fraud_flags
)
SELECT
    customer_segment,
    risk_tier,
    count(is_active) AS total_customers,
    count(*) FILTER (is_active = 1) AS active_customers,
    coalesce(sum(outstanding_balance) FILTER (owed), 0) AS loan_balance,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1) / nullif(loan_balance, 0), 0)
        AS npl_ratio,
    ['✅ Within Target', '⚠️ Approaching Limit', '🔴 Exceeds Threshold']
        [1 + (npl_ratio > 0.018)::INT + (npl_ratio > 0.025)::INT] AS npl_status,
    coalesce(avg((days_past_due >= 30)::INT) FILTER (owed), 0) AS delinquency_rate,
    coalesce(avg(high), 0) AS high_util_rate,
    count(loss_amount) AS total_flags,
    coalesce(sum(loss_amount), 0) AS total_fraud_loss
FROM records NATURAL JOIN (SELECT customer_id, customer_segment, risk_tier FROM first_customers)
GROUP BY 1, 2
