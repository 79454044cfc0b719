WITH entries AS (
    SELECT first_transactions.customer_id, flag_id, loss_amount
    FROM first_transactions LEFT JOIN risk_fraud_flags USING (transaction_id)
),
pairs AS (
    FROM filled_customers
    LEFT JOIN corrected_loans USING (customer_id)
    LEFT JOIN entries USING (customer_id)
    WHERE is_active = 1
)
SELECT
    state,
    region,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT loan_id) AS total_loans,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1), 0) AS npl_balance,
    sum(outstanding_balance) AS total_loan_balance,
    (round(10000 * npl_balance / nullif(total_loan_balance, 0)) / 100)::DECIMAL(18, 2)
        AS npl_ratio_pct,
    count(DISTINCT flag_id) AS fraud_flags,
    sum(loss_amount) AS total_fraud_loss,
    avg(risk_tier) AS avg_risk_tier,
    avg(credit_score) AS avg_credit_score
FROM pairs
GROUP BY state, region
