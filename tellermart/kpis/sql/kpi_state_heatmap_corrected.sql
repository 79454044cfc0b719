WITH records AS (
    SELECT customer_id, risk_tier, credit_score FROM filled_customers
    UNION ALL BY NAME
    SELECT customer_id, outstanding_balance, is_npl FROM corrected_loans
    UNION ALL BY NAME
    SELECT first_transactions.customer_id, loss_amount
    FROM first_transactions JOIN risk_fraud_flags USING (transaction_id)
),
active AS (
    SELECT customer_id, state, region FROM first_customers WHERE is_active = 1
)
SELECT
    state,
    region,
    count(risk_tier) AS total_customers,
    count(outstanding_balance) AS total_loans,
    coalesce(sum(outstanding_balance) FILTER (is_npl = 1), 0) AS npl_balance,
    sum(outstanding_balance) AS total_loan_balance,
    (round(10000 * npl_balance / nullif(total_loan_balance, 0)) / 100)::DECIMAL(18, 2)
        AS npl_ratio_pct,
    count(loss_amount) AS fraud_flags,
    sum(loss_amount) AS total_fraud_loss,
    avg(risk_tier) AS avg_risk_tier,
    avg(credit_score) AS avg_credit_score
FROM records NATURAL JOIN active
GROUP BY state, region
