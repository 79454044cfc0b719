WITH records AS (
    SELECT customer_id, loan_id, outstanding_balance, is_npl, days_past_due FROM corrected_loans
    UNION ALL BY NAME
    SELECT customer_id, card_id, credit_limit, current_balance FROM first_cards WHERE is_active = 1
    UNION ALL BY NAME
    SELECT customer_id, transaction_date FROM first_transactions
    UNION ALL BY NAME
    SELECT customer_id, loss_amount FROM risk_fraud_flags
)
SELECT
    customer_id,
    customer_segment,
    risk_tier,
    region,
    date_diff('month', account_open_date, DATE '2026-03-31')::INT AS tenure_months,
    count(loan_id) AS loan_count,
    coalesce(sum(outstanding_balance), 0) AS loan_balance,
    count(*) FILTER (is_npl = 1) AS npl_count,
    max(days_past_due) AS max_days_past_due,
    count(card_id) AS active_cards,
    coalesce(sum(credit_limit), 0) AS card_limit,
    coalesce(sum(current_balance), 0) AS card_balance,
    count(transaction_date) AS txn_count,
    max(transaction_date) AS last_txn_date,
    count(loss_amount) AS flag_count,
    coalesce(sum(loss_amount), 0) AS fraud_loss
FROM first_customers LEFT JOIN records USING (customer_id)
GROUP BY ALL
