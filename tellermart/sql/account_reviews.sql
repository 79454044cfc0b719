-- The records that each customer's account review lists.
review_records AS (
    SELECT
        'customer' AS section,
        customer_id,
        customer_id AS record_id,
        account_open_date AS record_date,
        customer_segment AS kind,
        annual_income::DECIMAL(18, 2) AS amount,
        region AS detail
    FROM filled_customers
    UNION ALL
    SELECT
        'loan', customer_id, loan_id, origination_date, loan_type, outstanding_balance, loan_status
    FROM corrected_loans
    UNION ALL
    SELECT 'card', customer_id, card_id, open_date, card_type, current_balance, payment_status
    FROM first_cards
    WHERE is_active = 1
    UNION ALL
    SELECT
        'transaction', customer_id, transaction_id, transaction_date, transaction_type, amount,
        status
    FROM first_transactions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id
    ) <= 10
    UNION ALL
    SELECT 'flag', customer_id, flag_id, flag_date, flag_category, loss_amount, investigation_status
    FROM risk_fraud_flags
)
