WITH customers_now AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (
        SELECT *, 1 AS source
        FROM customer_updates
        WHERE created_at < '2026-04-24 06:00:00'
            AND risk_tier BETWEEN 1 AND 5
            AND (credit_score BETWEEN 300 AND 850 AND age BETWEEN 18 AND 100) IS NOT FALSE
        UNION ALL
        SELECT *, 2 FROM first_customers
    )
    ORDER BY source, updated_at DESC, created_at DESC
),
loans_now AS (
    SELECT DISTINCT ON (loan_id) *, abs(outstanding_balance) AS balance
    FROM (
        SELECT *, 1 AS source FROM loan_updates WHERE created_at < '2026-04-24 06:00:00'
        UNION ALL
        SELECT *, 2 FROM first_loans
    )
    ORDER BY source, updated_at DESC, created_at DESC
),
transactions_now AS (
    SELECT txn.* FROM merged_lines
    WHERE outcome = 'inserted' AND received_at < '2026-04-24 06:00:00'
    UNION ALL BY NAME
    FROM first_transactions
)
SELECT
    DATE '2026-04-23' AS as_of,
    (SELECT count(*) FROM customers_now) AS customer_count,
    (SELECT count(*) FROM customers_now WHERE is_active = 1) AS active_customers,
    (SELECT count(*) FROM transactions_now) AS transaction_count,
    (
        SELECT coalesce(sum(amount), 0) FROM transactions_now
        WHERE status = 'Completed' AND transaction_type IN ('Deposit', 'Direct Deposit')
    ) AS total_deposits,
    (SELECT count(*) FROM loans_now WHERE loan_status <> 'Paid Off') AS active_loans,
    (SELECT coalesce(sum(balance), 0) FROM loans_now WHERE loan_status <> 'Paid Off')
        AS loan_balance,
    (SELECT coalesce(sum(balance), 0) FROM loans_now WHERE is_npl = 1) AS npl_balance
