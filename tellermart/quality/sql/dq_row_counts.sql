SELECT *, row_count - distinct_ids AS repeated_rows
FROM (
    SELECT 'bank_customers', count(*), count(DISTINCT customer_id) FROM bank_customers
    UNION ALL SELECT 'branches', count(*), count(DISTINCT branch_id) FROM branches
    UNION ALL SELECT 'bank_transactions', count(*), count(DISTINCT transaction_id)
        FROM bank_transactions
    UNION ALL SELECT 'loans', count(*), count(DISTINCT loan_id) FROM loans
    UNION ALL SELECT 'credit_cards', count(*), count(DISTINCT card_id) FROM credit_cards
    UNION ALL SELECT 'branch_performance', count(*), count(DISTINCT perf_id) FROM branch_performance
    UNION ALL SELECT 'risk_fraud_flags', count(*), count(DISTINCT flag_id) FROM risk_fraud_flags
) counts (table_name, row_count, distinct_ids)
