SELECT table_name, key_value, count(*) AS duplicate_count, count(DISTINCT content) AS version_count
FROM (
    SELECT 'bank_customers', customer_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (created_at, updated_at) FROM bank_customers) r
    UNION ALL
    SELECT 'branches', branch_id, r::VARCHAR FROM (SELECT * EXCLUDE (created_at) FROM branches) r
    UNION ALL
    SELECT 'bank_transactions', transaction_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (created_at) FROM bank_transactions) r
    UNION ALL
    SELECT 'loans', loan_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (created_at, updated_at) FROM loans) r
    UNION ALL
    SELECT 'credit_cards', card_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (created_at) FROM credit_cards) r
    UNION ALL
    SELECT 'branch_performance', branch_id || '/' || report_month, r::VARCHAR
    FROM (SELECT * EXCLUDE (perf_id) FROM branch_performance) r
    UNION ALL
    SELECT 'risk_fraud_flags', flag_id, r::VARCHAR
    FROM (SELECT * EXCLUDE (created_at) FROM risk_fraud_flags) r
) stored (table_name, key_value, content)
GROUP BY ALL
HAVING duplicate_count > 1
