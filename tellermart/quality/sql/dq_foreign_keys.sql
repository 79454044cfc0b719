WITH links (table_name, column_name, parent_table, used) AS (
    SELECT 'bank_transactions', 'customer_id', 'bank_customers', list(customer_id)
        FROM bank_transactions
    UNION ALL SELECT 'loans', 'customer_id', 'bank_customers', list(customer_id) FROM loans
    UNION ALL SELECT 'credit_cards', 'customer_id', 'bank_customers', list(customer_id)
        FROM credit_cards
    UNION ALL SELECT 'risk_fraud_flags', 'customer_id', 'bank_customers', list(customer_id)
        FROM risk_fraud_flags
    UNION ALL SELECT 'bank_transactions', 'branch_id', 'branches', list(branch_id)
        FROM bank_transactions
    UNION ALL SELECT 'branch_performance', 'branch_id', 'branches', list(branch_id)
        FROM branch_performance
    UNION ALL SELECT 'loans', 'branch_originated', 'branches', list(branch_originated) FROM loans
    UNION ALL SELECT 'risk_fraud_flags', 'transaction_id', 'bank_transactions', list(transaction_id)
        FROM risk_fraud_flags
),
parents (parent_table, id) AS (
    SELECT 'bank_customers', customer_id FROM bank_customers
    UNION SELECT 'branches', branch_id FROM branches
    UNION SELECT 'bank_transactions', transaction_id FROM bank_transactions
),
orphans AS (
    FROM (SELECT * EXCLUDE (used), unnest(used) AS id FROM links)
    ANTI JOIN parents USING (parent_table, id)
),
sizes AS (
    SELECT
        * EXCLUDE (used),
        coalesce(len(used), 0) AS total_rows,
        coalesce(len(used) - list_count(used), 0) AS null_rows
    FROM links
)
SELECT sizes.*, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
FROM sizes NATURAL LEFT JOIN orphans
GROUP BY ALL
