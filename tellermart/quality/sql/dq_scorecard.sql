WITH sheets (table_name, metrics) AS (
    SELECT 'bank_customers', MAP {
        'total_rows': count(*),
        'duplicates_removed': (SELECT count(*) FROM bank_customers) - count(*),
        'null_credit_score': count(*) - count(credit_score),
        'null_income': count(*) - count(annual_income),
        'unknown_occupation': count(*) FILTER (occupation IS NULL OR occupation = 'Unknown')
    } FROM filled_customers
    UNION ALL
    SELECT 'bank_transactions', MAP {
        'total_rows': count(*),
        'duplicates_removed': (SELECT count(*) FROM bank_transactions) - count(*),
        'unknown_channel': count(*) FILTER (channel IS NULL OR channel = 'Unknown Channel'),
        'outlier_amount': count(*) FILTER (amount > 500000),
        'fraud_flagged': count(*) FILTER (is_fraud_flag = 1),
        'orphan_customer':
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
    } FROM first_transactions
    UNION ALL
    SELECT 'loans', MAP {
        'total_rows': count(*),
        'duplicates_removed': (SELECT count(*) FROM loans) - count(*),
        'null_interest_rate': count(*) - count(interest_rate),
        'npl_loans': count(*) FILTER (is_npl = 1),
        'default_loans': count(*) FILTER (loan_status = 'Default')
    } FROM corrected_loans
    UNION ALL
    SELECT 'credit_cards', MAP {
        'total_rows': count(*),
        'duplicates_removed': (SELECT count(*) FROM credit_cards) - count(*)
    } FROM first_cards
)
SELECT table_name, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS row_count
FROM sheets
