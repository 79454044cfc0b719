WITH declared (table_name, limits, stored) AS (
    SELECT 'bank_customers', MAP {
        'customer_id': 15, 'first_name': 50, 'last_name': 50, 'state': 2, 'region': 20,
        'occupation': 50, 'customer_segment': 25
    }, list(r::MAP(TEXT, TEXT)) FROM bank_customers r
    UNION ALL
    SELECT 'branches', MAP {
        'branch_id': 12, 'branch_name': 100, 'city': 50, 'state': 2, 'region': 20, 'branch_type': 20
    }, list(r::MAP(TEXT, TEXT)) FROM branches r
    UNION ALL
    SELECT 'bank_transactions', MAP {
        'transaction_id': 18, 'customer_id': 15, 'branch_id': 12, 'transaction_type': 25,
        'channel': 20, 'status': 15, 'currency': 3
    }, list(r::MAP(TEXT, TEXT)) FROM bank_transactions r
    UNION ALL
    SELECT 'loans', MAP {
        'loan_id': 15, 'customer_id': 15, 'loan_type': 25, 'loan_status': 20,
        'branch_originated': 12
    }, list(r::MAP(TEXT, TEXT)) FROM loans r
    UNION ALL
    SELECT 'credit_cards', MAP {
        'card_id': 15, 'customer_id': 15, 'card_type': 15, 'payment_status': 15
    }, list(r::MAP(TEXT, TEXT)) FROM credit_cards r
    UNION ALL
    SELECT 'branch_performance', MAP {
        'branch_id': 12, 'report_month': 7, 'state': 2, 'region': 20
    }, list(r::MAP(TEXT, TEXT)) FROM branch_performance r
    UNION ALL
    SELECT 'risk_fraud_flags', MAP {
        'flag_id': 15, 'transaction_id': 18, 'customer_id': 15, 'flag_category': 35,
        'investigation_status': 20, 'detection_method': 20
    }, list(r::MAP(TEXT, TEXT)) FROM risk_fraud_flags r
),
measured AS (
    SELECT table_name, unnest([
        {
            column_name: name,
            max_length: limits[name],
            lengths: [length(r[name]) FOR r IN coalesce(stored, [])]
        }
        FOR name IN map_keys(limits)
    ], max_depth := 2)
    FROM declared
)
SELECT
    table_name,
    column_name,
    len(lengths) AS total_rows,
    max_length,
    list_max(lengths)::INT AS longest,
    len([n FOR n IN lengths IF n > max_length]) AS violations
FROM measured
