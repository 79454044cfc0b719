WITH numbers (column_name, record_id, stored, expected) AS (
    SELECT
        'is_npl',
        loan_id,
        is_npl::DECIMAL(28, 4),
        (loan_status IN ('90+ DPD', 'Default', 'Written Off'))::DOUBLE
    FROM first_loans
    UNION ALL
    SELECT
        'utilization_rate', card_id, utilization_rate,
        round(10000 * current_balance / nullif(credit_limit, 0)) / 10000
    FROM first_cards
    UNION ALL
    SELECT
        'deposit_attainment', perf_id::VARCHAR, deposit_attainment,
        round(10000 * actual_deposits / nullif(deposit_target, 0)) / 10000
    FROM branch_performance
    UNION ALL
    SELECT
        'revenue_per_employee', perf_id::VARCHAR, revenue_per_employee,
        round(3200 * actual_deposits / nullif(1000 * num_employees, 0)) / 100
    FROM branch_performance
),
regions (expected_text, states) AS (
    VALUES
        ('South', ['TX', 'TN']),
        ('West', ['CA', 'AZ']),
        ('Southeast', ['FL', 'GA', 'NC']),
        ('Northeast', ['NY', 'VA', 'PA']),
        ('Midwest', ['OH', 'IL'])
)
SELECT column_name, record_id, expected::DECIMAL(28, 4) AS expected_number
FROM numbers
WHERE stored <> expected_number
UNION ALL BY NAME
SELECT 'region' AS column_name, customer_id AS record_id, expected_text
FROM first_customers JOIN regions ON list_contains(states, state)
WHERE region <> expected_text
