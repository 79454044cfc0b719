WITH profiles AS (
    SELECT 'bank_customers' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM bank_customers
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'branches', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM branches
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'bank_transactions', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM bank_transactions
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'loans', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM loans
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'credit_cards', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM credit_cards
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'branch_performance', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM branch_performance
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL SELECT 'risk_fraud_flags', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count_if(trim(COLUMNS(*)::TEXT, ' ') = '')] AS '\0'
        FROM risk_fraud_flags
    ) UNPIVOT (counts FOR column_name IN (*))
)
SELECT
    table_name,
    column_name,
    counts[1]::BIGINT AS total_rows,
    (counts[1] - counts[2])::BIGINT AS null_count,
    coalesce(counts[3], 0)::BIGINT AS blank_count,
    column_name NOT IN (
        'first_name', 'last_name', 'age', 'occupation', 'annual_income', 'credit_score',
        'updated_at', 'channel', 'interest_rate', 'term_months', 'branch_originated',
        'utilization_rate', 'revenue_per_employee', 'csat_score', 'sla_adherence_rate'
    ) AND (table_name, column_name) <> ('bank_transactions', 'branch_id') AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM profiles
