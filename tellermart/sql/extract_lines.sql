-- The fields of each data line; null if its quoting is wrong or it hasn't ten.
split_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){10}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM transaction_extract_lines
    WHERE line_no <> 1
),
judged_lines AS (
    SELECT
        file_name,
        line_no,
        received_at,
        CASE
            WHEN f IS NULL THEN 'malformed'
            WHEN f[1] || f[2] || f[4] || f[5] || f[7] IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(f[4], '\d{4}-\d\d-\d\d')
                OR f[4] LIKE '0000%'
                OR try_cast(f[4] AS DATE) IS NULL
                OR NOT regexp_full_match(f[7], '-?\d{1,16}(\.\d\d?)?')
                OR f[9] NOT IN ('0', '1')
                THEN 'bad_type'
            WHEN try_cast(f[7] AS DECIMAL(18, 2)) <= 0
                OR f[8] NOT IN ('Completed', 'Pending', 'Reversed', 'Failed')
                THEN 'check'
            ELSE 'accepted'
        END AS verdict,
        CASE WHEN verdict = 'accepted' THEN {
            transaction_id: f[1],
            customer_id: f[2],
            branch_id: f[3],
            transaction_date: try_cast(f[4] AS DATE),
            transaction_type: f[5],
            channel: f[6],
            amount: try_cast(f[7] AS DECIMAL(18, 2)),
            status: coalesce(f[8], 'Completed'),
            is_fraud_flag: coalesce(try_cast(f[9] AS INT), 0),
            currency: coalesce(f[10], 'USD')
        } END AS txn
    FROM split_lines
),

-- What a merge does with each data line.
merged_lines AS (
    SELECT
        *,
        CASE
            WHEN obstacle IS NOT NULL THEN obstacle
            WHEN row_number() OVER (
                PARTITION BY obstacle, txn.transaction_id ORDER BY received_at, file_name, line_no
            ) = 1 THEN 'inserted'
            ELSE 'known'
        END AS outcome
    FROM (
        SELECT
            *,
            CASE
                WHEN verdict <> 'accepted' THEN 'rejected'
                WHEN txn.customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN 'orphan'
                WHEN txn.branch_id IS NOT NULL
                    AND txn.branch_id NOT IN (SELECT branch_id FROM branches) THEN 'orphan'
                WHEN txn.transaction_id IN (SELECT transaction_id FROM bank_transactions)
                    THEN 'known'
            END AS obstacle
        FROM judged_lines
    )
)
