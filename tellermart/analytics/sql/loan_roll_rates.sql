WITH staged AS (
    SELECT
        *,
        CASE
            WHEN loan_status IN ('Paid Off', 'Written Off') THEN loan_status
            WHEN days_past_due >= 90 THEN '90+ DPD'
            WHEN days_past_due >= 60 THEN '60-89 DPD'
            WHEN days_past_due >= 30 THEN '30-59 DPD'
            WHEN days_past_due >= 1 THEN '1-29 DPD'
            ELSE if(days_past_due = 0, 'Current', 'Unknown')
        END AS bucket
    FROM (SELECT *, 1 AS source FROM loan_updates UNION ALL SELECT *, 2 FROM first_loans)
),
closing AS (
    SELECT DISTINCT ON (loan_id) loan_id, bucket AS to_bucket
    FROM staged
    ORDER BY source, updated_at DESC, created_at DESC
)
SELECT
    loan_type,
    bucket AS from_bucket,
    to_bucket,
    count(*) AS loan_count,
    sum(abs(outstanding_balance)) AS from_balance,
    100 * loan_count / sum(loan_count) OVER (PARTITION BY loan_type, bucket) AS roll_rate_pct
FROM staged JOIN closing USING (loan_id)
WHERE source = 2 AND bucket NOT IN ('Paid Off', 'Written Off')
GROUP BY 1, 2, 3
