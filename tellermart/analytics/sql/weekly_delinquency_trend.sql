WITH sundays AS (
    SELECT DATE '2026-04-05' + 7 * week::INT AS week_end FROM range(-1, 13) weeks (week)
),
states AS (
    SELECT DISTINCT ON (week_end, loan_id)
        *, loan_status <> 'Paid Off' AND days_past_due >= 30 AS delinquent
    FROM (SELECT *, 1 AS source FROM loan_updates UNION ALL SELECT *, 2 FROM first_loans)
    JOIN sundays ON source = 2 OR updated_at::DATE <= week_end
    ORDER BY source, updated_at DESC, created_at DESC
)
SELECT
    now.week_end,
    now.loan_type,
    region,
    count(*) AS active_loans,
    count(*) FILTER (now.delinquent) AS delinquent_loans,
    count(*) FILTER (now.delinquent AND earlier.delinquent IS NOT TRUE) AS newly_delinquent,
    100 * delinquent_loans / active_loans AS delinquency_rate_pct
FROM states now
JOIN first_customers USING (customer_id)
LEFT JOIN states earlier ON earlier.loan_id = now.loan_id AND earlier.week_end = now.week_end - 7
WHERE now.week_end >= '2026-04-05' AND now.loan_status <> 'Paid Off'
GROUP BY 1, 2, 3
