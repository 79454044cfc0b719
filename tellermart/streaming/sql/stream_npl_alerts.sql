WITH states AS (
    SELECT DISTINCT ON (alert_date, loan_id) *, abs(outstanding_balance) AS balance
    FROM (SELECT *, 1 AS source FROM loan_updates UNION ALL SELECT *, 2 FROM first_loans)
    JOIN (SELECT DISTINCT updated_at::DATE AS alert_date FROM loan_updates)
        ON source = 2 OR updated_at::DATE <= alert_date
    ORDER BY source, updated_at DESC, created_at DESC
)
SELECT
    alert_date,
    loan_type,
    sum(balance) FILTER (loan_status <> 'Paid Off') AS loan_balance,
    sum(balance) FILTER (is_npl = 1) AS npl_balance,
    npl_balance / nullif(loan_balance, 0) AS npl_ratio
FROM states
GROUP BY alert_date, loan_type
HAVING loan_balance > 0 AND npl_balance > 0.018 * loan_balance
