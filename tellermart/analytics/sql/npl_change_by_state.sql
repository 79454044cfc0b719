WITH moments AS (
    SELECT customer_id, loan_status, is_npl, TRUE AS opening FROM first_loans
    UNION ALL
    (
        SELECT DISTINCT ON (loan_id) customer_id, loan_status, is_npl, FALSE
        FROM (SELECT *, 1 AS source FROM loan_updates UNION ALL SELECT *, 2 FROM first_loans)
        ORDER BY source, updated_at DESC, created_at DESC
    )
)
SELECT
    state,
    count(*) FILTER (opening) AS opening_loans,
    count(*) FILTER (opening AND is_npl = 1) AS opening_npl,
    count(*) FILTER (NOT opening) AS closing_loans,
    count(*) FILTER (NOT opening AND is_npl = 1) AS closing_npl,
    100 * opening_npl / nullif(opening_loans, 0) AS opening_npl_pct,
    100 * closing_npl / nullif(closing_loans, 0) AS closing_npl_pct,
    closing_npl_pct - opening_npl_pct AS change_pct_points
FROM moments JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off'
GROUP BY state
