WITH active AS (FROM first_loans WHERE loan_status <> 'Paid Off')
SELECT
    if(grouping(active.loan_type) = 1, 'total', 'type') AS breakdown,
    coalesce(active.loan_type, 'All') AS loan_type,
    count(*) AS loan_count,
    coalesce(sum(outstanding_balance), 0) AS total_outstanding,
    100 * total_outstanding / (SELECT nullif(sum(outstanding_balance), 0) FROM active) AS share_pct,
    count(*) FILTER (is_npl = 1) AS npl_count,
    100 * npl_count / nullif(loan_count, 0) AS npl_count_pct
FROM active
GROUP BY ROLLUP (active.loan_type)
