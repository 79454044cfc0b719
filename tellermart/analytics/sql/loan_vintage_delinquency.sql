WITH active AS (
    SELECT *, days_past_due >= 30 AS late FROM corrected_loans WHERE loan_status <> 'Paid Off'
)
SELECT
    loan_type,
    year(origination_date) || 'Q' || quarter(origination_date) AS vintage,
    count(*) AS active_loans,
    count(*) FILTER (late) AS delinquent_loans,
    coalesce(sum(outstanding_balance) FILTER (late), 0) AS delinquent_balance,
    100 * delinquent_loans / active_loans AS delinquency_rate_pct,
    delinquency_rate_pct - max(usual_pct) AS excess_pct_points
FROM active
NATURAL JOIN (SELECT loan_type, 100 * avg(late::INT) AS usual_pct FROM active GROUP BY loan_type)
GROUP BY 1, 2
