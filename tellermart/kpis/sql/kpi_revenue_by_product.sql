SELECT
    *,
    100 * total_outstanding / nullif(sum(total_outstanding) OVER (), 0) AS portfolio_share_pct
FROM (
    SELECT
        loan_type AS product_line,
        count(*) AS loan_count,
        sum(loan_amount) AS total_originated,
        sum(outstanding_balance) AS total_outstanding,
        avg(interest_rate) AS avg_interest_rate,
        sum(outstanding_balance::DECIMAL(30, 2) * interest_rate) AS est_annual_interest_income
    FROM corrected_loans
    WHERE interest_rate IS NOT NULL AND loan_status NOT IN ('Paid Off', 'Written Off')
    GROUP BY ALL
)
