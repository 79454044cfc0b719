WITH deposits AS (
    SELECT region, year(transaction_date) || 'Q' || quarter(transaction_date) AS quarter, amount
    FROM first_customers LEFT JOIN completed_deposits USING (customer_id)
),
periods AS (
    SELECT region, 'All' AS report_period, coalesce(sum(amount), 0) AS total_deposits
    FROM deposits
    GROUP BY region
    UNION ALL
    SELECT region, quarter, sum(amount) FROM deposits WHERE quarter IS NOT NULL GROUP BY ALL
),
lending AS (
    SELECT
        region,
        coalesce(sum(outstanding_balance), 0) AS loan_balance,
        coalesce(sum(outstanding_balance::DECIMAL(30, 2) * interest_rate), 0) AS interest_income
    FROM first_customers
    LEFT JOIN (FROM corrected_loans WHERE loan_status <> 'Paid Off') USING (customer_id)
    GROUP BY region
)
SELECT
    *,
    coalesce(loan_balance / nullif(total_deposits, 0), 0) AS loan_to_deposit,
    coalesce(interest_income / nullif(loan_balance + total_deposits, 0), 0) AS est_nim
FROM periods JOIN lending USING (region)
