WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH
    )) AS month
    FROM completed_deposits
),
book AS (
    SELECT *, outstanding_balance * coalesce(interest_rate, 0) AS interest
    FROM corrected_loans
    WHERE loan_status <> 'Paid Off'
),
figures AS (
    SELECT
        strftime(month, '%Y-%m') AS report_month,
        (
            SELECT coalesce(sum(amount), 0) FROM completed_deposits
            WHERE date_trunc('month', transaction_date) = month
        ) AS total_deposits,
        coalesce(sum(outstanding_balance), 0) AS loan_balance,
        coalesce(sum(interest), 0) AS interest_income
    FROM months LEFT JOIN book ON origination_date <= last_day(month)
    GROUP BY month
)
SELECT
    *,
    coalesce(interest_income / nullif(loan_balance + total_deposits, 0), 0) AS est_nim,
    est_nim >= 0.032 AS on_target,
    lag(est_nim) OVER (ORDER BY report_month) AS prior_month_nim,
    coalesce(
        (SELECT sum(interest) FROM book)
            / nullif((SELECT sum(outstanding_balance) FROM book) + total_deposits, 0),
        0
    ) AS whole_book_nim
FROM figures
