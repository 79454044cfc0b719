-- Every record as it was first loaded.
first_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM bank_customers ORDER BY created_at
),
first_transactions AS (
    SELECT DISTINCT ON (transaction_id) * FROM bank_transactions ORDER BY created_at
),
first_loans AS (
    SELECT DISTINCT ON (loan_id) * FROM loans ORDER BY created_at
),
first_cards AS (
    SELECT DISTINCT ON (card_id) * FROM credit_cards ORDER BY created_at
),

-- Customers with gaps filled as the cleaned mart has them.
filled_customers AS (
    SELECT * REPLACE (
        coalesce(credit_score, trunc(median(credit_score) OVER segment)::INT) AS credit_score,
        coalesce(
            annual_income,
            (round(100 * sum(annual_income) OVER segment / count(annual_income) OVER segment) / 100)
                ::DECIMAL(14, 2)
        ) AS annual_income
    )
    FROM first_customers
    WINDOW segment AS (PARTITION BY customer_segment)
),

-- Customers with gaps filled without rounding, for statistics.
unrounded_customers AS (
    SELECT * REPLACE (
        coalesce(credit_score::DOUBLE, median(credit_score) OVER segment) AS credit_score,
        coalesce(annual_income::DOUBLE, avg(annual_income) OVER segment) AS annual_income
    )
    FROM first_customers
    WINDOW segment AS (PARTITION BY customer_segment)
),

-- Loans with rates filled and balances made positive.
corrected_loans AS (
    SELECT * REPLACE (
        abs(outstanding_balance) AS outstanding_balance,
        coalesce(
            interest_rate,
            (round(10000 * sum(interest_rate) OVER kind / count(interest_rate) OVER kind) / 10000)
                ::DECIMAL(6, 4)
        ) AS interest_rate
    )
    FROM first_loans
    WINDOW kind AS (PARTITION BY loan_type)
),

completed_deposits AS (
    SELECT * FROM first_transactions
    WHERE status = 'Completed' AND transaction_type IN ('Deposit', 'Direct Deposit')
)
