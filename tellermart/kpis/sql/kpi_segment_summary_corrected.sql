WITH records AS (
    SELECT customer_id, annual_income, credit_score, num_products, is_digital_customer
    FROM filled_customers
    UNION ALL BY NAME
    SELECT customer_id, outstanding_balance AS balance
    FROM corrected_loans
    WHERE loan_status NOT IN ('Paid Off', 'Written Off')
    UNION ALL BY NAME
    SELECT customer_id, utilization_rate FROM first_cards WHERE is_active = 1
),
active AS (
    SELECT customer_id, customer_segment, risk_tier FROM first_customers WHERE is_active = 1
)
SELECT
    customer_segment,
    risk_tier,
    count(DISTINCT customer_id) AS customer_count,
    avg(annual_income) AS avg_income,
    avg(credit_score) AS avg_credit_score,
    avg(num_products) AS avg_products_held,
    sum(balance) AS total_loan_exposure,
    avg(balance) AS avg_loan_balance,
    100 * avg(utilization_rate) AS avg_cc_utilization_pct,
    100 * avg(is_digital_customer) AS digital_adoption_pct
FROM records NATURAL JOIN active
GROUP BY ALL
