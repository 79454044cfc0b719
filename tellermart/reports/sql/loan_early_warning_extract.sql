SELECT
    loan_id,
    customer_id,
    loan_type,
    branch_originated,
    outstanding_balance,
    days_past_due,
    30 - days_past_due AS days_to_delinquency,
    region,
    risk_tier
FROM corrected_loans LEFT JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off' AND days_past_due BETWEEN 15 AND 29
