SELECT
    loan_id,
    customer_id,
    loan_type,
    loan_status,
    outstanding_balance,
    days_past_due,
    is_npl,
    customer_segment,
    risk_tier,
    region,
    state,
    CASE
        WHEN days_past_due = 0 THEN 'Current'
        WHEN days_past_due < 30 THEN '1-29 DPD'
        WHEN days_past_due < 60 THEN '30-59 DPD'
        WHEN days_past_due < 90 THEN '60-89 DPD'
        ELSE '90+ DPD / Default'
    END AS dpd_bucket
FROM first_loans LEFT JOIN first_customers USING (customer_id)
WHERE loan_status <> 'Paid Off'
