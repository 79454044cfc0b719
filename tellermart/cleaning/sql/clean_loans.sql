SELECT
    corrected_loans.* REPLACE (
        if(
            corrected_loans IS DISTINCT FROM first_loans,
            TIMESTAMP '2026-04-01 06:00:00',
            corrected_loans.updated_at
        ) AS updated_at
    ),
    strftime(corrected_loans.origination_date, '%Y-%m') AS orig_month
FROM corrected_loans JOIN first_loans USING (loan_id)
